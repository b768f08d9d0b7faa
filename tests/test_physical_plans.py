"""Tests for the physical plan properties that the library relies on to scale."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from ridegauge.jobs.answers import look_up_stored
from ridegauge.jobs.store import backfill
from ridegauge.operators.joins import join_aggregate
from ridegauge.plans import fleet, heatmaps, ingest, lookups, rates
from ridegauge.plans.inputs import Inputs
from ridegauge.sources import scratch
from ridegauge.sources.rate_store import RateStore
from tests.compare import assert_rows
from tests.rows import DAY, T0, make_attempt, table


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_untruncated_plan(df: DataFrame) -> str:
    """Return the formatted plan, which lists scan filters without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_rates_for_both_sides_use_one_scan_one_codegen_join_and_one_shuffle(
    spark, odd_dir
):
    plan = get_final_plan(rates.zone_tick_rates(spark, odd_dir))
    assert (plan.count("FileScan parquet [matching_id"), count_shuffles(plan)) == (1, 1)
    assert re.search(r"\*\(\d+\) BroadcastHashJoin", plan) and "partial_count" in plan
    assert "Python" not in plan and "received_at" not in plan


def test_zone_join_does_not_shuffle(spark, odd_dir):
    assert count_shuffles(get_final_plan(rates.zone_join(spark, odd_dir))) == 0


@pytest.mark.parametrize(
    "query",
    [
        rates.rate_rollup,
        rates.night_series,
        heatmaps.adaptive_cells,
        fleet.driver_position_jumps,
        fleet.driver_zone_flows,
    ],
)
def test_attempts_are_scanned_once(spark, odd_dir, written_plans, query):
    plans = [
        get_final_plan(query(spark, odd_dir)),
        *[plan.toString() for plan in written_plans],
    ]
    assert "".join(plans).count("FileScan parquet [matching_id") == 1


@pytest.mark.parametrize("query", [ingest.decode_attempts, lookups.decode_lookup_calls])
def test_decoding_avoids_python_udfs_and_higher_order_functions(spark, odd_dir, query):
    plan = get_final_plan(query(spark, odd_dir))
    assert "Python" not in plan and "lambdafunction" not in plan


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    joined = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined.selectExpr("sum(id * count)"))


def test_latest_rates_pushes_down_filter_and_limits_before_shuffle(spark, odd_dir):
    plan = get_final_plan(lookups.latest_rates(spark, odd_dir))
    assert "LessThanOrEqual(computed_at" in plan and "polygon" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_store_read_prunes_partitions_by_side_and_day(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    store = RateStore(spark, str(tmp_path))
    backfill(inputs.attempts(), inputs.zones(), store)
    plan = get_final_plan(
        store.read().filter("side = 'request' AND rate_day = '2025-05-05'")
    )
    assert (
        re.search(r"PartitionFilters: \[[^\]]*side[^\]]*rate_day", plan)
        and "DataFilters: []" in plan
    )


@pytest.fixture
def written_plans(monkeypatch) -> list:
    """Capture the physical plan of each scratch table written during a test."""
    plans, write_new = [], scratch.write_new

    def capture_plan_and_write(rows: DataFrame, location: str) -> DataFrame:
        plans.append(rows._jdf.queryExecution().executedPlan())
        return write_new(rows, location)

    monkeypatch.setattr(scratch, "write_new", capture_plan_and_write)
    return plans


def iter_sort_row_types(plan) -> Iterator[str]:
    """Yield the schema string of each Sort and SortAggregate node in a plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    if plan.nodeName() in ("Sort", "SortAggregate"):
        yield plan.schema().catalogString()
    for child_index in range(plan.children().size()):
        yield from iter_sort_row_types(plan.children().apply(child_index))


@pytest.mark.parametrize(
    "query",
    [lookups.smoothed_probes, lookups.replay_distortion, lookups.smoothed_heatmap],
)
def test_bulk_lookups_exclude_polygons_from_sorts(spark, odd_dir, written_plans, query):
    written_plans.append(query(spark, odd_dir)._jdf.queryExecution().executedPlan())
    schemas = [schema for plan in written_plans for schema in iter_sort_row_types(plan)]
    assert schemas and not any("array<array<double>>" in schema for schema in schemas)


@pytest.mark.parametrize(
    "query", [lookups.rates_at_point, lookups.smoothed_request_rate]
)
def test_point_lookup_uses_one_scan_without_python_udfs_or_materialization(
    spark, odd_dir, written_plans, query
):
    plan = get_final_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Python" not in plan and written_plans == []


def test_store_lookup_reads_only_matching_zone_and_recent_partitions(
    spark, tmp_path, two_squares, written_plans
):
    store = RateStore(spark, str(tmp_path))
    daily_attempts = table(
        spark,
        "attempts",
        [make_attempt(match=True, at=T0 + day * DAY) for day in range(30)],
    )
    backfill(daily_attempts, two_squares, store)
    result = look_up_stored(store, "request", 0.5, 0.5, T0 + 20 * DAY, 3, 0.5)
    assert_rows(result, [(3, 0.875)])
    plan = get_untruncated_plan(result)
    assert (
        re.search(r"PartitionFilters: .*rate_day#\d+ >= 2025-05-22", plan)
        and "EqualTo(zone_name,west)" in plan
    )
    assert "TakeOrdered" in plan and "Python" not in plan and written_plans == []
    assert len(result.inputFiles()) == 8
    assert_rows(
        look_up_stored(store, "request", 0.5, 0.5, 2**63 - 1, 0, 1.0), [(30, 1.0)]
    )


def test_file_limit_is_pushed_down_to_file_content_scan(spark, odd_dir, written_plans):
    lines = ingest.scan_first_files(spark, odd_dir, file_limit=3)
    plan = get_untruncated_plan(lines)
    assert "LessThanOrEqual(object_key" in plan and len(written_plans) == 1
