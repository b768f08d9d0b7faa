"""Tests for smoothed lookups and the underlying ordering and window operators."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from ridegauge.functions.clock import floor_to_interval
from ridegauge.operators import history, lookups, trends
from ridegauge.operators.ordering import (
    number_rows,
    with_bounded_window_columns,
    with_previous_row,
)
from ridegauge.plans import lookups as named
from ridegauge.plans import lookups_sql, store, store_sql, trends_sql
from ridegauge.plans.inputs import Inputs
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import T0, box, make_df, to_geojson, table

INSIDE_POINT = (0.5, 0.5)
RATES_NEWEST_FIRST = {"driver": [0.5, 0.0, 0.0], "request": [0.1, 0.5, 0.8]}

# Each case pairs a probe (side, point, as_of, p, alpha) with its expected (n_rates, result).
CASES = [
    (("driver", INSIDE_POINT, T0, 3, 0.1), (3, 0.05)),
    (("request", INSIDE_POINT, T0, 3, 0.1), (3, 0.11980000000000002)),
    (("request", INSIDE_POINT, T0, 0, 0.1), (3, 0.1198)),
    (("request", INSIDE_POINT, T0, -2, 0.1), (2, 0.055)),
    (("request", INSIDE_POINT, T0 - 3, 3, 0.1), (0, 0.0)),
    (("request", INSIDE_POINT, T0 - 1, 3, 0.1), (2, 0.122)),
    (("request", INSIDE_POINT, T0, 1, 0.1), (1, 0.01)),
    (("request", INSIDE_POINT, 2**63 - 1, -(2**63), 0.1), (3, 0.1198)),
    (("request", INSIDE_POINT, T0, 3, 0.0), (3, 0.0)),
    (("request", INSIDE_POINT, T0, 3, 1.0), (3, 0.1)),
    (("request", INSIDE_POINT, T0, 3, 2.0), (3, 0.8)),
    (("request", (1.0, 1.0), T0, 3, 0.1), (3, 0.1198)),
    (("request", (1.5, 1.0), T0, 3, 0.1), (0, 0.0)),
    (("rider", INSIDE_POINT, T0, 3, 0.1), (0, 0.0)),
]


def documents(spark, rates_newest_first: dict[str, list[float]]):
    rates = [
        (side, "zone", T0 - age, rate)
        for side, series in rates_newest_first.items()
        for age, rate in enumerate(series)
    ]
    return table(
        spark,
        "rate_history",
        [(i, *rate, to_geojson(box(0, 0, 1, 1))) for i, rate in enumerate(rates)],
    )


def scores(
    spark, probes: list[tuple], rates_newest_first: dict[str, list[float]]
) -> list[tuple]:
    probes_df = lookups.flatten_probes(
        table(spark, "probes", [(i, *probe) for i, probe in enumerate(probes)])
    )
    scores_df = lookups.build_history_timeline(
        probes_df, documents(spark, rates_newest_first)
    ).scores()
    return [(row.n_rates, row.result) for row in sorted(scores_df.collect())]


def test_batch_lookup_smooths_without_normalising(spark):
    results = scores(spark, [probe for probe, _ in CASES], RATES_NEWEST_FIRST)
    assert results[:2] == [(3, 0.05), (3, 0.11980000000000002)]
    assert_rows(enumerate(results), enumerate(expected for _, expected in CASES))


@pytest.mark.parametrize(("probe", "expected"), CASES[:5])
def test_single_lookup_matches_batch_lookup(spark, probe, expected):
    side, point, *lookup_args = probe
    assert_rows(
        history.look_up(
            documents(spark, RATES_NEWEST_FIRST), side, *point, *lookup_args
        ),
        [expected],
    )


def test_old_rates_with_zero_weight_are_still_counted(spark, many_tasks):
    rates = [0.0] * 300 + [1.0] * 2700
    results = scores(
        spark,
        [("request", INSIDE_POINT, T0, 0, alpha) for alpha in (0.9, 0.001)],
        {"request": rates},
    )
    for (n_rates, result), alpha in zip(results, (0.9, 0.001)):
        assert n_rates == len(rates)
        assert result == pytest.approx(
            sum(alpha * (1 - alpha) ** i * rate for i, rate in enumerate(rates)),
            1e-9,
            0,
        )


def test_history_outside_probe_lookback_is_pruned_before_sort(spark):
    hourly_rates = [
        (age, "request", "zone", T0 - 3600 * age, 0.5, to_geojson(box(0, 0, 1, 1)))
        for age in range(1000)
    ]
    probes = [
        (1, "request", INSIDE_POINT, T0, 3, 0.1),
        (2, "request", INSIDE_POINT, T0 - 3600 * 500 - 1, 2, 0.1),
    ]
    probes_df = lookups.flatten_probes(table(spark, "probes", probes))
    timeline = lookups.build_history_timeline(
        probes_df, table(spark, "rate_history", hourly_rates)
    )
    assert_rows(
        timeline.used_rates().select("probe_id", "doc_id"),
        [(1, 0), (1, 1), (1, 2), (2, 501), (2, 502)],
    )
    assert timeline.rates.count() < 10


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (named.probe_history, lookups_sql.PROBE_HISTORY),
        (store.zone_shape_versions, store_sql.ZONE_SHAPE_VERSIONS),
    ],
    ids=["probe_history", "zone_shape_versions"],
)
def test_queries_match_sql_when_series_span_partitions(
    spark, odd_dir, many_tasks, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_full_history_smoothing_carries_state_across_blocks(spark, odd_dir, many_tasks):
    smoothed_df = trends.compute_smoothed_series(
        Inputs(spark, odd_dir).table("rate_history"), block_rows=7
    )
    assert_matches_sql(smoothed_df, trends_sql.SMOOTHED_ZONE_SERIES, odd_dir)


@pytest.fixture
def lopsided() -> list[tuple[str, int, bool]]:
    """Return sorted (key, time, flag) rows that are heavily skewed towards one key."""
    rng = random.Random(6)
    return sorted(
        (rng.choices("abc", [1, 20, 1])[0], t, rng.random() < 0.7)
        for t in rng.sample(range(-900, 900), 400)
    )


@pytest.mark.parametrize("compiled", ["true", "false"])
def test_row_numbering_continues_across_partitions(
    spark, many_tasks, lopsided, compiled
):
    spark.conf.set("spark.sql.codegen.wholeStage", compiled)
    try:
        numbered_df = number_rows(
            make_df(spark, "key t flag", lopsided[::-1]), ["key"], ["t"], F.col("flag")
        )
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    expected = [
        (*row, sum(flag for key, t, flag in lopsided if key == row[0] and t < row[1]))
        for row in lopsided
    ]
    assert_rows(numbered_df, expected)


def test_windows_span_block_and_time_bucket_boundaries(spark, many_tasks, lopsided):
    df = make_df(spark, "key t flag", lopsided)
    times_by_key = {
        key: [t for _, t, _ in group]
        for key, group in groupby(lopsided, lambda row: row[0])
    }

    windowed_df = with_bounded_window_columns(
        number_rows(df, ["key"], ["t"]),
        ["key"],
        lambda window: {
            "back": F.lag("t", 12).over(window),
            "ahead": F.lead("t").over(window),
        },
        before=12,
        after=1,
        block_rows=5,
    )
    expected = [
        (key, *row)
        for key, ts in times_by_key.items()
        for row in zip(ts, [None] * 12 + ts, [*ts[1:], None])
    ]
    assert_rows(windowed_df.select("key", "t", "back", "ahead"), expected)

    lagged_df = with_previous_row(
        df, ["key"], ["t"], floor_to_interval("t", 20)
    ).select("key", "previous.t", "t")
    assert_rows(
        lagged_df,
        [
            (key, *pair)
            for key, ts in times_by_key.items()
            for pair in pairwise([None, *ts])
        ],
    )


def test_point_in_time_lookup_skips_all_rates_stored_after_the_call(spark, two_squares):
    rates = [
        ("request", "west", T0 - age, T0 + (999 if 1 <= age <= 400 else 0), age / 1000)
        for age in range(500)
    ]
    probes = [
        (i, "request", *INSIDE_POINT, T0, 3, 1.0 - i / 2, T0 + delay)
        for i, delay in enumerate([999, 0, -1])
    ]
    scores_df = lookups.compute_point_in_time_scores(
        make_df(
            spark, "probe_id side longitude latitude as_of p alpha asked_at", probes
        ),
        make_df(spark, "side zone_name computed_at stored_at rate", rates),
        two_squares,
    )
    assert_rows(
        scores_df.drop("asked_at"),
        [(0, 3, 0.0), (1, 3, 0.401 / 4 + 0.402 / 8), (2, 0, 0.0)],
    )
