"""Batch lookups of smoothed rates for a table of probes.

A probe specifies a side, a point and an `as_of` time. Its result is the sum of
`alpha * (1 - alpha) ** i * rate` over the latest `p` rates of the areas that cover the point.

Joining probes to all earlier rates in their zone would cost O(probes * history), skewed onto a few hot
keys. Instead, probes with the same side and covering areas share one *series*. The rates and probes of
a series are sorted together, newest first, and the rates are numbered. This gives each probe the position
of its first rate, so it can fetch only the rates it needs with an equi-join on blocks of positions. No
series or probe has to fit in a single task, and history that no probe needs is pruned before the sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ridegauge.functions import smoothing
from ridegauge.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    PERIOD_SECONDS,
    period_start,
)
from ridegauge.functions.grids import (
    CELL_COLUMNS,
    MAP_ZOOM,
    has_valid_coordinates,
    square_cell,
)
from ridegauge.operators.attempts import SIDES
from ridegauge.operators.history import with_shape_id, valid_shapes
from ridegauge.operators.ordering import block_index, number_rows
from ridegauge.operators.rates import compute_entity_rates
from ridegauge.operators.spatial import ShapeIndex, index_shapes
from ridegauge.operators.zones import parse_zone_polygons
from ridegauge.sources.scratch import materialize, materialize_with_metrics, release

_PROBE_COLUMNS = ("probe_id", "side", "as_of", "p", "alpha")
_AREA_HOUR_KEYS = ("side", "area", "hour")
_DOCUMENT_TIEBREAKERS = ("zone_name", "doc_id")
_BLOCK_ROWS = 32
_AGE_BANDS = {"fresh": PERIOD_SECONDS, "hour": SECONDS_PER_HOUR, "day": SECONDS_PER_DAY}


@dataclass(frozen=True)
class Timeline:
    """Rates numbered within each series, and probes annotated with their `first` rate position and `n_rates`."""

    probes: DataFrame
    rates: DataFrame

    def used_rates(self) -> DataFrame:
        """Return one row per probe and contributing rate, with the rate's zero-based `recency` and `weight`."""
        return self.fetch(F.col("n_rates"), "inner").withColumn(
            "weight", smoothing.weight(F.col("alpha"), "recency")
        )

    def newest_rates(self) -> DataFrame:
        """Return one row per probe with its latest rate, or nulls if it has none."""
        return self.fetch(F.least("n_rates", F.lit(1)), "left")

    def scores(self, **aggregates: Column) -> DataFrame:
        """Compute `n_rates` and the smoothed `result` per probe and side. The result is 0.0 if there is no history.

        Rates whose weight has decayed to exactly 0.0 are counted but not fetched, unless additional
        `aggregates` have to be computed over the rates used.
        """
        n_weighted_rates = F.least(
            "n_rates", smoothing.zero_weight_cutoff(F.col("alpha"))
        )
        fetched = self.fetch(
            F.col("n_rates") if aggregates else n_weighted_rates, "left"
        )
        result = F.coalesce(
            F.sum(smoothing.weight(F.col("alpha"), "recency") * F.col("rate")),
            F.lit(0.0),
        )
        columns = [
            column.alias(name)
            for name, column in ({"result": result} | aggregates).items()
        ]
        return fetched.groupBy("probe_id", "side", "n_rates").agg(*columns)

    def fetch(self, fetch_size: Column, how: str) -> DataFrame:
        """Join each probe to `fetch_size` rates starting at `first`, with their `position` and `recency`."""
        first = F.col("first")
        last = F.col("last")
        position = F.col("position")
        blocks = F.when(
            last >= first,
            F.sequence(block_index(first, _BLOCK_ROWS), block_index(last, _BLOCK_ROWS)),
        )
        probe_blocks = self.probes.withColumn(
            "last", first + fetch_size - 1
        ).withColumn("block", F.explode_outer(blocks))
        rates = self.rates.withColumnRenamed("series", "rate_series")
        same_block = (F.col("series") == F.col("rate_series")) & (
            F.col("block") == block_index(position, _BLOCK_ROWS)
        )
        # Use a sort-merge join because both sides grow with the data. AQE splits blocks skewed by many probes.
        joined = probe_blocks.join(
            rates.hint("merge"), same_block & position.between(first, last), how
        )
        return joined.withColumn("recency", position - first)


def flatten_probes(probes: DataFrame) -> DataFrame:
    """Flatten `probe_point` to `longitude` and `latitude`, drop probes without one and fill numeric nulls with 0."""
    flattened = (
        probes.filter(F.col("probe_point").isNotNull())
        .select("*", "probe_point.*")
        .drop("probe_point")
    )
    numeric_columns = ("longitude", "latitude", "as_of", "p", "alpha")
    return flattened.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in numeric_columns}
    )


def build_history_timeline(probes: DataFrame, history: DataFrame) -> Timeline:
    """Build a timeline using each document's stored polygon. Ties are broken by zone, then document ID."""
    documents, hourly_counts, shape_index = _prepare_history(probes, history)
    return build_timeline(
        _with_areas(probes, shape_index),
        documents,
        _DOCUMENT_TIEBREAKERS,
        hourly_counts,
    )


def build_store_timeline(
    probes: DataFrame, rates: DataFrame, shapes: DataFrame
) -> Timeline:
    """Build a timeline from a rate store using each rate's `zoning` shape. Ties are broken by zone, then zoning."""
    tiebreakers = ["zone_name", "zoning"]
    area = F.xxhash64(*tiebreakers).alias("area")
    shape_index = index_shapes(
        parse_zone_polygons(shapes).select(area, "rings"), "area"
    )
    return build_timeline(
        _with_areas(probes, shape_index),
        rates.select("side", area, "computed_at", *tiebreakers, "rate"),
        tiebreakers,
    )


def compute_point_in_time_scores(
    probes: DataFrame, rates: DataFrame, zone_index: ShapeIndex
) -> DataFrame:
    """Compute `n_rates` and `result` per `probe_id` and `asked_at`, using only rates with `stored_at <= asked_at`.

    Ties are broken by zone, then `stored_at`. Each probe over-fetches slightly and skips rates that were not yet
    visible. Probes left with too few rates are retried with an exponentially larger fetch size.
    """
    min_asked_at = probes.agg(F.min("asked_at")).first()[0]
    max_invisible_rates, max_lead = rates.agg(
        F.count_if(F.col("stored_at") > F.lit(min_asked_at)),
        F.max(F.col("computed_at").cast("decimal(20)") - F.col("stored_at")).try_cast(
            "long"
        ),
    ).first()
    # A visible rate's `computed_at` is at most `asked_at + max(computed_at - stored_at)`.
    as_of = F.least("as_of", F.try_add("asked_at", F.lit(max_lead).cast("long")))
    depth = F.least(smoothing.depth(F.col("p")), F.lit(2**62))
    overfetch_probes = _with_areas(
        probes.withColumns({"as_of": as_of, "p": depth + max_invisible_rates}),
        zone_index,
    )
    area_rates = rates.select(
        "side",
        F.col("zone_name").alias("area"),
        "computed_at",
        "zone_name",
        "stored_at",
        "rate",
    )
    timeline = build_timeline(overfetch_probes, area_rates, ["zone_name", "stored_at"])

    pending_probes = timeline.probes.join(
        probes.select("probe_id", "asked_at", depth.alias("depth")), "probe_id"
    )
    is_visible = F.col("stored_at") <= F.col("asked_at")
    recency = (
        F.count_if(is_visible).over(Window.partitionBy("probe_id").orderBy("position"))
        - 1
    )
    used_rate = F.when(is_visible & (F.col("recency") < F.col("depth")), F.col("rate"))
    result = F.coalesce(
        F.sum(smoothing.weight(F.col("alpha"), "recency") * used_rate), F.lit(0.0)
    )
    completed_scores = []
    for attempt in count():
        fetch_size = F.least("n_rates", F.col("depth") + _BLOCK_ROWS * 8**attempt)
        fetched = (
            replace(timeline, probes=pending_probes)
            .fetch(fetch_size, "left")
            .withColumn("recency", recency)
        )
        scored = fetched.groupBy(*pending_probes.columns).agg(
            F.count(used_rate).alias("n_used"), result.alias("result")
        )
        needs_retry = (F.col("n_used") < F.col("depth")) & (
            fetch_size < F.col("n_rates")
        )
        scored, metrics = materialize_with_metrics(
            scored.withColumn("is_short", needs_retry), short="count_if(is_short)"
        )
        completed_scores.append(
            scored.filter("NOT is_short").selectExpr(
                "probe_id", "asked_at", "n_used AS n_rates", "result"
            )
        )
        if not metrics.short:
            return reduce(DataFrame.union, completed_scores)
        pending_probes = scored.filter("is_short").select(*pending_probes.columns)


def build_timeline(
    probes: DataFrame,
    rates: DataFrame,
    tiebreakers: Sequence[str],
    hourly_counts: DataFrame | None = None,
) -> Timeline:
    """Build a timeline from probes with sorted `areas` and rates with `side`, `area` and `computed_at`.

    Rates are first counted per hour, unless `hourly_counts` is given. Only those a probe may need are then read.
    """
    probes = materialize(
        probes.select(
            *_PROBE_COLUMNS, "areas", F.xxhash64("side", "areas").alias("series")
        )
    )
    required_hours = _find_required_hours(
        probes,
        _group_by_area_hour(rates).count() if hourly_counts is None else hourly_counts,
    )
    required_hours, hour_bounds = materialize_with_metrics(
        required_hours, first="min(hour)", last="max(hour)"
    )
    start = max((hour_bounds.first or 0) * SECONDS_PER_HOUR, -(2**63))
    end = min((hour_bounds.last or 0) * SECONDS_PER_HOUR + SECONDS_PER_HOUR, 2**63)
    rates_in_range = rates.filter(
        F.col("computed_at").between(start, end - 1)
    ).withColumn("hour", _hour_bucket("computed_at"))
    series_rates = materialize(
        rates_in_range.join(required_hours, list(_AREA_HOUR_KEYS)).drop(
            *_AREA_HOUR_KEYS
        )
    )
    # Only rates have a null `probe_id`, so each probe sorts just before the rates with the same timestamp.
    probe_rows = probes.drop("areas").withColumnRenamed("as_of", "computed_at")
    is_rate = F.col("probe_id").isNull()
    sort_order = [F.desc("computed_at"), F.asc_nulls_last("probe_id"), *tiebreakers]
    combined = series_rates.unionByName(probe_rows, allowMissingColumns=True)
    numbered = number_rows(
        combined, ["series"], sort_order, weight=is_rate, total="length"
    )
    release(probes, required_hours, series_rates)
    positioned_probes = (
        numbered.filter(~is_rate)
        .withColumnsRenamed({"computed_at": "as_of", "position": "first"})
        .withColumn(
            "n_rates",
            F.least(smoothing.depth(F.col("p")), F.col("length") - F.col("first")),
        )
        .select(*_PROBE_COLUMNS, "series", "first", "n_rates")
    )
    return Timeline(
        positioned_probes,
        numbered.filter(is_rate).select(*series_rates.columns, "position"),
    )


def smooth_both_sides_by_square(
    probes: DataFrame,
    points: DataFrame,
    zoom: int = MAP_ZOOM,
    period: int = PERIOD_SECONDS,
) -> DataFrame:
    """Compute each probe's `request_result` and `driver_result` from its cell's entity rates in completed periods."""
    rates = compute_entity_rates(
        points, "side", *square_cell(zoom), period_start(period)
    ).select(
        "side",
        F.struct(*CELL_COLUMNS).alias("area"),
        F.try_add("period_start", F.lit(period)).alias("computed_at"),
        "rate",
    )
    areas = F.when(has_valid_coordinates(), F.array(F.struct(*square_cell(zoom))))
    probes_by_side = probes.withColumn(
        "side", F.explode(F.lit(list(SIDES)))
    ).withColumn("areas", areas)
    result_columns = [
        F.max(F.when(F.col("side") == side, F.col("result"))).alias(f"{side}_result")
        for side in SIDES
    ]
    return (
        build_timeline(probes_by_side, materialize(rates), [])
        .scores()
        .groupBy("probe_id")
        .agg(*result_columns)
    )


def compute_staleness(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Count probes per side by the age band of their latest rate. Smoothing itself ignores time gaps.

    The latest rate across polygons is the latest of the per-polygon results, so their series need not be merged.
    """
    documents, hourly_counts, shape_index = _prepare_history(probes, history)
    located_probes = shape_index.locate(
        probes, "area", keep_uncovered=True
    ).withColumns({"areas": F.array("area"), "p": F.lit(1)})
    timeline = build_timeline(
        located_probes,
        documents.select("side", "area", "computed_at", "doc_id"),
        ["doc_id"],
        hourly_counts,
    )
    age = F.try_subtract("as_of", "computed_at")
    band = F.when(F.col("computed_at").isNull(), "no_history")
    for name, limit in _AGE_BANDS.items():
        band = band.when(age < limit, name)
    return (
        timeline.newest_rates()
        .groupBy("probe_id", "side", "as_of")
        .agg(F.max("computed_at").alias("computed_at"))
        .groupBy("side", band.otherwise("older").alias("band"))
        .agg(F.count("*").alias("n_probes"), F.max(age).alias("max_age"))
        .selectExpr(
            "side",
            "band",
            "n_probes",
            "n_probes / sum(n_probes) OVER (PARTITION BY side) AS share",
            "max_age",
        )
    )


def compute_replay_distortion(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each probe's result on the raw and deduplicated history, and their difference as `distortion`.

    Duplicates count towards a probe's `p` rates, so replaying the topic shifts results without changing any rate.
    """
    documents, hourly_counts, shape_index = _prepare_history(probes, history)
    located_probes = materialize(_with_areas(probes, shape_index))
    duplicate_groups = documents.groupBy(
        "side", "area", "zone_name", "computed_at", "rate"
    )
    deduplicated = duplicate_groups.agg(F.min("doc_id").alias("doc_id"))
    raw_scores = (
        build_timeline(located_probes, documents, _DOCUMENT_TIEBREAKERS, hourly_counts)
        .scores()
        .select("probe_id", "result")
    )
    deduplicated_scores = build_timeline(
        located_probes, deduplicated, _DOCUMENT_TIEBREAKERS
    ).scores()
    joined = raw_scores.join(
        deduplicated_scores.selectExpr("probe_id", "result AS compacted_result"),
        "probe_id",
    )
    return joined.withColumn("distortion", F.col("result") - F.col("compacted_result"))


def _prepare_history(
    probes: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame, ShapeIndex]:
    """Return documents for the probes' sides and times (shape ID as `area`), their hourly counts and shape index."""
    requested_sides = F.collect_set(F.when(F.col("side").isin(*SIDES), F.col("side")))
    sides, max_as_of = probes.agg(requested_sides, F.max("as_of")).first()
    history = history.filter(
        F.col("side").isin(sides) & (F.col("computed_at") <= F.lit(max_as_of))
    )
    documents = with_shape_id(history).withColumnRenamed("shape_id", "area")
    hourly_counts = materialize(
        _group_by_area_hour(documents).agg(
            F.count("*").alias("count"), F.min("doc_id").alias("doc_id")
        )
    )
    shapes = valid_shapes(history, hourly_counts.withColumnRenamed("area", "shape_id"))
    return documents, hourly_counts.drop("doc_id"), index_shapes(shapes, "shape_id")


def _group_by_area_hour(rates: DataFrame) -> GroupedData:
    return rates.withColumn("hour", _hour_bucket("computed_at")).groupBy(
        *_AREA_HOUR_KEYS
    )


def _find_required_hours(probes: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    """Find the `side`, `area` and `hour` buckets that the probes of each `series` may need, using only counts.

    A probe's lookback covers its own hour plus at most `depth` earlier rates.
    """
    series_keys = ["series", "side", "areas"]
    series_areas = (
        probes.select(*series_keys).distinct().withColumn("area", F.explode("areas"))
    )
    series_counts = hourly_counts.join(series_areas, ["side", "area"])
    probe_depths = probes.select(
        *series_keys,
        _hour_bucket("as_of").alias("hour"),
        smoothing.depth(F.col("p")).alias("depth"),
    )
    lookback_window = Window.partitionBy("series").orderBy(F.desc("hour"))
    return (
        series_counts.unionByName(probe_depths, allowMissingColumns=True)
        .groupBy(*series_keys, "hour")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
            F.max("depth").cast("double").alias("depth"),
        )
        .withColumn("passed", F.sum("n").over(lookback_window))
        .withColumn(
            "reach", F.max(F.col("passed") + F.col("depth")).over(lookback_window)
        )
        .filter("n > 0 AND passed - n < reach")
        .select("series", "side", "hour", F.explode("areas").alias("area"))
    )


def _hour_bucket(time_column: str) -> Column:
    return F.floor(F.col(time_column) / SECONDS_PER_HOUR)


def _with_areas(probes: DataFrame, shape_index: ShapeIndex) -> DataFrame:
    located_probes = shape_index.locate(probes, "area", keep_uncovered=True)
    return located_probes.groupBy(*_PROBE_COLUMNS).agg(
        F.sort_array(F.collect_list("area")).alias("areas")
    )
