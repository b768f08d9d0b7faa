"""Generate demand-based zones: rectangles that tile the service area without gaps or overlaps.

The area is bisected recursively, and each half is allocated a share of its parent's zone quota. Split candidates
are quantiles of each box's own demand, so the resolution is finer where demand is dense. All boxes at a level are
split together, so generating n zones takes about log2(n) passes over the pickup points.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.operators.attempts import POINT_COLUMNS
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.ordering import number_rows
from ridegauge.operators.rates import compute_attempt_rates, merge_rates
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.scratch import materialize_with_metrics, release

# Candidate split quantiles along each axis of a box.
_QUANTILES = [step / 96 for step in range(1, 96)]
_MARGIN_DEGREES = 1e-4

# A split whose halves differ in demand per zone by more than this fraction is only used as a fallback.
_TOLERATED_IMBALANCE = 0.2
# Split cost weights: penalties for the squared imbalance and the halves' squared log aspect ratios, and a
# reward for the difference between their match rates.
_IMBALANCE_COST = 20.0
_ELONGATION_COST = 1.0
_CONTRAST_GAIN = 2.0
# Extra levels beyond the minimum depth, so a split can allocate most of the zones to a small, high-demand half.
_SPARE_LEVELS = 2

_BOUND_COLUMNS = ("west", "east", "south", "north")
_BOX_COLUMNS = (*_BOUND_COLUMNS, "quota")


def design_zones(
    pickups: DataFrame, current_zones: ShapeIndex, n_zones: int | None = None
) -> DataFrame:
    """Split the bounding box of the pickups in `current_zones` into `n_zones` zones (default: the current count).

    Splits balance the pickups per zone and keep zones close to square. Among such splits, those that
    separate high from low match rates are preferred, making the rate within each zone more uniform.
    Fewer zones are returned only if there are too few distinct pickup points.

    Each row has the zone's `line_text` for a zone file, its counts and rate, its `demand_share` of all
    pickups, and its `compactness` (4 pi area / perimeter squared, which is 0.785 for a square). Pickups
    outside the box, such as those with swapped coordinates, are counted in an extra row with a null name.
    """
    n_zones = n_zones or max(
        current_zones.pieces.select(current_zones.key).distinct().count(), 1
    )
    point_rates, demand = materialize_with_metrics(
        compute_attempt_rates(pickups, *POINT_COLUMNS), pickups="sum(total)"
    )
    bound_aggs = [agg_fn(axis) for axis in POINT_COLUMNS for agg_fn in (F.min, F.max)]
    service_bounds = current_zones.locate(point_rates).agg(*bound_aggs).first()
    padded_bounds = {
        bound: F.lit(value).cast("double") + sign * _MARGIN_DEGREES
        for bound, value, sign in zip(_BOUND_COLUMNS, service_bounds, (-1, 1, -1, 1))
    }
    is_inside = F.expr(
        "(longitude BETWEEN west AND east AND latitude BETWEEN south AND north) IS TRUE"
    )
    with_bounds = point_rates.withColumns(
        padded_bounds | {"quota": F.lit(n_zones).cast("long")}
    )

    points = with_bounds.filter(is_inside)
    for levels_left in reversed(range(math.ceil(math.log2(n_zones)) + _SPARE_LEVELS)):
        previous_points = points
        splits = _find_best_splits(points, max_quota=2**levels_left)
        points, metrics = materialize_with_metrics(
            _apply_splits(points, splits), to_cut="count_if(quota > 1)"
        )
        release(previous_points)
        if not metrics.to_cut:
            break

    corners = [
        ("west", "south"),
        ("east", "south"),
        ("east", "north"),
        ("west", "north"),
        ("west", "south"),
    ]
    ring = F.concat_ws(",", *[F.concat_ws(" ", *corner) for corner in corners])
    width = _to_latitude_degrees(F.col("east") - F.col("west"))
    height = F.col("north") - F.col("south")
    zones = number_rows(
        merge_rates(points, *_BOX_COLUMNS), [], ["south", "west"]
    ).select(
        F.format_string("Zone %d", F.col("position") + 1).alias("zone_name"),
        F.format_string("POLYGON((%s))", ring).alias("wkt"),
        "matched",
        "total",
        "rate",
        (math.pi * width * height / (width + height) ** 2).alias("compactness"),
    )
    out_of_bounds = merge_rates(with_bounds.filter(~is_inside)).filter("total > 0")
    return zones.unionByName(out_of_bounds, allowMissingColumns=True).select(
        *zones.columns[:-1],
        (F.col("total") / F.lit(demand.pickups)).alias("demand_share"),
        "compactness",
        F.concat("wkt", F.lit("|"), "zone_name").alias("line_text"),
    )


def _to_latitude_degrees(longitude_degrees: Column) -> Column:
    """Convert a width in degrees of longitude to degrees of latitude, at the box's mid-latitude."""
    return longitude_degrees * F.greatest(
        F.cos(F.radians((F.col("south") + F.col("north")) / 2)), F.lit(0.01)
    )


def _count_quantile_bins(points: DataFrame) -> DataFrame:
    """Return the counts and the `first` and `last` coordinate per quantile bin, for each axis of each box to split."""
    group_keys = [*_BOX_COLUMNS, "is_upright"]
    unpivot_expr = "stack(2, true, longitude, false, latitude) AS (is_upright, v)"
    axis_values = points.filter("quota > 1").selectExpr("*", unpivot_expr)
    quantiles = axis_values.groupBy(*group_keys).agg(
        F.percentile_approx("v", _QUANTILES).alias("quantiles")
    )
    bin_index = F.size(F.filter("quantiles", lambda quantile: quantile < F.col("v")))
    counts = [F.sum(name).alias(name) for name in ("matched", "total")]
    return (
        join_aggregate(axis_values, quantiles, group_keys)
        .groupBy(*group_keys, bin_index.alias("strip"))
        .agg(*counts, F.min("v").alias("first"), F.max("v").alias("last"))
    )


def _find_best_splits(points: DataFrame, max_quota: int) -> DataFrame:
    """Return the best split per box: its orientation `is_upright`, position `at` and lower half's `low_quota`."""
    box_window = Window.partitionBy(*_BOX_COLUMNS, "is_upright")
    cumulative_window = box_window.orderBy("strip")
    # Any position between two bins gives the same counts, so split near the box's midpoint, with a margin from both.
    midpoint = F.expr("if(is_upright, west + east, south + north) / 2")
    margin = (F.col("next") - F.col("last")) / 8
    candidates = (
        _count_quantile_bins(points)
        .select(
            *_BOX_COLUMNS,
            "is_upright",
            "last",
            F.lead("first").over(cumulative_window).alias("next"),
            *[
                F.sum(name).over(cumulative_window).alias(f"low_{name}")
                for name in ("matched", "total")
            ],
            *[
                F.sum(name).over(box_window).alias(name)
                for name in ("matched", "total")
            ],
        )
        .filter(F.col("next").isNotNull())
        .withColumn(
            "at",
            F.greatest(
                F.col("last") + margin, F.least(F.col("next") - margin, midpoint)
            ),
        )
        .selectExpr("*", f"least(quota - 1, {max_quota}) AS most")
        .selectExpr(
            "*",
            "greatest(quota - most, least(most, bigint(rint(quota * low_total / total)))) AS low_quota",
        )
    )

    width = _to_latitude_degrees(F.col("east") - F.col("west"))
    height = F.col("north") - F.col("south")
    aspect = F.when(F.col("is_upright"), width / height).otherwise(height / width)
    low_fraction = F.expr(
        "if(is_upright, (at - west) / (east - west), (at - south) / (north - south))"
    )
    elongation = (
        F.log(aspect * low_fraction) ** 2 + F.log(aspect * (1 - low_fraction)) ** 2
    )
    imbalance = F.expr(
        "abs(low_total / low_quota - (total - low_total) / (quota - low_quota)) * quota / total"
    )
    contrast = F.expr(
        "abs(low_matched / low_total - (matched - low_matched) / (total - low_total))"
    )
    cost = (
        _IMBALANCE_COST * imbalance**2
        + _ELONGATION_COST * elongation
        - _CONTRAST_GAIN * contrast
    )
    clamped_imbalance = F.greatest(imbalance, F.lit(_TOLERATED_IMBALANCE)).alias(
        "excess"
    )
    best_split = F.min(
        F.struct(clamped_imbalance, cost.alias("cost"), "is_upright", "at", "low_quota")
    )
    return (
        candidates.groupBy(*_BOX_COLUMNS)
        .agg(best_split.alias("cut"))
        .select(*_BOX_COLUMNS, "cut.*")
    )


def _apply_splits(points: DataFrame, splits: DataFrame) -> DataFrame:
    box_exprs = {
        "west": "if(is_upright AND longitude > at, at, west)",
        "east": "if(is_upright AND longitude <= at, at, east)",
        "south": "if(NOT is_upright AND latitude > at, at, south)",
        "north": "if(NOT is_upright AND latitude <= at, at, north)",
        "quota": "coalesce(if(if(is_upright, longitude, latitude) <= at, low_quota, quota - low_quota), quota)",
    }
    with_splits = join_aggregate(points, splits, _BOX_COLUMNS, "left")
    return with_splits.withColumns(
        {name: F.expr(sql) for name, sql in box_exprs.items()}
    ).select(*points.columns)
