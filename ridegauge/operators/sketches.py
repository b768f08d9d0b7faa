"""Approximate aggregations using Spark's mergeable sketches. Tasks shuffle bounded-size sketches instead of ids."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.clock import night
from ridegauge.functions.grids import CELL_COLUMNS, square_cell
from ridegauge.functions.sphere import pickup_metres
from ridegauge.operators.ordering import number_rows

# Sketches keep 2**13 registers or hashes, for a standard error of about 1%.
LOG_SIZE = 13

_COUNT_COLUMNS = ("total", "matched")


def build_entity_sketches(located: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """Build HyperLogLog sketches of the `total` and `matched` entities per side, zone and night."""
    # Hash the ids because sketches ignore empty strings, which are valid ids here.
    entity_hash = F.xxhash64("entity_id")
    return located.groupBy("side", "zone_name", night()).agg(
        F.hll_sketch_agg(entity_hash, log_size).alias("total"),
        F.hll_sketch_agg(F.when(F.col("is_match"), entity_hash), log_size).alias(
            "matched"
        ),
    )


def estimate_entity_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct entity counts per side, zone and night. Rows with a null night cover all nights."""
    all_nights = sketches.groupBy("side", "zone_name").agg(
        *[F.hll_union_agg(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return sketches.unionByName(all_nights, allowMissingColumns=True).select(
        "side",
        "zone_name",
        "night",
        *[
            F.hll_sketch_estimate(name).alias(f"{name}_estimate")
            for name in _COUNT_COLUMNS
        ],
    )


def estimate_pickup_quantiles(
    located_requests: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate pickup distance quantiles of matched attempts per zone, each within `rank_error` of the true rank."""
    quantiles = F.percentile_approx(
        pickup_metres(), list(probabilities), math.ceil(1 / rank_error)
    )
    return (
        located_requests.filter("is_match")
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("n_matches"),
            F.lit(list(probabilities)).alias("fraction"),
            quantiles.alias("metres"),
        )
        .select("zone_name", "n_matches", F.inline(F.arrays_zip("fraction", "metres")))
        .select("zone_name", "fraction", "n_matches", "metres")
    )


def find_hot_cells(
    requests: DataFrame, min_share: float = 0.0025, zoom: int = 8
) -> DataFrame:
    """Find the grid cells that account for approximately `min_share` or more of all failed attempts.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total, so the size
    chosen here bounds the error to a tenth of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(35 / min_share)
    failed = requests.filter(~F.col("is_match")).select(
        F.concat_ws(" ", *square_cell(zoom)).alias("square")
    )
    cell_coordinates = [
        F.split("item", " ")[i].cast("long").alias(axis)
        for i, axis in enumerate(CELL_COLUMNS)
    ]
    return (
        failed.selectExpr(
            f"approx_top_k(square, {top_k}, {n_counters}) AS top",
            "count(*) AS n_failed",
        )
        .select("n_failed", F.inline("top"))
        .filter(F.col("count") >= min_share * F.col("n_failed"))
        .select(*cell_coordinates, F.col("count").alias("failed_estimate"), "n_failed")
    )


def estimate_driver_overlap(
    located_drivers: DataFrame, log_size: int = LOG_SIZE
) -> DataFrame:
    """Estimate the shared driver count and Jaccard similarity of each zone pair, using one theta sketch per zone.

    The output necessarily has one row per pair of zones. The cost of pairing is independent of the number of attempts.
    """
    driver_sketch = F.theta_sketch_agg(F.xxhash64("entity_id"), log_size).alias("pool")
    zone_sketches = number_rows(
        located_drivers.groupBy("zone_name").agg(driver_sketch), [], ["zone_name"]
    )
    zones_a = zone_sketches.selectExpr(
        "position", "zone_name AS zone_a", "pool AS pool_a"
    )
    zones_b = zone_sketches.filter("position > 0").selectExpr(
        "explode(sequence(0, position - 1)) AS position",
        "zone_name AS zone_b",
        "pool AS pool_b",
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("pool_a", "pool_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("pool_a", "pool_b", log_size))
    jaccard = F.least(intersection_size / union_size, F.lit(1.0))
    pairs = zones_b.join(zones_a.hint("shuffle_hash"), "position")
    return pairs.select(
        "zone_a",
        "zone_b",
        intersection_size.alias("shared_estimate"),
        jaccard.alias("jaccard_estimate"),
    )
