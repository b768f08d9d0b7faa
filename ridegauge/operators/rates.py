"""Match rates.

A rate is computed over either attempts or entities (distinct requests or drivers). It is always returned with
its counts, `matched` and `total`, because counts are additive and rates are not: 1/1 and 0/2 merge to 1/3.

All operators pre-aggregate before shuffling, and distinct counts are shuffled by entity, so a hot
zone, tick or login is never concentrated in one task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.clock import PERIOD_SECONDS, night, period_start, utc_hour

TICK_KEYS = ("side", "zone_name", "computed_at")

_GRAINS = {
    "zone_night_hour": ("zone_name", "night", "utc_hour"),
    "zone_night": ("zone_name", "night"),
    "zone": ("zone_name",),
    "night": ("night",),
    "all": (),
}


def with_rate(counts: DataFrame) -> DataFrame:
    """Add `rate` as `matched` / `total`, or null where the total is 0."""
    return counts.withColumn("rate", F.try_divide("matched", "total"))


def compute_attempt_rates(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the fraction of rows with `is_match` per key, including duplicate rows."""
    return with_rate(
        df.groupBy(*keys).agg(
            F.count_if("is_match").alias("matched"), F.count("*").alias("total")
        )
    )


def deduplicate_entities(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per key and `entity_id`, with `is_match` true if any attempt in the group matched."""
    return points.groupBy(*keys, "entity_id").agg(F.max("is_match").alias("is_match"))


def compute_entity_rates(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the fraction of distinct entities that matched per key. Duplicate rows have no effect."""
    entities = deduplicate_entities(points, *keys)
    return compute_attempt_rates(entities, *entities.columns[: len(keys)])


def merge_rates(rates: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counts per key and recompute the rate."""
    return with_rate(
        rates.groupBy(*keys).agg(
            F.sum("matched").alias("matched"), F.sum("total").alias("total")
        )
    )


def make_rate_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that merges the loads of a stored rate table by `keys`."""
    return lambda loads: merge_rates(loads, *keys)


def compute_tick_rates(located: DataFrame) -> DataFrame:
    """Compute the core metric: the attempt match rate per side, zone and tick."""
    return compute_attempt_rates(located, *TICK_KEYS)


def compute_period_rates(located: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Compute the attempt match rate and tick count per side, zone and period."""
    counts = (
        compute_tick_rates(located)
        .groupBy("side", "zone_name", period_start(period))
        .agg(
            F.count("*").alias("n_ticks"),
            F.sum("matched").alias("matched"),
            F.sum("total").alias("total"),
        )
    )
    return with_rate(counts)


def aggregate_both_sides(
    entities: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate `deduplicate_entities` rows of both sides into `n_requests`, `request_rate`, `n_drivers`, `driver_rate`."""
    aggregates = []
    for side in ("request", "driver"):
        is_side = F.col("side") == side
        aggregates += [
            F.count_if(is_side).alias(f"n_{side}s"),
            F.try_divide(
                F.count_if(is_side & F.col("is_match")), F.count_if(is_side)
            ).alias(f"{side}_rate"),
        ]
    return entities.groupBy(*keys).agg(
        *aggregates, *[column.alias(name) for name, column in extra_aggregates.items()]
    )


def rollup_entity_rates(located: DataFrame) -> DataFrame:
    """Compute entity rates per side at five grains, from zone, night and hour up to the grand total.

    An entity counts once in each subtotal. Attempts are deduplicated at the finest grain first, so only
    those rows are replicated across the five grains.
    """
    entities = deduplicate_entities(located, "side", "zone_name", night(), utc_hour())
    exploded = entities.withColumn("grain", F.explode(F.lit(list(_GRAINS))))

    def mask_dimension(dimension: str) -> Column:
        grains = [
            grain for grain, dimensions in _GRAINS.items() if dimension in dimensions
        ]
        return F.when(F.col("grain").isin(grains), F.col(dimension)).alias(dimension)

    return compute_entity_rates(
        exploded, "side", "grain", *map(mask_dimension, _GRAINS["zone_night_hour"])
    )
