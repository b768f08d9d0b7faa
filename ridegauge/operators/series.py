"""Match rate time series for charts and nightly reports.

The windows here run over periods or nights that are already aggregated, so their size depends on the
time range rather than the number of attempts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import PERIOD_SECONDS, night, period_start
from ridegauge.operators.attempts import SIDES
from ridegauge.operators.rates import (
    compute_attempt_rates,
    aggregate_both_sides,
    compute_entity_rates,
    deduplicate_entities,
)


def night_series(points: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Compute city-wide entity rates for both sides, per period and cumulatively within each night.

    Running distinct counts are computed as running sums of first occurrences, which avoids accumulating sets of ids.
    """
    entity_window = Window.partitionBy("side", "entity_id", "night").orderBy(
        "period_start"
    )
    entities = (
        deduplicate_entities(points, "side", period_start(period))
        .withColumn("night", night("period_start"))
        .withColumn("is_new", F.count("*").over(entity_window) == 1)
        .withColumn(
            "is_new_match",
            F.col("is_match") & (F.count_if("is_match").over(entity_window) == 1),
        )
    )
    first_seen_counts = {
        f"{side}_{flag}": F.count_if((F.col("side") == side) & F.col(flag))
        for side in SIDES
        for flag in ("is_new", "is_new_match")
    }
    night_window = Window.partitionBy("night").orderBy("period_start")
    cumulative_rates = {
        f"{side}_rate_so_far": F.sum(f"{side}_is_new_match").over(night_window)
        / F.sum(f"{side}_is_new").over(night_window)
        for side in SIDES
    }
    return (
        aggregate_both_sides(entities, "night", "period_start", **first_seen_counts)
        .withColumns(cumulative_rates)
        .drop(*first_seen_counts)
    )


def forward_fill_rates(located: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Compute attempt rates per side, zone and period, forward-filling gaps within each night."""
    rates = compute_attempt_rates(
        located, "side", "zone_name", period_start(period)
    ).withColumn("night", night("period_start"))
    next_period_start = F.lead("period_start").over(
        Window.partitionBy("side", "zone_name", "night").orderBy("period_start")
    )
    n_empty = F.coalesce(
        ((next_period_start - F.col("period_start")) / period).cast("long") - 1,
        F.lit(0),
    )
    filled = rates.withColumn("n_empty", n_empty).selectExpr(
        "*", "explode(sequence(0, n_empty)) AS periods_stale"
    )
    return filled.select(
        "side",
        "zone_name",
        "night",
        (F.col("period_start") + F.col("periods_stale") * period).alias("period_start"),
        F.when(F.col("periods_stale") == 0, F.col("total")).otherwise(0).alias("total"),
        "rate",
        "periods_stale",
    )


def rank_worst_zones(
    located_requests: DataFrame, n_zones: int = 5, min_requests: int = 5
) -> DataFrame:
    """Rank the zones with the lowest request match rates each night, including their previous night's rate."""
    nightly_rates = compute_entity_rates(located_requests, night(), "zone_name")
    zone_window = Window.partitionBy("zone_name").orderBy("night")
    is_consecutive = F.datediff("night", F.lag("night").over(zone_window)) == 1
    rank_window = Window.partitionBy("night").orderBy(
        "rate", F.desc("total"), "zone_name"
    )
    return (
        nightly_rates.withColumn(
            "previous_rate", F.when(is_consecutive, F.lag("rate").over(zone_window))
        )
        .filter(F.col("total") >= min_requests)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n_zones)
        .select(
            "night", "place", "zone_name", "matched", "total", "rate", "previous_rate"
        )
    )


def find_shortage_episodes(
    located_requests: DataFrame, threshold: float = 0.5, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Find runs of consecutive periods in which a zone's request match rate stayed below `threshold`."""
    shortage_periods = compute_entity_rates(
        located_requests, "zone_name", period_start(period)
    ).filter(F.col("rate") < threshold)
    # Gaps and islands: the period index minus its row number is constant across consecutive shortage periods.
    rank = F.row_number().over(Window.partitionBy("zone_name").orderBy("period_start"))
    return (
        shortage_periods.withColumn(
            "episode", F.expr(f"period_start DIV {period}") - rank
        )
        .groupBy("zone_name", "episode")
        .agg(
            F.min("period_start").alias("start_at"),
            F.try_add(F.max("period_start"), F.lit(period)).alias("end_at"),
            F.count("*").alias("n_periods"),
            F.min("rate").alias("min_rate"),
            F.sum(F.col("total") - F.col("matched")).alias("n_unmatched"),
        )
        .drop("episode")
    )


def compute_supply_and_demand(
    points: DataFrame, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Count requests and drivers per zone and period, and how many had no match anywhere in that period.

    `points` must include uncovered points, with a null `zone_name`, because matches outside all zones also count.
    """
    matched_anywhere = F.max("is_match").over(
        Window.partitionBy("side", "entity_id", "period_start")
    )
    is_request = F.col("side") == "request"
    is_unmatched = ~F.col("is_match")
    return (
        deduplicate_entities(points, "side", "zone_name", period_start(period))
        .withColumn("is_match", matched_anywhere)
        .filter(F.col("zone_name").isNotNull())
        .groupBy("zone_name", "period_start")
        .agg(
            F.count_if(is_request).alias("n_requests"),
            F.count_if(~is_request).alias("n_drivers"),
            F.count_if(is_request & is_unmatched).alias("n_unserved"),
            F.count_if(~is_request & is_unmatched).alias("n_idle"),
        )
        .withColumn("drivers_per_request", F.try_divide("n_drivers", "n_requests"))
    )
