"""Lightweight statistical models fitted with Spark aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import PERIOD_SECONDS, period_start
from ridegauge.functions.grids import CELL_COLUMNS, MAP_ZOOM, square_cell
from ridegauge.functions.numbers import log_rising_factorial
from ridegauge.operators.attempts import SIDES
from ridegauge.operators.joins import with_join_hint
from ridegauge.operators.rates import (
    aggregate_both_sides,
    compute_entity_rates,
    merge_rates,
    deduplicate_entities,
)
from ridegauge.sources.scratch import materialize

PRIOR_STRENGTHS = tuple(2**power for power in range(11))

_LIKELIHOOD_TOLERANCE = 1e-9
_MIN_PERIODS = 3
_ROW_BYTES = 64


def supply_response(zoned_points: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Fit a least-squares regression of per-period request rate on log(drivers per request) for each zone."""
    periods = aggregate_both_sides(
        deduplicate_entities(zoned_points, "side", "zone_name", period_start(period)),
        "zone_name",
        "period_start",
    )
    ratio = F.col("n_drivers") / F.col("n_requests")
    can_fit = (F.count("*") >= _MIN_PERIODS) & (F.min(ratio) < F.max(ratio))
    return (
        periods.filter("n_requests > 0 AND n_drivers > 0")
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("n_periods"),
            F.when(can_fit, F.regr_slope("request_rate", F.log(ratio))).alias("slope"),
            F.when(can_fit, F.regr_intercept("request_rate", F.log(ratio))).alias(
                "intercept"
            ),
        )
    )


def shrunk_rates(
    points: DataFrame,
    zoom: int = MAP_ZOOM,
    prior_strengths: Sequence[int] = PRIOR_STRENGTHS,
) -> DataFrame:
    """Return entity rates per side and grid cell, shrunk towards the side's overall rate (empirical Bayes).

    The prior has the weight of `strength` additional entities. It is chosen from `prior_strengths` to maximize
    the beta-binomial likelihood of the cell counts.
    """
    cell_rates = materialize(compute_entity_rates(points, "side", *square_cell(zoom)))
    means = merge_rates(cell_rates, "side").select("side", F.col("rate").alias("mean"))
    strength, mean, matched, total = map(
        F.col, ("strength", "mean", "matched", "total")
    )
    log_likelihood = (
        log_rising_factorial(strength * mean, matched)
        + log_rising_factorial(strength * (1 - mean), total - matched)
        - log_rising_factorial(strength.cast("double"), total)
    )
    best_priors = (
        cell_rates.groupBy("side", "matched", "total")
        .count()
        .join(means, "side")
        .withColumn("strength", F.explode(F.lit(list(prior_strengths))))
        .groupBy("side", "mean", "strength")
        .agg(
            F.sum(
                F.when(
                    (mean > 0) & (mean < 1), F.col("count") * log_likelihood
                ).otherwise(0.0)
            ).alias("likelihood")
        )
        .withColumn("best", F.max("likelihood").over(Window.partitionBy("side")))
        .filter(F.col("likelihood") >= F.col("best") - _LIKELIHOOD_TOLERANCE)
        .groupBy("side", "mean")
        .agg(F.min("strength").alias("strength"))
    )
    rate = (matched + strength * mean) / (total + strength)
    side_priors = with_join_hint(best_priors, len(SIDES) * _ROW_BYTES)
    return cell_rates.join(side_priors, "side").select(
        "side", *CELL_COLUMNS, "matched", "total", "strength", rate.alias("rate")
    )
