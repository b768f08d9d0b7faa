"""Match rates per zone, and the time series and reports derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.functions.clock import night, period_start
from ridegauge.operators import rates, series
from ridegauge.plans.inputs import Inputs


def attempt_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each attempt into a request point and a driver point, the input for all maps."""
    points = (
        Inputs(spark, data_dir)
        .points()
        .withColumn("match_flag", F.col("is_match").cast("int"))
    )
    return points.select(
        "matching_id",
        "side",
        "entity_id",
        "longitude",
        "latitude",
        "match_flag",
        "computed_at",
    )


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join attempts to zones, returning one row per attempt, side and zone covering that side's point."""
    located = Inputs(spark, data_dir).located()
    return located.select(
        "matching_id",
        "request_id",
        "driver_id",
        "computed_at",
        "is_match",
        "side",
        "zone_name",
    )


def zone_tick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core metric: the attempt match rate per side, zone and tick."""
    return rates.compute_tick_rates(Inputs(spark, data_dir).located())


def request_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt match rate per tick, grouped by the rider's zone."""
    return rates.compute_attempt_rates(
        Inputs(spark, data_dir).located("request"), "zone_name", "computed_at"
    )


def driver_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt match rate per tick, grouped by the driver's zone."""
    return rates.compute_attempt_rates(
        Inputs(spark, data_dir).located("driver"), "zone_name", "computed_at"
    )


def fine_zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nightly attempt match rates for the thousands of zones in the draft zone file."""
    inputs = Inputs(spark, data_dir)
    return rates.compute_attempt_rates(
        inputs.draft().locate(inputs.points()), "side", "zone_name", night()
    )


def rates_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt match rate per side, zone and five-minute period."""
    return rates.compute_period_rates(Inputs(spark, data_dir).located())


def entity_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rates of distinct requests and distinct drivers per zone and five-minute period."""
    return rates.compute_entity_rates(
        Inputs(spark, data_dir).located(), "side", "zone_name", period_start()
    )


def rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rates by zone, night and hour for dashboards, counting distinct IDs in each subtotal."""
    return rates.rollup_entity_rates(Inputs(spark, data_dir).located())


def night_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's five-minute and cumulative city-wide rates for both sides, for the nightly plot."""
    return series.night_series(Inputs(spark, data_dir).points())


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled five-minute series per side, zone and night, for charts."""
    return series.forward_fill_rates(Inputs(spark, data_dir).located())


def worst_zones_per_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five zones with the lowest request match rate each night, including their previous night's rate."""
    return series.rank_worst_zones(Inputs(spark, data_dir).located("request"))


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive periods in which most of a zone's requests went unmatched."""
    return series.find_shortage_episodes(Inputs(spark, data_dir).located("request"))


def supply_demand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare waiting requests with available drivers per zone and five-minute period."""
    inputs = Inputs(spark, data_dir)
    return series.compute_supply_and_demand(
        inputs.zones().locate(inputs.points(), keep_uncovered=True)
    )
