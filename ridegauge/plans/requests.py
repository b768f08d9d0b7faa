"""Rider-side queries: wait times, pickup distances and unserved requests."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import requests
from ridegauge.operators.hotspots import find_hotspots
from ridegauge.operators.missed_supply import find_missed_supply
from ridegauge.plans.inputs import Inputs


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request with its wait time and matched driver."""
    return requests.outcomes(Inputs(spark, data_dir).attempts())


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 wait time until a match, per zone and night."""
    inputs = Inputs(spark, data_dir)
    return requests.compute_wait_percentiles(inputs.attempts(), inputs.zones())


def request_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to match per hour, treating abandoned requests as censored."""
    return requests.compute_survival_curve(Inputs(spark, data_dir).attempts())


def pickup_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate by pickup distance and by whether the driver was the nearest one attempted."""
    return requests.compute_distance_profile(Inputs(spark, data_dir).attempts())


def missed_nearby_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the available drivers within 500 metres and one minute of each unserved request's last attempt."""
    return find_missed_supply(Inputs(spark, data_dir).attempts())


def unserved_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each night's unserved requests by density (DBSCAN), regardless of zone or grid boundaries."""
    return find_hotspots(Inputs(spark, data_dir).attempts())
