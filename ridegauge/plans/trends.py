"""Time series analysis of each zone's full rate history."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import trends
from ridegauge.plans.inputs import Inputs


def smoothed_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's smoothed rate at every stored tick, over the last 3 rates and over the full history."""
    return trends.compute_smoothed_series(Inputs(spark, data_dir).table("rate_history"))


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest smoothing factors and lookback lengths per side and zone to find which best predict the next rate."""
    return trends.backtest_smoothing(Inputs(spark, data_dir).table("rate_history"))


def rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rates that are z-score outliers relative to their zone's previous 30 rates."""
    return trends.detect_anomalies(Inputs(spark, data_dir).table("rate_history"))
