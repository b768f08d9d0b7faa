"""Audits of the archived attempts and of the matcher that produced them."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import audits, matching
from ridegauge.plans.inputs import Inputs


def attempt_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues and duplicates in the attempts received each day."""
    return audits.quality_profile(Inputs(spark, data_dir).table("attempts"))


def matching_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each matching run attempted every pair exactly once and matched no request or driver twice."""
    return audits.run_audit(Inputs(spark, data_dir).attempts())


def matching_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's match count with the maximum possible, to distinguish poor matching from low supply."""
    return matching.compute_headroom(Inputs(spark, data_dir).attempts())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of each allowed lateness threshold on the five-minute rates."""
    return audits.lateness_costs(Inputs(spark, data_dir).attempts())
