"""Fleet queries: driver movement, retention and ride distribution."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import fleet
from ridegauge.plans.inputs import Inputs


def driver_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean duration of driver moves by origin and destination zone."""
    inputs = Inputs(spark, data_dir)
    return fleet.zone_flows(inputs.attempts(), inputs.zones())


def driver_flow_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of drivers over grid cells from their observed transitions."""
    return fleet.steady_state(Inputs(spark, data_dir).attempts())


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver retention, with cohorts defined by first active night and whether it included a match."""
    return fleet.retention(Inputs(spark, data_dir).attempts())


def driver_match_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each night's rides are distributed across drivers."""
    return fleet.match_concentration(Inputs(spark, data_dir).attempts())


def driver_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver IDs with impossible speeds, which come from shared logins or bad GPS fixes and distort rates."""
    return fleet.position_jumps(Inputs(spark, data_dir).attempts())
