"""Validate match attempts and extract their request and driver points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.sources.inputs import ATTEMPT_FIELDS, COORDINATES

SIDES = ("request", "driver")
POINT_COLUMNS = ("longitude", "latitude")
RUN_KEYS = ("matching_id", "computed_at")


def filter_valid_attempts(attempts: DataFrame) -> DataFrame:
    """Drop attempts with a null, NaN or infinite field. All other operators expect input filtered this way."""
    not_null_checks = [f"{name} IS NOT NULL" for name in ATTEMPT_FIELDS]
    finite_checks = [f"abs({name}) < double('inf')" for name in COORDINATES]
    return attempts.filter(" AND ".join(not_null_checks + finite_checks))


def side_points(attempts: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Return one row per attempt and side, adding that side's `entity_id`, `longitude` and `latitude`.

    Both sides come from a single scan, so they share all downstream joins and shuffles.
    """
    if not sides or not set(sides) <= set(SIDES):
        raise ValueError(f"sides must be among {SIDES}, got {sides!r}")
    side = F.lit(sides[0]) if len(sides) == 1 else F.explode(F.lit(list(sides)))
    return attempts.withColumn("side", side).selectExpr(
        "*",
        "if(side = 'request', request_id, driver_id) AS entity_id",
        "if(side = 'request', request_longitude, driver_longitude) AS longitude",
        "if(side = 'request', request_latitude, driver_latitude) AS latitude",
    )


def request_points(attempts: DataFrame) -> DataFrame:
    """Return the request-side point of each attempt."""
    return side_points(attempts, ["request"])


def driver_points(attempts: DataFrame) -> DataFrame:
    """Return the driver-side point of each attempt."""
    return side_points(attempts, ["driver"])


def pickups(attempts: DataFrame) -> DataFrame:
    """Return one row per request and request point, with `is_match` true if any attempt there matched."""
    return (
        request_points(attempts)
        .groupBy("request_id", *POINT_COLUMNS)
        .agg(F.max("is_match").alias("is_match"))
    )


def earliest_point() -> Column:
    """Aggregate to the point struct with the earliest `computed_at`. Ties go to the lowest longitude, then latitude."""
    return F.min(F.struct("computed_at", *POINT_COLUMNS)).dropFields("computed_at")


def latest_point() -> Column:
    """Aggregate to the point struct with the latest `computed_at`, breaking ties as in `earliest_point`."""
    return F.min(
        F.struct(F.bitwise_not("computed_at").alias("age"), *POINT_COLUMNS)
    ).dropFields("age")
