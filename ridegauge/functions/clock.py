"""Bucket epoch seconds into periods, days and nights using arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SECONDS = 300
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def floor_to_interval(epoch_seconds: Column | str, interval_seconds: int) -> Column:
    """Round a time down to the start of its epoch-aligned, half-open interval."""
    return F.try_subtract(epoch_seconds, F.pmod(epoch_seconds, F.lit(interval_seconds)))


def period_start(period_seconds: int = PERIOD_SECONDS) -> Column:
    """Return the start of the period containing `computed_at`."""
    return floor_to_interval("computed_at", period_seconds).alias("period_start")


def utc_day(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return F.date_from_unix_date(
        F.floor(F.try_divide(epoch_seconds, F.lit(SECONDS_PER_DAY))).try_cast("int")
    )


def night(epoch_seconds: Column | str = "computed_at") -> Column:
    """Return the start date of the night containing the given time. Nights run from noon to noon UTC."""
    return utc_day(F.try_subtract(epoch_seconds, F.lit(SECONDS_PER_DAY // 2))).alias(
        "night"
    )


def utc_hour(epoch_seconds: Column | str = "computed_at") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (
        F.floor(F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)
        .cast("int")
        .alias("utc_hour")
    )


def ceil_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding fractional seconds up."""
    has_fraction = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000)) > 0
    return F.unix_seconds(timestamp) + has_fraction.cast("long")


def received_later_than(epoch_seconds: Column, allowed_lateness: int) -> Column:
    """Check whether `received_at` is over `allowed_lateness` seconds after a time, with subsecond precision."""
    return ceil_epoch_seconds("received_at") - allowed_lateness > epoch_seconds
