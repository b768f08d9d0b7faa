"""Strict field parsers and the log rising factorial used by the models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for numbers in attempt lines and WKT polygons.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER = r"[+-]?+[0-9]++"

_EXACT_FACTORS = 24


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Returns false for NaN, which Spark orders above infinity, and null for null."""
    return F.abs(value.cast("double")) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a decimal, allowing surrounding spaces, or return null. A plain cast would also accept `NaN` and `1f`."""
    return F.when(text.rlike(rf"\A *+{DECIMAL} *+\z"), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no surrounding whitespace, or return null."""
    return F.when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast("long"))


def parse_boolean(text: Column) -> Column:
    """Parse a case-insensitive `true` or `false` with no surrounding whitespace, or return null.

    A plain cast would also accept `1` and `yes`.
    """
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def log_rising_factorial(base: Column, n: Column) -> Column:
    """Compute `ln(base * (base + 1) * ... * (base + n - 1))` for a positive base in constant time.

    The logs of the first factors are summed directly. The remainder is the difference of two Stirling series,
    rearranged so that the large terms cancel algebraically, avoiding catastrophic cancellation.
    """

    def stirling_correction(z: Column) -> Column:
        return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)

    exact_sum = F.aggregate(
        F.sequence(F.lit(0), F.lit(_EXACT_FACTORS - 1)),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i < n, F.log(base + i)).otherwise(0.0),
    )
    n_remaining = F.greatest(n - _EXACT_FACTORS, F.lit(0))
    low = base + _EXACT_FACTORS
    high = low + n_remaining
    stirling = (low - 0.5) * F.log1p(n_remaining / low) + n_remaining * (
        F.log(high) - 1
    )
    return exact_sum + stirling + (stirling_correction(high) - stirling_correction(low))
