"""Weights for truncated exponential smoothing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLIMITED = 2**63 - 1

# exp(x) underflows to exactly 0.0 in double precision for x <= -746.
UNDERFLOW_EXPONENT = 746.0


def weight(alpha: Column | float, lag: Column | str) -> Column:
    """Return the unnormalised weight `alpha * (1 - alpha) ** lag`, where the latest rate has lag 0."""
    return F.lit(alpha) * F.pow(1 - F.lit(alpha), lag)


def depth(p: Column) -> Column:
    """Return the number of rates a lookup requests: `abs(p)`, or `UNLIMITED` when `p` is 0."""
    return F.when((p == 0) | (p < -UNLIMITED), UNLIMITED).otherwise(F.abs(p))


def zero_weight_cutoff(alpha: Column) -> Column:
    """Return a lag at and beyond which all weights are exactly 0.0, so older rates cannot affect the sum."""
    decay = F.abs(1 - alpha)
    return (
        F.when(alpha == 0, 0)
        .when(decay == 0, 1)
        .when(decay < 1, F.ceil(-UNDERFLOW_EXPONENT / F.log(decay)))
        .otherwise(UNLIMITED)
    )
