"""Time series calculations over the full rate history of each side and zone.

The history can be heavily skewed towards a downtown zone, so each series is numbered and processed in blocks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridegauge.functions.smoothing import UNDERFLOW_EXPONENT
from ridegauge.operators.history import DOCUMENT_COLUMNS, SERIES_KEYS
from ridegauge.operators.ordering import (
    BLOCK_ROWS,
    block_index,
    number_rows,
    with_bounded_window_columns,
)

ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
DEPTHS = (1, 3, 10, 30)

# Rates are scaled by at most exp(600) within a block, which leaves headroom against double overflow.
_SCALE_EXPONENT = 600
# A z-score that exceeds the threshold by less than this is treated as equal to it.
_ROUNDING_TOLERANCE = 1e-10


def compute_smoothed_series(
    history: DataFrame, alpha: float = 0.1, p: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the exponentially smoothed rate of each series at every tick.

    `smoothed_<p>` uses the latest `p` documents. `smoothed_all` uses the full history and follows the
    recurrence `s = (1 - alpha) * s + alpha * rate`. It is computed as a running sum of scaled rates within
    each block, plus a carry-over from the totals of all earlier blocks whose weight has not underflowed to 0.0.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, got {alpha}")
    decay = F.lit(1 - alpha)
    decay_rate = -math.log1p(-alpha)
    block_rows = min(block_rows, int(_SCALE_EXPONENT / decay_rate))
    row_offset = F.col("position") % block_rows
    numbered = number_rows(
        history.select(*DOCUMENT_COLUMNS),
        SERIES_KEYS,
        ["computed_at", F.desc("doc_id")],
    )

    num_carry_blocks = math.ceil(UNDERFLOW_EXPONENT / decay_rate / block_rows)
    carry_over = (
        numbered.groupBy(
            *SERIES_KEYS, block_index(F.col("position"), block_rows).alias("block")
        )
        .agg(
            F.sum(F.col("rate") * F.pow(decay, block_rows - 1 - row_offset)).alias(
                "total"
            )
        )
        .withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), F.lit(num_carry_blocks - 1)))
        )
        .groupBy(*SERIES_KEYS, (F.col("block") + F.col("skipped") + 1).alias("block"))
        .agg(
            F.sum(F.col("total") * F.pow(decay, F.col("skipped") * block_rows)).alias(
                "carried"
            )
        )
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        scaled_rate = F.when(
            ~F.col("is_copy"), F.col("rate") * F.pow(decay, -row_offset)
        )
        return {
            "own": F.sum(scaled_rate).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            f"smoothed_{p}": sum(
                alpha * (1 - alpha) ** i * F.lag("rate", i, 0.0).over(window)
                for i in range(p)
            ),
            "next_at": F.lead("computed_at").over(window),
        }

    smoothed_all = (
        alpha
        * F.pow(decay, row_offset)
        * (F.col("own") + decay * F.coalesce("carried", F.lit(0.0)))
    )
    return (
        with_bounded_window_columns(
            numbered,
            SERIES_KEYS,
            build_window_columns,
            before=p - 1,
            after=1,
            block_rows=block_rows,
        )
        .filter(~F.col("computed_at").eqNullSafe(F.col("next_at")))
        .join(carry_over, [*SERIES_KEYS, "block"], "left")
        .withColumns({"n_rates": F.col("position") + 1, "smoothed_all": smoothed_all})
        .select(*SERIES_KEYS, "computed_at", "n_rates", f"smoothed_{p}", "smoothed_all")
    )


def backtest_smoothing(
    history: DataFrame, alphas: Sequence[float] = ALPHAS, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Compute the mean squared error of one-step-ahead rate forecasts for each series, alpha and depth."""
    ticks = history.groupBy(*SERIES_KEYS, "computed_at").agg(
        F.avg("rate").alias("rate")
    )
    lags = [f"lag_{i}" for i in range(1, max(depths) + 1)]
    lagged = with_bounded_window_columns(
        number_rows(ticks, SERIES_KEYS, ["computed_at"]),
        SERIES_KEYS,
        lambda window: {
            name: F.lag("rate", i).over(window) for i, name in enumerate(lags, 1)
        },
        before=len(lags),
    )
    samples = lagged.filter("position > 0").selectExpr(
        *SERIES_KEYS, "rate", *[f"coalesce({lag}, 0D) AS {lag}" for lag in lags]
    )

    def build_mse_sql(p: int) -> str:
        weighted_sum = " + (1 - alpha) * (".join(lags[:p]) + ")" * (p - 1)
        return f"named_struct('p', {p}L, 'mse', avg(pow(rate - alpha * ({weighted_sum}), 2)))"

    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.round("mse", 13), "p", "alpha"
    )
    return (
        samples.withColumn(
            "alpha", F.explode(F.lit([float(alpha) for alpha in alphas]))
        )
        .groupBy(*SERIES_KEYS, "alpha")
        .agg(
            F.count("*").alias("n_predictions"),
            F.expr(f"array({', '.join(map(build_mse_sql, depths))}) AS errors"),
        )
        .select("*", F.inline("errors"))
        .select(
            *SERIES_KEYS,
            "alpha",
            "p",
            "n_predictions",
            "mse",
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
    )


def detect_anomalies(
    history: DataFrame,
    baseline: int = 30,
    min_baseline: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Return documents whose absolute z-score against the preceding `baseline` documents exceeds `threshold`."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline, -1)
        return {
            "baseline_mean": F.avg("rate").over(baseline_window),
            "spread": F.stddev_samp("rate").over(baseline_window),
        }

    numbered = number_rows(
        history.select(*DOCUMENT_COLUMNS), SERIES_KEYS, ["computed_at", "doc_id"]
    )
    # Spark's running variance is exactly 0 for a constant baseline, so the z-score is null in that case.
    z_score = F.try_divide(F.col("rate") - F.col("baseline_mean"), "spread")
    return (
        with_bounded_window_columns(
            numbered, SERIES_KEYS, build_rolling_stats, before=baseline
        )
        .filter(F.col("position") >= min_baseline)
        .select(*DOCUMENT_COLUMNS, "baseline_mean", z_score.alias("z_score"))
        .filter(F.abs("z_score") > threshold + _ROUNDING_TOLERANCE)
    )
