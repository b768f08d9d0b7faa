"""Train on earlier nights and predict probabilities for the held-out latest night."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to_interval,
)
from ridegauge.sources.scratch import materialize

# Regularization has the weight of this many examples, so it only matters for small training sets.
_PRIOR_EXAMPLES = 10.0


def latest_night(df: DataFrame) -> Column:
    """Return the maximum `night` in `df` as a literal column."""
    return F.date_from_unix_date(F.lit(df.agg(F.unix_date(F.max("night"))).first()[0]))


def predict_night(
    examples: DataFrame,
    holdout_night: Column,
    features: Mapping[str, Column],
    label: Column,
    output_column: str,
) -> DataFrame:
    """Score the examples of `holdout_night` with logistic regression, adding the probability as `output_column`.

    `label` is 0, 1 or a fraction in between, and is only read for earlier nights. Examples with identical
    features are aggregated into weighted rows before fitting. This is lossless, and with coarse features
    it avoids scanning the full dataset on every optimizer iteration.
    """
    feature_array = F.array(*[value.cast("double") for value in features.values()])
    training = materialize(
        examples.filter(F.col("night") < holdout_night)
        .groupBy(feature_array.alias("inputs"))
        .agg(F.sum(label.cast("double")).alias("hits"), F.count("*").alias("n"))
        .selectExpr("inputs", "stack(2, 1D, hits, 0D, n - hits) AS (label, weight)")
        .filter("weight > 0")
    )
    held_out = examples.filter(F.col("night") == holdout_night).withColumn(
        "inputs", feature_array
    )
    return held_out.withColumn(output_column, _fit_logistic_regression(training)).drop(
        "inputs"
    )


def quantize(value: Column, step: float) -> Column:
    """Round a feature to a multiple of `step` so that similar examples can be aggregated."""
    return F.rint(value / step) * step


def time_of_day_features(time_column: str, harmonics: int = 3) -> dict[str, Column]:
    """Return Fourier features for the time of day, at half-hour resolution."""
    angle = F.pmod(
        floor_to_interval(time_column, SECONDS_PER_HOUR // 2), F.lit(SECONDS_PER_DAY)
    ) * (2 * math.pi / SECONDS_PER_DAY)
    return {
        f"{trig_fn.__name__}_{k}": trig_fn(k * angle)
        for k in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    }


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Return the fitted probability as an expression over `inputs`, or a constant for empty or single-class data."""
    positive_weight, total_weight = training.selectExpr(
        "sum(label * weight)", "sum(weight)"
    ).first()
    if not total_weight or positive_weight in (0, total_weight):
        return F.lit(positive_weight / total_weight if total_weight else 0.5)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_EXAMPLES / total_weight,
        maxIter=40,
        tol=1e-4,
    )
    model = regression.fit(training.withColumn("features", array_to_vector("inputs")))
    coefficients = model.coefficients.toArray().tolist()
    logit = model.intercept + sum(
        coefficient * F.col("inputs")[i] for i, coefficient in enumerate(coefficients)
    )
    return 1 / (1 + F.exp(-logit))
