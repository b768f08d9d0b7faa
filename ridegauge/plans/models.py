"""Models fitted on the archived attempts."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.models import centres, fits, predictions
from ridegauge.operators.attempts import POINT_COLUMNS
from ridegauge.plans.inputs import Inputs


def match_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of each pair attempted on the latest night, training on earlier nights."""
    return predictions.match_probability(Inputs(spark, data_dir).attempts())


def request_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each request on the latest night goes unserved, as of its first tick."""
    return predictions.request_failure(Inputs(spark, data_dir).attempts())


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's request rate five minutes ahead for the latest night."""
    inputs = Inputs(spark, data_dir)
    return predictions.rate_forecast(
        inputs.zones().locate(inputs.points("request"), keep_uncovered=True)
    )


def supply_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each zone's request rate on the log of its driver-to-request ratio."""
    return fits.supply_response(Inputs(spark, data_dir).located())


def shrunk_cell_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rates per grid cell, shrinking sparse cells towards the city-wide rate with a fitted prior strength."""
    return fits.shrunk_rates(Inputs(spark, data_dir).points())


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster in-zone demand into twelve centres, as candidate waiting locations or centres for new zones."""
    return centres.demand_centres(
        Inputs(spark, data_dir)
        .located("request")
        .select("request_id", *POINT_COLUMNS)
        .distinct()
    )
