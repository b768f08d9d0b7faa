"""Approximate queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import sketches
from ridegauge.plans.inputs import Inputs
from ridegauge.sources.outputs import write_new
from ridegauge.sources.scratch import create_scratch_folder


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests and drivers seen and matched per zone, nightly and overall, from stored sketches."""
    entity_sketches = sketches.build_entity_sketches(Inputs(spark, data_dir).located())
    return sketches.estimate_entity_counts(
        write_new(
            entity_sketches, f"{create_scratch_folder(spark, 'sketches')}/summaries"
        )
    )


def approx_pickup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of pickup distance for each zone's matches."""
    return sketches.estimate_pickup_quantiles(
        Inputs(spark, data_dir).located("request")
    )


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells with the most failed attempts (heavy hitters)."""
    return sketches.find_hot_cells(Inputs(spark, data_dir).points("request"))


def approx_driver_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the driver overlap between each pair of zones."""
    return sketches.estimate_driver_overlap(Inputs(spark, data_dir).located("driver"))
