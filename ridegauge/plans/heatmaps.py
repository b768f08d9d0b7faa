"""Heat maps on square and hexagonal grids."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import heatmaps
from ridegauge.operators.attempts import pickups
from ridegauge.plans.inputs import Inputs


def heatmap_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and driver rates as separate columns, per 1/128-degree cell and five-minute period."""
    return heatmaps.square_heatmap(Inputs(spark, data_dir).points())


def heatmap_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and driver rates per hexagonal cell and five-minute period."""
    return heatmaps.hex_heatmap(Inputs(spark, data_dir).points())


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nightly heat map at six zoom levels, with counts that roll up from each level to the next."""
    return heatmaps.build_zoom_pyramid(Inputs(spark, data_dir).points())


def heatmap_neighbour_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the nightly heat map by blending each cell with its eight neighbours."""
    return heatmaps.smooth_with_neighbours(Inputs(spark, data_dir).points())


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree heat map, splitting cells with more than 50 pickups so dense areas get finer resolution."""
    return heatmaps.adaptive_cells(pickups(Inputs(spark, data_dir).attempts()))


def shortage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each night's connected regions of cells with low request match rates."""
    return heatmaps.shortage_regions(Inputs(spark, data_dir).points("request"))
