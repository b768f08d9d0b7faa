"""Queries that evaluate the current and proposed zones."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.models.zone_design import design_zones
from ridegauge.operators import zoning
from ridegauge.operators.attempts import pickups
from ridegauge.operators.gaps import find_gaps
from ridegauge.operators.zones import parse_draft_zones, parse_zone_polygons
from ridegauge.plans.inputs import Inputs


def uncovered_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests excluded from zone rates because no zone covers them, each with its nearest zone."""
    inputs = Inputs(spark, data_dir)
    return zoning.find_uncovered_pickups(
        pickups(inputs.attempts()), parse_zone_polygons(inputs.table("zones"))
    )


def cross_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rates and supply shares for each pair of request zone and driver zone."""
    inputs = Inputs(spark, data_dir)
    return zoning.compute_cross_zone_rates(inputs.attempts(), inputs.zones())


def rezoning_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each current zone's pickups across the proposed zones."""
    inputs = Inputs(spark, data_dir)
    return zoning.build_crosswalk(
        pickups(inputs.attempts()), inputs.zones(), inputs.draft()
    )


def zone_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone file lines with overlapping polygons, where attempts would be double-counted."""
    return zoning.find_overlaps(
        parse_zone_polygons(
            parse_draft_zones(Inputs(spark, data_dir).table("zone_file"))
        )
    )


def zone_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slivers and larger gaps between the zone file's polygons, where attempts would be excluded from rates."""
    return find_gaps(
        parse_zone_polygons(
            parse_draft_zones(Inputs(spark, data_dir).table("zone_file"))
        )
    )


def balanced_zone_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a zone file of compact zones with balanced demand and a homogeneous match rate within each."""
    inputs = Inputs(spark, data_dir)
    return design_zones(pickups(inputs.attempts()), inputs.zones())
