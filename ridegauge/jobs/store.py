"""Jobs that backfill, upsert, export, migrate, archive and compact stored rates."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ridegauge.functions.clock import SECONDS_PER_DAY
from ridegauge.operators import history
from ridegauge.operators.attempts import side_points
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.rates import TICK_KEYS, compute_tick_rates
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.operators.zones import parse_zone_polygons
from ridegauge.sources.documents import DocumentStore
from ridegauge.sources.inputs import SCHEMAS
from ridegauge.sources.outputs import write_new
from ridegauge.sources.rate_store import RateStore
from ridegauge.sources.scratch import materialize
from ridegauge.sources.stored import StoredTable, new_load_id


class MigrationError(RuntimeError):
    """Raised when the target store does not match the source after a migration."""


def backfill(
    attempts_df: DataFrame,
    zones: ShapeIndex,
    store: RateStore,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Recompute the stored rates for an inclusive UTC date range, leaving other dates unchanged.

    The filter is applied directly to `computed_at`, so it is pushed down to the scan and skips other dates' files.
    """
    start_epoch_day, end_epoch_day = (
        day and (day - date(1970, 1, 1)).days for day in (start_date, end_date)
    )
    if start_date:
        attempts_df = attempts_df.filter(
            F.col("computed_at") >= start_epoch_day * SECONDS_PER_DAY
        )
    if end_date:
        attempts_df = attempts_df.filter(
            F.col("computed_at") < (end_epoch_day + 1) * SECONDS_PER_DAY
        )
    rates_df = compute_tick_rates(zones.locate(side_points(attempts_df)))
    store.replace_days(
        rates_df, store.register(zones), start_epoch_day, end_epoch_day, new_load_id()
    )


def merge_attempts(
    attempts_df: DataFrame, zones: ShapeIndex, store: RateStore, load_id: str
) -> DataFrame:
    """Aggregate attempts and add their counts to the stored rates. Idempotent per `load_id`.

    Returns every stored rate with its `previous_rate` and the upsert `outcome`: inserted, updated or kept.
    """
    previous_df = store.read().selectExpr(
        *TICK_KEYS, "zoning", "rate AS previous_rate", "total AS previous_total"
    )
    store.add(
        compute_tick_rates(zones.locate(side_points(attempts_df))),
        store.register(zones),
        load_id,
    )
    outcome = (
        F.when(F.col("previous_total").isNull(), "inserted")
        .when(F.col("previous_total") == F.col("total"), "kept")
        .otherwise("updated")
    )
    merged_df = store.read().join(previous_df, [*TICK_KEYS, "zoning"], "left")
    return merged_df.select(
        *TICK_KEYS,
        "matched",
        "total",
        "rate",
        "previous_rate",
        outcome.alias("outcome"),
    )


def export_documents(store: RateStore, target: DocumentStore) -> None:
    """Write each stored rate as a document with the GeoJSON polygon that it was computed with.

    Polygons are joined at export time to avoid shuffling them with attempts. For a zone with multiple polygons,
    the one whose WKT sorts first is used.
    """
    zone_keys = ["zoning", "zone_name"]
    polygon = F.struct(
        F.lit("Polygon").alias("type"), F.min_by("rings", "wkt").alias("coordinates")
    )
    polygons_df = (
        parse_zone_polygons(store.shapes.read())
        .groupBy(*zone_keys)
        .agg(polygon.alias("polygon"))
    )
    documents_df = join_aggregate(store.read(), polygons_df, zone_keys)
    for side in target.collections:
        target.write(documents_df, side)


def import_documents(source: DocumentStore, location: str) -> DataFrame:
    """Load exported documents into a rate history table for lookups, assigning each a new `doc_id`."""
    return write_new(
        source.read().withColumn("doc_id", F.monotonically_increasing_id()), location
    )


def migrate(documents_df: DataFrame, target: DocumentStore) -> DataFrame:
    """Copy a rate history from a table or another store into `target`, and return the target's contents.

    Existing collections are skipped, so an interrupted migration can be rerun. The entire target is always
    validated against the source, and any mismatch raises `MigrationError`.
    """
    for side in target.collections:
        if not target.has(side):
            target.write(documents_df, side)
    expected = _checksum(documents_df)
    actual = _checksum(target.read())
    if actual != expected:
        raise MigrationError(
            f"{target.location} holds {actual}, and its source {expected}"
        )
    return target.read()


def archive_history(
    documents_df: DataFrame,
    live_location: str,
    archive_location: str,
    cutoff: int,
    depth: int,
) -> DataFrame:
    """Move documents older than `cutoff` to the archive table, and publish the rest as the live table.

    The latest `depth` documents before the cutoff are retained per side, zone and polygon, so lookups at or after
    `cutoff` within that depth are unaffected. `documents_df` may be the live table itself. The archive is written
    first and skips already archived documents, so an interrupted run loses no data and can be rerun to finish.
    Returns the union of both tables, labeled by `tier`.
    """
    spark = documents_df.sparkSession
    is_before_cutoff = F.col("computed_at") < cutoff
    tiers = {"live": live_location, "archive": archive_location}
    tiers = {
        tier: StoredTable(spark, location, SCHEMAS["rate_history"])
        for tier, location in tiers.items()
    }
    old_df = documents_df.filter(is_before_cutoff)
    latest_old_df = history.get_latest_per_key(
        history.with_shape_id(old_df), [*history.SERIES_KEYS, "shape_id"], depth
    )
    retained_ids_df = materialize(latest_old_df.select("doc_id"))
    excluded_ids_df = retained_ids_df.union(tiers["archive"].read().select("doc_id"))
    tiers["archive"].append(
        old_df.join(excluded_ids_df, "doc_id", "left_anti"), new_load_id()
    )
    tiers["live"].replace(
        documents_df.filter(~is_before_cutoff).unionByName(
            old_df.join(retained_ids_df, "doc_id", "left_semi")
        ),
        new_load_id(),
    )
    return DataFrame.union(
        *[table.read().withColumn("tier", F.lit(tier)) for tier, table in tiers.items()]
    )


def compact_history(documents_df: DataFrame, location: str) -> DataFrame:
    """Deduplicate the history, publish it as the table at `location`, and return the stored result.

    The input is not modified and the new version is committed atomically, so an interrupted run loses no data.
    """
    compacted_df = history.deduplicate_history(documents_df)
    table = StoredTable(documents_df.sparkSession, location, compacted_df.schema)
    table.replace(compacted_df, new_load_id())
    return table.read()


def _checksum(documents_df: DataFrame) -> Row:
    """Compute a row count and an order-independent checksum of all values, without shuffling documents."""
    row_hash = F.xxhash64(F.to_json(F.struct(*history.DOCUMENT_COLUMNS, "polygon")))
    return documents_df.agg(
        F.count("*").alias("documents"),
        F.sum(row_hash.cast("decimal(38)")).alias("checksum"),
    ).first()
