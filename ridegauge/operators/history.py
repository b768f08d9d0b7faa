"""Query the rate document history by location and time, deduplicate it and track polygon versions.

A document holds one side's rate for a zone and tick, along with the zone's polygon at that time. There are far
fewer polygons than documents, so geometry is computed once per distinct polygon and joined back on its fingerprint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridegauge.functions import geometry, smoothing
from ridegauge.functions.grids import CELL_COLUMNS
from ridegauge.operators.attempts import SIDES
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.ordering import number_rows, with_bounded_window_columns
from ridegauge.operators.trapezoids import holds, decompose_polygons
from ridegauge.sources.scratch import materialize

SERIES_KEYS = ("side", "zone_name")
DOCUMENT_COLUMNS = ("doc_id", *SERIES_KEYS, "computed_at", "rate")

_RINGS_FIELD = "polygon.coordinates"
# Up to this many rows, Spark applies a top-k limit before the shuffle.
_TOP_K_ROWS = 1000
_MAX_PUSHDOWN_IDS = 5000


def newest_first() -> list[Column]:
    """Return the sort order for lookups: newest first, with ties broken by zone name and document ID."""
    return [F.desc("computed_at"), F.asc("zone_name"), F.asc("doc_id")]


def as_of(history: DataFrame, time: int) -> DataFrame:
    """Return the documents computed at or before `time`."""
    return history.filter(F.col("computed_at") <= time)


def distinct_shapes(history: DataFrame, shape_refs: DataFrame) -> DataFrame:
    """Return `shape_id` and `rings` for the polygons that `shape_refs` references by `shape_id` and `doc_id`.

    Fetching one document per shape avoids sorting or shuffling polygons. Small ID lists are pushed down to the scan.
    """
    representatives = shape_refs.groupBy("shape_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    doc_ids = [row.doc_id for row in representatives.take(_MAX_PUSHDOWN_IDS + 1)]
    if len(doc_ids) <= _MAX_PUSHDOWN_IDS:
        documents = history.filter(F.col("doc_id").isin(doc_ids))
    else:
        documents = join_aggregate(history, representatives, ["doc_id"], "left_semi")
    return documents.select(
        geometry.shape_id(_RINGS_FIELD), F.col(_RINGS_FIELD).alias("rings")
    )


def valid_shapes(history: DataFrame, shape_refs: DataFrame) -> DataFrame:
    """Return the `distinct_shapes` that are valid polygons and can therefore cover a point."""
    return distinct_shapes(history, shape_refs).filter(
        geometry.is_valid_polygon("rings")
    )


def with_shape_id(history: DataFrame) -> DataFrame:
    """Replace each document's polygon with its `shape_id`."""
    return history.select(*DOCUMENT_COLUMNS, geometry.shape_id(_RINGS_FIELD))


def filter_covering_point(
    history: DataFrame, longitude: float, latitude: float
) -> DataFrame:
    """Return the documents whose stored polygon covers the given point."""
    return history.filter(geometry.covers(_RINGS_FIELD, longitude, latitude)).select(
        *DOCUMENT_COLUMNS
    )


def look_up(
    history: DataFrame,
    side: str,
    longitude: float,
    latitude: float,
    time: int,
    p: int,
    alpha: float,
) -> DataFrame:
    """Return one row with `n_rates` and the smoothed `result` of a point's latest `|p|` rates (all if `p` is 0)."""
    return smooth_latest_rates(
        filter_covering_point(
            as_of(filter_by_side(history, side), time), longitude, latitude
        ),
        p,
        alpha,
    )


def filter_by_side(rates: DataFrame, side: str) -> DataFrame:
    """Return one side's rates. An unknown side raises `ValueError` so a typo is not mistaken for missing history."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, got {side!r}")
    return rates.filter(F.col("side") == side)


def smooth_latest_rates(documents: DataFrame, p: int, alpha: float) -> DataFrame:
    """Compute `n_rates` and the smoothed `result` over the latest `|p|` documents (all if `p` is 0)."""
    if 0 < abs(p) <= _TOP_K_ROWS:
        ranked = get_latest_per_key(
            documents.orderBy(*newest_first()).limit(abs(p)), ["side"], abs(p)
        )
    else:
        ranked = number_rows(documents, [], newest_first(), name="recency")
        ranked = ranked.filter(F.col("recency") < smoothing.depth(F.lit(p)))
    return smooth_ranked_rates(ranked, [], alpha).drop("newest_at")


def get_latest_per_key(documents: DataFrame, keys: Sequence[str], p: int) -> DataFrame:
    """Return the latest `p` documents per key with a zero-based `recency` rank. Intended for small `p`.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most `p` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first()))
    latest = documents.withColumn("recency", row_number).filter(F.col("recency") <= p)
    return latest.withColumn("recency", F.col("recency").cast("long") - 1)


def smooth_ranked_rates(
    ranked: DataFrame, keys: Sequence[str], alpha: float
) -> DataFrame:
    """Compute `n_rates`, `newest_at` and the smoothed `result` per key from documents ranked by `recency`."""
    result = F.coalesce(
        F.sum(smoothing.weight(alpha, "recency") * F.col("rate")), F.lit(0.0)
    )
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("n_rates"),
        F.max("computed_at").alias("newest_at"),
        result.alias("result"),
    )


def build_smoothed_heatmap(
    history: DataFrame, p: int, alpha: float, zoom: int = 9
) -> DataFrame:
    """Compute the smoothed lookup result per side at the centre of every cell that has history.

    Only the latest `p` documents per side and polygon can affect the result, so the rest are filtered out first.
    """
    candidates = materialize(
        get_latest_per_key(with_shape_id(history), ["side", "shape_id"], p)
    )
    cells = decompose_polygons(valid_shapes(history, candidates), "shape_id")
    for cell_column, axis in zip(CELL_COLUMNS, "xy"):
        cells = cells.selectExpr(
            "*",
            f"explode(sequence(floor({axis}_low * {2**zoom}), floor({axis}_high * {2**zoom}))) AS {cell_column}",
        )
    covered_cells = cells.filter(
        holds(
            *[f"(({cell_column} + 0.5D) / {2**zoom})" for cell_column in CELL_COLUMNS]
        )
    ).select("shape_id", *CELL_COLUMNS)
    cell_documents = candidates.join(materialize(covered_cells), "shape_id")
    return smooth_ranked_rates(
        get_latest_per_key(cell_documents, ["side", *CELL_COLUMNS], p),
        ["side", *CELL_COLUMNS],
        alpha,
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate documents that differ only in `doc_id`, keeping the lowest ID and the group size as `n_copies`."""
    return (
        history.groupBy(*SERIES_KEYS, "computed_at", "rate", "polygon")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
        .select(*DOCUMENT_COLUMNS, "polygon", "n_copies")
    )


def build_shape_versions(history: DataFrame) -> DataFrame:
    """Return one row per run of a zone's consecutive documents with the same polygon, with its time range and `rings`.

    Each version spans two consecutive *boundaries*. A boundary is either a document whose polygon differs
    from the previous one or the end of the zone's history.
    """
    documents = history.select(
        "zone_name", "computed_at", "doc_id", geometry.shape_id(_RINGS_FIELD)
    )
    numbered = number_rows(documents, ["zone_name"], ["computed_at", "doc_id"])

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "shape_before": F.lag("shape_id").over(window),
            "time_before": F.lag("computed_at").over(window),
        }

    with_previous = with_bounded_window_columns(
        numbered, ["zone_name"], build_lag_columns, before=1
    )
    shape_changes = with_previous.filter(
        ~F.col("shape_id").eqNullSafe(F.col("shape_before"))
    )
    history_ends = numbered.groupBy("zone_name").agg(
        F.count("*").alias("position"), F.max("computed_at").alias("time_before")
    )
    boundaries = shape_changes.select(
        *history_ends.columns, "computed_at", "shape_id"
    ).unionByName(history_ends, allowMissingColumns=True)
    boundaries = number_rows(boundaries, ["zone_name"], ["position"], name="break_no")

    version_starts = boundaries.selectExpr(
        "zone_name",
        "break_no + 1 AS version_no",
        "computed_at AS first_at",
        "position AS start",
        "shape_id",
    )
    version_ends = boundaries.selectExpr(
        "zone_name",
        "break_no AS version_no",
        "time_before AS last_at",
        "computed_at AS next_at",
        "position",
    )
    return (
        version_starts.join(version_ends, ["zone_name", "version_no"])
        .join(distinct_shapes(history, numbered), "shape_id")
        .select(
            "zone_name",
            "version_no",
            "first_at",
            "last_at",
            "next_at",
            (F.col("position") - F.col("start")).alias("n_documents"),
            geometry.vertex_count("rings").alias("n_vertices"),
            "rings",
        )
    )
