"""Group near-duplicate embeddings by cosine similarity."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.duplicates import (
    content_digest,
    deduplicate_by_digest,
    tile_key_columns,
    with_component_id,
)
from ridegauge.llm.hyperplanes import NO_CLIQUE, HyperplaneHash
from ridegauge.llm.rows import bounded_sample
from ridegauge.llm.vectors import is_valid_vector
from ridegauge.operators.joins import join_aggregate
from ridegauge.sources.scratch import materialize, materialize_with_metrics, release

BLOCK_ROW_COUNT = 1024
_TILE_KEYS = ("table", "key", "low", "high")


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-5,
    seed: int = 0,
    block_rows: int = BLOCK_ROW_COUNT,
    sample_size: int = 2048,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows share an edge if LSH makes them candidates and their double-precision cosine similarity is at least
    `threshold`. A pair exactly at the threshold is missed with `miss_probability`, and closer pairs far less often.
    `n_links` counts a row's direct neighbours, `component_id` is the smallest id in its connected component,
    and `kept` is true if that id equals `vec_id`.

    Invalid vectors (see `is_valid_vector`) have no edges, and short ones are zero-padded. Rows are grouped by vector
    only, so duplicate rows are connected to each other; a null id is the smallest only if its group has no other id.
    Other columns are ignored, and empty input returns no rows.

    A sample of at most `sample_size` vectors is used to locate large near-duplicate clusters. Edges within their
    cores are then counted in linear time. Sampling can affect performance, but never adds or drops an edge.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    keyed = embeddings.select("vec_id", "embedding", content_digest(F.col("embedding")))
    nodes, metrics = materialize_with_metrics(
        deduplicate_by_digest(
            keyed.filter(is_valid_vector(F.col("embedding"))), "vec_id"
        ),
        distinct="count(*)",
        dimensions="coalesce(max(size(embedding)), 1)",
    )
    # Target half a block per bucket on average, so random variation alone does not force a bucket to be split.
    n_buckets = 2 * metrics.distinct / block_rows
    lsh = HyperplaneHash.designed_for(
        threshold, metrics.dimensions, n_buckets, miss_probability, seed
    )
    sample = bounded_sample(
        nodes.select("embedding"), metrics.distinct, sample_size, seed
    )
    centres = lsh.crowd_centres(sample.toArrow()["embedding"])

    @F.arrow_udf("sketch binary, keys array<bigint>, clique bigint")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return lsh.hash(vectors, centres)

    hashed = nodes.select(
        "node", "copies", hash_vectors("embedding").alias("hash")
    ).select("node", "copies", "hash.*")
    hashed = materialize(hashed)
    edges = materialize(
        _links_by_tile(nodes, hashed, lsh, block_rows).union(_links_in_cliques(hashed))
    )

    neighbour_counts = edges.groupBy("node").agg(F.sum("reaches").alias("reaches"))
    labelled = with_component_id(nodes.drop("embedding"), edges, "vec_id").join(
        neighbour_counts, "node", "left"
    )
    n_links = F.zeroifnull("reaches") + F.col("copies") - 1
    groups = materialize(
        labelled.select("digest", n_links.alias("n_links"), "component_id").filter(
            "n_links > 0"
        )
    )
    release(nodes, hashed, edges)

    component_id = F.coalesce("component_id", "vec_id")
    return keyed.join(groups, "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _links_in_cliques(hashed: DataFrame) -> DataFrame:
    """Emit one edge from each member to its clique's smallest node, counting all other members as neighbours."""
    members = hashed.filter(F.col("clique") != NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    return join_aggregate(members, cliques, ["clique"]).selectExpr(
        "node", "other", "rows - copies AS reaches"
    )


def _links_by_tile(
    nodes: DataFrame, hashed: DataFrame, lsh: HyperplaneHash, block_rows: int
) -> DataFrame:
    """Emit a neighbour count and one edge per matched node in each tile, regardless of the number of pairs.

    Only sketches are replicated to every hash table; full vectors are joined in for rows that have a candidate.
    """
    members = hashed.select(
        "node", "sketch", "clique", F.posexplode("keys").alias("table", "key")
    )
    tiled = _replicate_to_tiles(members, block_rows).select(
        *_TILE_KEYS, "block", "node", "sketch", "clique"
    )
    candidates = materialize(
        tiled.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: lsh.screen_tile(tile), tiled.schema
        )
    )
    tiles = candidates.join(
        nodes.select("node", "embedding", "copies"), "node"
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(
        lambda tile: lsh.link_tile(tile), "node bigint, other bigint, reaches bigint"
    )


def _replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split hot buckets into blocks, and replicate each row to every tile (pair of blocks) that needs it.

    A bucket's largest clique is assigned to the last blocks, which need not be compared with each other.
    """
    clique_size = F.when(F.col("clique") != NO_CLIQUE, F.col("count"))
    main_rows = F.zeroifnull(F.max(clique_size))
    hot_buckets = (
        members.groupBy("table", "key", "clique")
        .count()
        .groupBy("table", "key")
        .agg(
            F.sum("count").alias("rows"),
            F.max_by("clique", clique_size).alias("main_clique"),
            F.ceil(main_rows / block_rows).alias("main_blocks"),
            F.ceil((F.sum("count") - main_rows) / block_rows).alias("stray_blocks"),
        )
        .filter(F.col("rows") > block_rows)
    )
    is_main = F.col("clique") == F.col("main_clique")
    main_blocks = F.zeroifnull("main_blocks")
    non_main_blocks = F.greatest("stray_blocks", F.lit(1))
    node_hash = F.xxhash64("node")
    block = F.when(is_main, non_main_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, non_main_blocks)
    )
    blocks_to_compare = non_main_blocks + F.when(is_main, 0).otherwise(main_blocks)
    return (
        join_aggregate(members, hot_buckets, ["table", "key"], "left")
        .withColumn("block", block)
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1))
        )
        .withColumns(tile_key_columns(F.col("other_block")))
    )
