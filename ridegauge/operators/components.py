"""Connected components of a graph stored as an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.sources.scratch import materialize, materialize_with_count, release

# Two passes with one ranking contract any star, the most common shape; re-salting then guards against a bad ranking.
_PASSES_PER_RANKING = 3


def connected_components(edges: DataFrame, *group_keys: str) -> DataFrame:
    """Label each node of the undirected edges (`node`, `other`) with a representative of its `component`.

    Each value of `group_keys` is a separate graph, and self-loops are ignored. Every node is contracted into
    its lowest-hash neighbour until no edges remain, which shrinks the graph by a constant factor per pass
    regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges, n_edges = materialize_with_count(_normalize_links(edges, group_keys))
    contractions = []
    while n_edges:
        contractions.append(
            materialize(
                _min_rank_neighbours(
                    edges, group_keys, len(contractions) // _PASSES_PER_RANKING
                )
            )
        )
        previous_edges = edges
        for endpoint in ("node", "other"):
            leaders = contractions[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(leaders, [*group_keys, endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, n_edges = materialize_with_count(_normalize_links(edges, group_keys))
        release(previous_edges)

    labels = (contractions.pop() if contractions else edges).toDF(
        *group_keys, "node", "component"
    )
    for leaders in reversed(contractions):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), [*group_keys, "leader"], "left"
        )
        labels = joined.select(
            *group_keys, "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_links(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(*group_keys, *endpoints)
        .distinct()
    )


def _min_rank_neighbours(
    edges: DataFrame, group_keys: Sequence[str], salt: int
) -> DataFrame:
    node_hash, other_hash = (
        F.xxhash64(F.lit(salt), endpoint) for endpoint in ("node", "other")
    )
    candidates = edges.select(
        *group_keys,
        F.when(node_hash <= other_hash, F.col("node"))
        .otherwise(F.col("other"))
        .alias("offer"),
        F.least(node_hash, other_hash).alias("rank"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return candidates.groupBy(*group_keys, "node").agg(
        F.min_by("offer", "rank").alias("leader")
    )
