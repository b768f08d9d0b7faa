"""Approximate nearest neighbour search by cosine similarity, with recall calibrated against brute force.

Only the tree, whose size is bounded by the training sample, is serialised with the tasks. Rows and queries stay
distributed and are cogrouped by cell: a range of leaves with a bounded row count. Small leaves share a cell, and
a large leaf spans several.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.llm.kmeans_tree import KMeansTree
from ridegauge.llm.rows import bounded_sample
from ridegauge.llm.vectors import is_valid_vector, to_unit_vectors
from ridegauge.operators.ordering import block_index
from ridegauge.sources.scratch import materialize, materialize_with_metrics

_NEIGHBOUR_SCHEMA = (
    "query bigint, query_id bigint, vec_id bigint, leaf int, score double"
)
_ROUTES_TYPE = pa.list_(pa.struct({"cell": pa.int64(), "leaves": pa.list_(pa.int32())}))
_QUERY_BATCH_SIZE = 256
_MIN_LEAF_POINTS = 4


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """Vectors with their assigned `leaf`. `extents` maps each leaf to its row range when rows are sorted by leaf."""

    tree: KMeansTree
    rows: DataFrame
    extents: Mapping[int, range]

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        calibration_queries: int = 256,
        cell_rows: int = 4096,
        seed: int = 0,
    ) -> DataFrame:
        """Return the top `k` neighbours for each `query_id` and `embedding` as 1-based `rank`, `vec_id` and `score`.

        The score is the exact cosine similarity, with ties broken by the smaller id. Rows with the query's own id
        are excluded. Queries with a null id or invalid vector are dropped, and the rest are deduplicated. With fewer
        than `k` candidates all are returned, so an empty index returns no rows. Other columns are ignored.

        At most `calibration_queries` queries are first run by brute force over all rows. The number of leaves probed
        is increased until those queries reach the target `recall`; `visits` and `measured_recall` report the
        outcome. A query probes additional leaves while it has too few candidates for `k` results.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        queries, metrics = materialize_with_metrics(
            _filter_valid_embeddings(queries, "query_id")
            .distinct()
            .withColumn("query", F.monotonically_increasing_id()),
            queries="count(*)",
            dimensions="coalesce(max(size(embedding)), 1)",
        )
        searcher = _Searcher(
            self.tree,
            self.extents,
            max(metrics.dimensions, self.tree.centres.shape[1]),
            k,
        )
        sample = bounded_sample(
            queries.drop("query"), metrics.queries, calibration_queries, seed
        ).toArrow()
        calibration = self._calibrate(searcher, sample, recall)

        @F.arrow_udf("array<struct<cell: bigint, leaves: array<int>>>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            return searcher.routes(vectors, calibration.visits, cell_rows)

        # Queries are small but tree traversal is expensive, so size the partitions by query count.
        num_partitions = max(
            queries.sparkSession.sparkContext.defaultParallelism,
            metrics.queries // cell_rows,
        )
        routed = materialize(
            queries.repartition(num_partitions, "query").withColumn(
                "routes", route_queries("embedding")
            )
        )
        probes = routed.select("query", "query_id", "embedding", F.inline("routes"))
        # Salt hot cells to limit skew: replicate each cell across lanes that each get a bounded share of its queries.
        lane_counts = materialize(
            probes.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).alias("lanes"))
        )
        probes = probes.join(lane_counts, "cell").withColumn(
            "lane", F.pmod(F.xxhash64("query"), "lanes")
        )
        cell_lanes = lane_counts.select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
        )
        cells = self._in_cells(cell_rows).join(cell_lanes, "cell")
        cogrouped = probes.groupBy("cell", "lane").cogroup(
            cells.groupBy("cell", "lane")
        )
        neighbours = _top_k_neighbours(
            cogrouped.applyInArrow(
                lambda cell_queries, rows: searcher.nearest(cell_queries, rows),
                _NEIGHBOUR_SCHEMA,
            ),
            k,
        )
        metric_columns = F.lit(calibration.visits).alias("visits"), F.lit(
            calibration.recall
        ).alias("measured_recall")
        return neighbours.select("query_id", "rank", "vec_id", "score", *metric_columns)

    def _calibrate(
        self, searcher: "_Searcher", sample: pa.Table, recall: float
    ) -> Calibration:
        sample = sample.append_column("query", pa.array(range(len(sample)), pa.int64()))

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from searcher.nearest(sample, pa.table(batch)).to_batches()

        ground_truth = (
            _top_k_neighbours(
                self.rows.mapInArrow(search_brute_force, _NEIGHBOUR_SCHEMA), searcher.k
            )
            .groupBy("query", "leaf")
            .count()
        )
        return searcher.widen(
            sample,
            {(query, leaf): count for query, leaf, count in ground_truth.collect()},
            recall,
        )

    def _in_cells(self, cell_rows: int) -> DataFrame:
        extents = np.array(
            [
                (leaf, extent.start, len(extent))
                for leaf, extent in self.extents.items()
            ],
            np.int64,
        )
        leaves = self.rows.sparkSession.createDataFrame(
            pa.table(list(extents.reshape(-1, 3).T), ["leaf", "start", "size"])
        )
        position = F.col("start") + F.pmod(F.xxhash64("entry"), "size")
        # Safe to broadcast: the number of leaves is bounded by the size of the training sample.
        joined = self.rows.join(F.broadcast(leaves), "leaf")
        return joined.select(
            "vec_id",
            "embedding",
            "leaf",
            block_index(position, cell_rows).alias("cell"),
        )


def build_index(
    embeddings: DataFrame,
    branching: int = 8,
    leaf_rows: int = 64,
    sample_size: int = 32_768,
    seed: int = 0,
) -> NeighbourIndex:
    """Fit a k-means tree on at most `sample_size` vectors and assign every row to a leaf.

    The target leaf size is `leaf_rows`, as far as the sample size allows. Rows with a null id or invalid vector
    are dropped, duplicate rows are kept, and short vectors are zero-padded.
    """
    rows = _filter_valid_embeddings(embeddings, "vec_id")
    num_rows, dimensions = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = to_unit_vectors(
        bounded_sample(rows, num_rows, sample_size, seed).toArrow()["embedding"],
        dimensions,
    )
    tree = KMeansTree.fit(
        sample,
        branching,
        max(_MIN_LEAF_POINTS, leaf_rows * len(sample) / max(num_rows, 1)),
        seed,
    )

    @F.arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_unit_vectors(vectors, dimensions)))

    indexed = materialize(
        rows.withColumns(
            {"leaf": assign_leaf("embedding"), "entry": F.monotonically_increasing_id()}
        )
    )
    extents, start = {}, 0
    for leaf, size in sorted(indexed.groupBy("leaf").count().collect()):
        extents[leaf], start = range(start, start + size), start + size
    return NeighbourIndex(tree, indexed, extents)


@dataclass(frozen=True)
class _Searcher:
    """Search logic that runs on the executors."""

    tree: KMeansTree
    extents: Mapping[int, range]
    dimensions: int
    k: int

    def widen(
        self,
        sample: pa.Table,
        ground_truth: Mapping[tuple[int, int], int],
        recall: float,
    ) -> Calibration:
        """Probe one more leaf at a time until `recall` is met; `ground_truth` counts neighbours by (query, leaf)."""
        traversals = list(self._walks(sample["embedding"]))
        num_expected = sum(ground_truth.values())
        num_probes = num_found = 0
        while num_found < recall * num_expected:
            num_probes += 1
            num_found += sum(
                ground_truth.get((query, next(traversal)), 0)
                for query, traversal in enumerate(traversals)
            )
        return Calibration(
            num_probes, num_found / num_expected if num_expected else 1.0
        )

    def routes(self, vectors: pa.Array, num_probes: int, cell_rows: int) -> pa.Array:
        """Return each query's target cells and the leaves to probe in each cell."""

        def build_route(traversal: Iterator[int]) -> list[tuple[int, list[int]]]:
            leaves = list(islice(traversal, num_probes))
            while (
                len(leaves) < len(self.extents)
                and sum(len(self.extents[leaf]) for leaf in leaves) <= self.k
            ):
                leaves.append(next(traversal))
            leaves_by_cell = defaultdict(list)
            for leaf in leaves:
                for cell in range(
                    self.extents[leaf][0] // cell_rows,
                    self.extents[leaf][-1] // cell_rows + 1,
                ):
                    leaves_by_cell[cell].append(leaf)
            return list(leaves_by_cell.items())

        return pa.concat_arrays(
            [
                pa.array([build_route(traversal)], _ROUTES_TYPE)
                for traversal in self._walks(vectors)
            ]
        )

    def nearest(self, queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Return each query's nearest neighbours within its `leaves`, or among all rows if that column is absent."""
        rows = rows.sort_by("leaf")
        row_vectors = to_unit_vectors(rows["embedding"], self.dimensions)
        ids = rows["vec_id"].to_numpy()
        query_indices, row_indices, scores = [], [], []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_vectors = to_unit_vectors(batch["embedding"], self.dimensions)
            if "leaves" in batch.column_names:
                cosines = _cosines_by_leaf(
                    query_vectors,
                    batch["leaves"].combine_chunks(),
                    row_vectors,
                    rows["leaf"].to_numpy(),
                )
            else:
                cosines = query_vectors @ row_vectors.T
            cosines[batch["query_id"].to_numpy()[:, None] == ids] = -np.inf
            for query_index, (query_vector, approx_scores) in enumerate(
                zip(query_vectors, cosines), start
            ):
                top_indices, exact_scores = self._best(
                    query_vector, approx_scores, row_vectors, ids
                )
                query_indices += [query_index] * len(top_indices)
                row_indices += top_indices.tolist()
                scores += exact_scores.tolist()
        query_keys = queries.select(["query", "query_id"]).take(
            pa.array(query_indices, pa.int64())
        )
        neighbours = rows.select(["vec_id", "leaf"]).take(
            pa.array(row_indices, pa.int64())
        )
        columns = [
            *query_keys.columns,
            *neighbours.columns,
            pa.array(scores, pa.float64()),
        ]
        return pa.table(
            columns, [*query_keys.column_names, *neighbours.column_names, "score"]
        )

    def _best(
        self,
        query_vector: np.ndarray,
        approx_scores: np.ndarray,
        row_vectors: np.ndarray,
        ids: np.ndarray,
    ) -> tuple:
        # A matrix product may round identical rows differently, so rescore the top candidates consistently.
        kth_score = (
            np.partition(approx_scores, -self.k)[-self.k]
            if len(approx_scores) > self.k
            else -np.inf
        )
        candidates = np.flatnonzero(approx_scores > kth_score - 1e-9)
        exact_scores = (row_vectors[candidates] * query_vector).sum(axis=1).clip(-1, 1)
        order = np.lexsort([ids[candidates], -exact_scores])[: self.k]
        return candidates[order], exact_scores[order]

    def _walks(self, vectors: pa.Array | pa.ChunkedArray) -> Iterator[Iterator[int]]:
        """Yield a best-first iterator over the non-empty leaves for each query."""
        for query_vector in to_unit_vectors(vectors, self.dimensions)[
            :, : self.tree.centres.shape[1]
        ]:
            yield filter(self.extents.__contains__, self.tree.best_bins(query_vector))


def _cosines_by_leaf(
    query_vectors: np.ndarray,
    probed_leaves: pa.Array,
    row_vectors: np.ndarray,
    row_leaves: np.ndarray,
) -> np.ndarray:
    """Compute (query, row) cosine similarities for rows sorted by leaf. Unprobed leaves are skipped and stay -inf."""
    cosines = np.full((len(query_vectors), len(row_vectors)), -np.inf)
    probes = pa.table(
        {
            "leaf": probed_leaves.flatten(),
            "query": pc.list_parent_indices(probed_leaves),
        }
    )
    by_leaf = probes.group_by("leaf", use_threads=False).aggregate([("query", "list")])
    for leaf, query_indices in zip(
        by_leaf["leaf"].to_numpy(), by_leaf["query_list"].to_numpy()
    ):
        start, stop = np.searchsorted(row_leaves, [leaf, leaf + 1])
        cosines[query_indices, start:stop] = (
            query_vectors[query_indices] @ row_vectors[start:stop].T
        )
    return cosines


def _filter_valid_embeddings(embeddings: DataFrame, id_column: str) -> DataFrame:
    rows = embeddings.select(F.col(id_column).cast("long"), "embedding")
    return rows.filter(
        F.col(id_column).isNotNull() & is_valid_vector(F.col("embedding"))
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
