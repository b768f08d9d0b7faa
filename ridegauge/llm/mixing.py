"""Temperature sampling: weight sources by a power of their token shares and sample documents to match.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from dataclasses import dataclass
from math import isqrt, log

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ridegauge.llm.feistel import permute_index, integer_divide
from ridegauge.llm.rows import BROADCAST_MAX_BYTES, unpack_row, pack_row
from ridegauge.operators.joins import with_join_hint
from ridegauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_BISECTION_PASSES, _HALVINGS_PER_PASS = 4, 6


@dataclass(frozen=True)
class Mixture:
    """The selected `exponent`, a per-source report (`sources`) and the sampled documents (`drawn`).

    `sources` has one row per `source` with its `tokens`, token `share`, `weight`, token `quota` and `epochs`.
    `drawn` has one row each time a document is sampled, with its `tokens`, zero-based `epoch`, source `weight`
    and `progress` from 0 to 1. Reading in `progress` order exhausts all sources at the same time.
    """

    exponent: float
    sources: DataFrame
    drawn: DataFrame


def approx_token_count() -> Column:
    """Approximate the token count as the number of words in `text` plus one end-of-text token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1


def mix_sources(
    documents: DataFrame,
    evenness: float = 0.75,
    max_epochs: float = 4.0,
    budget: int | None = None,
    token_count: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample `budget` tokens (default: the corpus total) with source weights proportional to share ** exponent.

    `evenness` sets the target entropy of the weights, between that of the token shares (0) and that of uniform
    weights (1). Bisection lowers the exponent from 1 until it meets the target or the smallest source would
    exceed `max_epochs`. Raises `ValueError` if no weights can fill the budget within that limit.

    Each source's documents are hashed into blocks, and the block order is permuted every epoch. Sampling stops
    before the first document that would exceed the source's quota, so a source falls short by less than one
    document, and the sample counts of its documents differ by at most one.

    A null `source` is treated as its own source. Every document counts as at least one token, even if null or
    empty. Rows with the same `doc_id` and `text` all count and are sampled together. Documents are never truncated.
    Other columns pass through unless overwritten, and empty input produces empty outputs.
    """
    if not 0 <= evenness <= 1:
        raise ValueError("evenness must lie between 0 and 1")
    keyed_df = documents.select(
        pack_row(),
        F.struct("source").alias("pool"),
        F.greatest(
            (approx_token_count() if token_count is None else token_count).cast("long"),
            F.lit(1),
        ).alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket"),
    )
    doc_sizes, num_docs = materialize_with_count(keyed_df.drop("row"))
    source_stats, totals = materialize_with_metrics(
        doc_sizes.groupBy("pool").agg(F.sum("tokens").alias("size")),
        sources="count(*)",
        tokens="coalesce(sum(size), 1)",
        plan_bytes="coalesce(sum(octet_length(cast(pool as string)) + 128), 0)",
    )
    budget = totals.tokens if budget is None else budget
    if num_docs and not 0 <= budget <= max_epochs * totals.tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn in {max_epochs} epochs of {totals.tokens}"
        )

    source_stats = source_stats.withColumn("share", F.col("size") / totals.tokens)
    max_upsampling = max_epochs * totals.tokens / max(budget, 1)
    best = (
        _bisect_exponent(source_stats, totals.sources, evenness, max_upsampling)
        if num_docs
        else Row(exponent=1.0, scale=1.0)
    )
    source_stats = source_stats.withColumn(
        "weight", F.pow("share", best.exponent) / best.scale
    )
    max_tokens = F.floor(F.col("size") * float(max_epochs))
    source_stats = source_stats.withColumn(
        "quota", F.least(F.round(F.col("weight") * budget).cast("long"), max_tokens)
    )

    # Use about sqrt(n) blocks of sqrt(n) documents to keep the window partitions of both running sums small.
    shuffler = _BlockShuffler(isqrt(num_docs) + 1, seed)
    cutoff_blocks = with_join_hint(
        materialize(_find_cutoff_blocks(doc_sizes, source_stats, shuffler)),
        totals.plan_bytes,
        BROADCAST_MAX_BYTES,
    )
    cutoff_docs = with_join_hint(
        materialize(_find_cutoff_documents(doc_sizes, cutoff_blocks, shuffler)),
        totals.plan_bytes,
        BROADCAST_MAX_BYTES,
    )
    report = source_stats.selectExpr(
        "pool.source",
        "size AS tokens",
        "share",
        "weight",
        "quota",
        "quota / size AS epochs",
    )
    return Mixture(
        best.exponent,
        report,
        _sample_documents(keyed_df.join(cutoff_docs, "pool"), shuffler),
    )


@dataclass(frozen=True)
class _BlockShuffler:
    count: int
    seed: int

    def of_ticket(self) -> Column:
        return F.pmod("ticket", F.lit(self.count))

    def with_turn(self, df: DataFrame, epoch_col: str) -> DataFrame:
        """Add `turn`, the position of each row's `block` in the epoch's permutation."""
        df = df.withColumn("key", F.xxhash64(F.lit(self.seed), "pool", epoch_col))
        return df.withColumn(
            "turn", permute_index(F.col("block"), self.count, F.col("key"))
        )


def _bisect_exponent(
    source_stats: DataFrame, num_sources: int, evenness: float, max_upsampling: float
) -> Row:
    """Return the metrics for the smallest exponent within both the entropy and upsampling bounds.

    Both quantities decrease as the exponent increases. Each pass over the sources evaluates every midpoint that
    the next few bisection steps could need.
    """
    low, step, grid_size, target_entropy = 0.0, 1.0, 2**_HALVINGS_PER_PASS, None
    for _ in range(_BISECTION_PASSES):
        step /= grid_size
        metrics = _evaluate_exponents(
            source_stats, [low + step * i for i in range(1, grid_size + 1)]
        )
        if target_entropy is None:
            target_entropy = (1 - evenness) * metrics[-1].entropy + evenness * log(
                num_sources
            )
        best = next(
            (
                m
                for m in metrics
                if m.entropy <= target_entropy and m.boost <= max_upsampling
            ),
            metrics[-1],
        )
        low = best.exponent - step
    return best


def _evaluate_exponents(source_stats: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute each exponent's normalising constant (`scale`), weight `entropy` and maximum weight / share (`boost`)."""
    powers_df = source_stats.select(
        "share", F.explode(F.lit(exponents)).alias("exponent")
    )
    powers_df = powers_df.withColumn("power", F.pow("share", "exponent"))
    scale = F.sum("power")
    metrics_df = powers_df.groupBy("exponent").agg(
        scale.alias("scale"),
        (F.log(scale) - F.sum(F.col("power") * F.log("power")) / scale).alias(
            "entropy"
        ),
        (F.max(F.col("power") / F.col("share")) / scale).alias("boost"),
    )
    return sorted(metrics_df.collect())


def _find_cutoff_blocks(
    doc_sizes: DataFrame, source_stats: DataFrame, shuffler: _BlockShuffler
) -> DataFrame:
    """Find the block that exhausts each source's quota, and the token quota remaining for that block (`left`)."""
    block_sizes = doc_sizes.groupBy("pool", shuffler.of_ticket().alias("block")).agg(
        F.sum("tokens").alias("held")
    )
    block_sizes = block_sizes.join(source_stats, "pool").withColumn(
        "last_epoch", integer_divide(F.col("quota"), F.col("size"))
    )
    preceding_tokens = F.sum("held").over(
        Window.partitionBy("pool").orderBy("turn")
    ) - F.col("held")
    return (
        shuffler.with_turn(block_sizes, "last_epoch")
        .withColumn("left", F.col("quota") % F.col("size") - preceding_tokens)
        .filter((F.col("left") >= 0) & (F.col("left") < F.col("held")))
        .select(
            "pool",
            "block",
            "weight",
            "last_epoch",
            F.col("turn").alias("last_turn"),
            "left",
        )
    )


def _find_cutoff_documents(
    doc_sizes: DataFrame, cutoff_blocks: DataFrame, shuffler: _BlockShuffler
) -> DataFrame:
    """Find the epoch, block position and hash of the first document that would exceed each source's quota."""
    group_cols = ["pool", "weight", "last_epoch", "last_turn"]
    return (
        doc_sizes.withColumn("block", shuffler.of_ticket())
        .join(cutoff_blocks, ["pool", "block"])
        .groupBy(*group_cols, "left", "ticket")
        .agg(F.sum("tokens").alias("held"))
        .withColumn(
            "needed", F.sum("held").over(Window.partitionBy("pool").orderBy("ticket"))
        )
        .filter(F.col("needed") > F.col("left"))
        .groupBy(*group_cols)
        .agg(F.min("ticket").alias("last_ticket"))
    )


def _sample_documents(
    docs_with_cutoffs: DataFrame, shuffler: _BlockShuffler
) -> DataFrame:
    candidates_df = docs_with_cutoffs.withColumn("block", shuffler.of_ticket())
    candidates_df = candidates_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    sampled_df = shuffler.with_turn(candidates_df, "epoch").filter(
        F.array("epoch", "turn", "ticket")
        < F.array("last_epoch", "last_turn", "last_ticket")
    )
    blocks_read = F.col("epoch") * shuffler.count + F.col("turn") + 0.5
    progress = blocks_read / (
        F.col("last_epoch") * shuffler.count + F.col("last_turn") + 1
    )
    return unpack_row(
        sampled_df.withColumn("progress", progress),
        "tokens",
        "epoch",
        "weight",
        "progress",
    )
