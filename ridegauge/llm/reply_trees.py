"""Find and rank the root-to-leaf paths of reply trees by pointer doubling.

A *segment* is a partial path from a message towards its root, stored as one row: its `length`, the `total` score of
its `scored` messages, and the ancestor `next_id`, which is null once it reaches a root. Joining each segment to the
one that starts at its `next_id` doubles its length, so the number of passes is logarithmic in the depth. A leaf's
completed segment is its path. Paths are ranked in that form, and only the selected ones are expanded to one row per
message, since expanding all of them can produce leaves * depth rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.sources.scratch import materialize_with_metrics

# Decimal sums are order-independent, so paths with equal scores tie in every run.
_SCORE_TYPE = "decimal(28, 12)"
_TOTAL_TYPE = "decimal(37, 12)"
_BRANCH_COLUMNS = ("conv_id", "branch", "branch_score")


def best_branches(edges: DataFrame, keep: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top `keep` root-to-leaf paths, or on all paths if `keep` is None.

    `edges` has `conv_id`, `message_id`, `parent_id` and `score`. A path's score is the mean of its message scores,
    ignoring null and NaN. Unscored paths rank last; ties are broken by longer path, then by smaller leaf id.
    The result has `conv_id`, `branch` (1-based rank), `branch_score`, `position` (0-based) and `message_id`.

    A message whose parent is null or missing is a root. Messages in or below a cycle are excluded. Rows are
    deduplicated by `conv_id` and `message_id`, taking the minimum parent and maximum score; null is a valid id.
    """
    levels = _build_doubling_levels(_initial_segments(edges))
    mean_score = F.try_divide("total", "scored").cast("double")
    paths = (
        _completed_segments(levels)
        .filter("is_leaf")
        .select("conv_id", "message_id", "length", mean_score.alias("branch_score"))
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    ranked = paths.withColumn("branch", F.row_number().over(rank_window))
    return _expand_paths(
        ranked if keep is None else ranked.filter(F.col("branch") <= keep), levels
    )


def _initial_segments(edges: DataFrame) -> DataFrame:
    """Create one segment per message. Missing parents get an empty segment so that every `next_id` has a match."""
    messages = edges.groupBy("conv_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"),
        F.max(F.nanvl("score", F.lit(None))).try_cast(_SCORE_TYPE).alias("score"),
    )
    # Each message references itself and its parent; a message referenced only by itself is a leaf.
    references = messages.withColumn("is_own", F.explode(F.lit([True, False]))).filter(
        "is_own OR parent_id IS NOT NULL"
    )
    own_parent, own_score = (
        F.when(F.col("is_own"), F.col(name)) for name in ("parent_id", "score")
    )
    return references.groupBy(
        "conv_id", F.expr("if(is_own, message_id, parent_id)").alias("message_id")
    ).agg(
        F.every("is_own").alias("is_leaf"),
        F.max(own_parent).alias("next_id"),
        F.count_if("is_own").alias("length"),
        F.count(own_score).alias("scored"),
        F.zeroifnull(F.max(own_score)).cast(_TOTAL_TYPE).alias("total"),
    )


def _build_doubling_levels(segments: DataFrame) -> list[DataFrame]:
    """Build levels where level k holds segments of up to 2 ** k messages, omitting those completed earlier."""
    levels, previous_open_count = [], None
    while True:
        level, metrics = materialize_with_metrics(segments, open="count(next_id)")
        levels.append(level)
        # In a tree every pass completes some segments. If none complete, the remaining ones lead into a cycle.
        if metrics.open in (0, previous_open_count):
            return levels
        open_segments = level.filter("next_id IS NOT NULL")
        previous_open_count = metrics.open
        longest_segments = open_segments.union(_completed_segments(levels)).drop(
            "is_leaf"
        )
        segments = _join_segment(
            open_segments, "next_id", longest_segments, "inner"
        ).selectExpr(
            "conv_id",
            "message_id",
            "is_leaf",
            "stretch.next_id",
            "length + stretch.length AS length",
            "scored + stretch.scored AS scored",
            f"cast(total + stretch.total AS {_TOTAL_TYPE}) AS total",
        )


def _expand_paths(paths: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Expand each path to one row per message. From the top level down, level k adds the ancestors 2 ** k hops up."""
    nodes = paths.select(
        *_BRANCH_COLUMNS, (F.col("length") - 1).alias("position"), "message_id"
    )
    for k in reversed(range(len(levels) - 1)):
        jumps = (
            levels[k]
            .filter("next_id IS NOT NULL")
            .select("conv_id", "message_id", "next_id")
        )
        ancestor = F.struct(
            (F.col("position") - 2**k).alias("position"),
            F.col("stretch.next_id").alias("message_id"),
        )
        node_and_ancestor = F.inline(
            F.array(F.struct("position", "message_id"), ancestor)
        )
        nodes = (
            _join_segment(nodes, "message_id", jumps, "left")
            .select(*_BRANCH_COLUMNS, node_and_ancestor)
            .filter("position >= 0")
        )
    return nodes


def _completed_segments(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("next_id IS NULL")


def _join_segment(
    df: DataFrame, join_key: str, segments: DataFrame, how: str
) -> DataFrame:
    """Join the segment that starts at the message id in `join_key`, within the conversation, as struct `stretch`."""
    join_condition = F.expr(
        f"conv_id <=> stretch.conv_id AND {join_key} <=> stretch.message_id"
    )
    return df.join(segments.select(F.struct("*").alias("stretch")), join_condition, how)
