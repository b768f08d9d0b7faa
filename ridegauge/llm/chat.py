"""Format reply trees and chat logs as training text, with a loss mask that selects assistant messages."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.llm.reply_trees import best_branches
from ridegauge.sources.scratch import materialize

_BRANCH_KEYS = ("conv_id", "branch")
_STEP_COLUMNS = (*_BRANCH_KEYS, "branch_score", "position")
_FIXED_WIDTH, _POINT_BYTES = "UTF-32", 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `role_start`, role, `role_end`, a newline, text, `turn_end`.

    Within roles and texts, these markers and the `reserved` strings are escaped with a backslash after their first
    character, and backslashes are doubled. This prevents turn injection and keeps the formatting reversible.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        for token in self.controls:
            can_overlap = any(
                token.endswith(token[:length]) for length in range(1, len(token))
            )
            if len(token) < 2 or "\\" in token or can_overlap:
                raise ValueError(
                    f"{token!r} is too short, holds a backslash or can overlap itself"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens reserved for the template."""
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in `text`."""
        token_start_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *token_start_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = F.substr(turn, F.lit(len(self.role_start) + 1))
            parts = F.split(role_and_text, re.escape(f"{self.role_end}\n"), 2)
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the original text of each loss span.

        Spans are sliced from a fixed-width encoding, since UTF-8 would require a scan from the start for each span.
        """

        def extract_span(encoded: Column, span: Column) -> Column:
            # Decode the preceding newline with the span so a leading U+FEFF is not treated as a byte order mark.
            span_bytes = F.substring(
                encoded,
                (span.start - 1) * _POINT_BYTES + 1,
                (span.end - span.start + 1) * _POINT_BYTES,
            )
            return self.unescape(F.substr(F.decode(span_bytes, _FIXED_WIDTH), F.lit(2)))

        encoded_once = F.array(F.encode(formatted, _FIXED_WIDTH))
        return F.transform(
            encoded_once,
            lambda encoded: F.transform(
                loss_spans, lambda span: extract_span(encoded, span)
            ),
        )[0]


def format_trees(
    messages_df: DataFrame,
    keep: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top `keep` branches of each reply tree as separate conversations.

    `messages_df` needs `role`, `text` and the input columns of `best_branches`, which documents how malformed trees
    are handled. The result has `conv_id`, `branch`, `branch_score`, `formatted` and `loss_spans`: the `start` and
    exclusive `end`, in code points, of each `learned_role` message. Null roles and texts become empty strings.
    Duplicate messages resolve to the version that sorts first. Texts are never truncated, other columns are
    ignored, and empty input gives empty output. Trees may be of any size, but each branch must fit in one row.
    """
    branches_df = best_branches(
        messages_df.select("conv_id", "message_id", "parent_id", "score"), keep
    )
    joined_df = branches_df.select(*_STEP_COLUMNS, _message_join_key()).join(
        messages_df.select(_message_join_key(), _turn_struct()).hint("merge"), "message"
    )
    steps_df = (
        joined_df.repartition(*_BRANCH_KEYS)
        .groupBy(*_STEP_COLUMNS)
        .agg(F.min("said").alias("said"))
    )
    return _format_branches(steps_df, template)


def format_logs(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format flat logs of `conv_id`, `turn`, `role` and `text`, treating each row as a reply to the previous one.

    Every row becomes a turn, including duplicates. Null turn numbers sort last, and ties are broken by role and
    then by text hash. The output schema matches `format_trees`.
    """
    turns_df = turns_df.select("conv_id", "turn", _turn_struct())
    turns_df = turns_df.withColumn(
        "key", F.struct("turn", "said.role", F.xxhash64("said.text").alias("digest"))
    ).drop("turn")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("key.turn"), "key"
    )
    message_ids_df = materialize(
        turns_df.select(
            "conv_id", "key", F.row_number().over(turn_window).alias("message_id")
        )
    )
    edges_df = message_ids_df.withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )
    steps_df = (
        best_branches(edges_df)
        .select(*_STEP_COLUMNS, _message_join_key())
        .join(message_ids_df.select(_message_join_key(), "key"), "message")
    )

    # Each log has a single branch, so one shuffle co-locates rows for both the text lookup and the branch aggregation.
    combined_df = (
        steps_df.drop("message")
        .unionByName(turns_df, allowMissingColumns=True)
        .repartition("conv_id")
    )
    with_texts_df = combined_df.withColumn(
        "said", F.min("said").over(Window.partitionBy("conv_id", "key"))
    )
    return _format_branches(with_texts_df.filter(F.col("branch").isNotNull()), template)


def conversation_digests(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for round-trip validation."""
    parsed_df = conversations_df.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        template.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            template.read_learned(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("learned"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _message_join_key() -> Column:
    """Build a null-safe composite join key from `conv_id` and `message_id`."""
    return F.struct("conv_id", "message_id").alias("message")


def _turn_struct() -> Column:
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    return F.struct(*fields).alias("said")


def _format_branches(steps_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each step's `said` struct as a turn, then concatenate the turns and collect loss spans per branch."""
    role = template.escape(F.col("said.role"))
    text = template.escape(F.col("said.text"))
    header = F.concat(F.lit(template.role_start), role, F.lit(f"{template.role_end}\n"))
    turns_df = steps_df.withColumn("body", text).withColumn(
        "turn", F.concat(header, "body", F.lit(template.turn_end))
    )

    cumulative_window = Window.partitionBy(*_BRANCH_KEYS).orderBy("position")
    turns_df = turns_df.withColumn(
        "end",
        (F.sum(F.length("turn")).over(cumulative_window) - len(template.turn_end)).cast(
            "int"
        ),
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return turns_df.groupBy(*_BRANCH_KEYS).agg(
        F.max("branch_score").alias("branch_score"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("said.role") == template.learned_role, span))
        ).alias("loss_spans"),
    )
