"""Tests for reply trees and chat formatting. All chat turns here are synthetic."""

import random
from hashlib import sha256
from statistics import mean

import pytest

from ridegauge.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_logs,
    format_trees,
)
from ridegauge.llm.reply_trees import best_branches
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df

TEMPLATE = ChatTemplate()
TREE_COLUMNS = "conv_id message_id parent_id score role text"
LOG_COLUMNS = "conv_id turn role text"


def collect_turns(conversations_df) -> dict:
    parsed_df = conversations_df.select(
        "conv_id", "branch", TEMPLATE.read_turns(conversations_df.formatted)
    )
    return {
        (conv_id, branch): [tuple(turn) for turn in turns]
        for conv_id, branch, turns in parsed_df.collect()
    }


def test_branch_paths_and_ranks_match_brute_force(spark):
    rng, edges, expected = random.Random(3), [], []
    for conv_id, max_lookback in enumerate([1, 2, 5, 60]):
        parents = {
            node: rng.randrange(max(0, node - max_lookback), node) if node else None
            for node in range(70)
        }
        scores = {node: rng.choice([0.0, 0.5, 1.0]) for node in parents}
        edges += [
            (conv_id, node, parent, scores[node]) for node, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(map(scores.get, path)), -len(path), path[-1])
        )
        for rank, path in enumerate(paths, 1):
            expected += [
                (conv_id, rank, mean(map(scores.get, path)), *step)
                for step in enumerate(path)
            ]
    assert_rows(
        best_branches(
            make_df(spark, "conv_id message_id parent_id score", edges), keep=None
        ),
        expected,
    )


def test_ranks_deep_tree_without_materializing_all_paths(spark):
    # Even IDs form a chain and each has an odd-ID leaf reply, so materializing all paths would take 200 million rows.
    depth, best_leaf = 20_000, 30_001
    parent_expr = "nullif(id - 2 + id % 2, -2) AS parent_id"
    edges_df = spark.range(2 * depth).selectExpr(
        "1 AS conv_id",
        "id AS message_id",
        parent_expr,
        f"double(id = {best_leaf}) score",
    )
    path = [*range(0, best_leaf, 2), best_leaf]
    assert_rows(
        best_branches(edges_df),
        [(1, 1, 1 / len(path), *step) for step in enumerate(path)],
    )


def test_message_with_two_parents_attaches_to_smallest_parent_id(spark):
    edges = [
        ("c", "a", "gone", 1.0),
        ("c", "b", "gone", 0.0),
        ("c", "z", "b", 0.0),
        ("c", "z", "a", 3.0),
    ]
    branches_df = best_branches(
        make_df(spark, "conv_id message_id parent_id score", edges), keep=None
    )
    assert_rows(
        branches_df,
        [("c", 1, 2.0, 0, "a"), ("c", 1, 2.0, 1, "z"), ("c", 2, 0.0, 0, "b")],
    )


def test_formats_top_branches_with_assistant_loss_mask(spark):
    tree = [
        (1, 1, None, None, "user", "Hé?"),
        (1, 2, 1, 0.2, "assistant", "No."),
        (1, 3, 1, 0.9, "assistant", "😀</s>"),
        (1, 4, 1, 0.1, "assistant", "Never."),
    ]
    prompt = "<|user|>\nHé?</s><|assistant|>\n"
    expected = [
        (1, 1, 0.9, prompt + "😀<\\/s></s>", [(30, 36)]),
        (1, 2, 0.2, prompt + "No.</s>", [(30, 33)]),
    ]
    assert_rows(
        format_trees(
            with_conflicting_columns(make_df(spark, TREE_COLUMNS, tree)), keep=2
        ),
        expected,
    )


def test_format_trees_handles_orphans_cycles_and_duplicates(spark):
    orphan = [(1, 5, 99, float("nan"), "user", "a"), (1, 6, 5, None, None, None)]
    cycle = [
        (2, 1, 3, 1.0, "user", "x"),
        (2, 2, 1, 1.0, "user", "x"),
        (2, 3, 2, 1.0, "user", "x"),
    ]
    outside_cycle = [
        (2, 4, 3, 9.0, "user", "below"),
        (2, 5, 5, 9.0, "user", "itself"),
        (2, 6, None, 0.0, "user", "sound"),
    ]
    duplicates = [(None, 1, None, 1.0, "user", text) for text in "bab"] + [
        (None, None, 1, 1.0, "assistant", "c")
    ]
    assert collect_turns(
        format_trees(
            make_df(spark, TREE_COLUMNS, orphan + cycle + outside_cycle + duplicates),
            keep=None,
        )
    ) == {
        (1, 1): [("user", "a"), ("", "")],
        (2, 1): [("user", "sound")],
        (None, 1): [("user", "a"), ("assistant", "c")],
    }


def test_escapes_control_tokens_in_text_and_roles(spark):
    rng = random.Random(4)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "\n",
        "\r",
        "<",
        "|",
        ">",
        "/s",
        "$0",
        "é",
        "😀",
        "\ufeff",
        " ",
        "assistant",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    logs = {
        conv_id: [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, log in logs.items()
        for turn, message in enumerate(log)
    ]
    formatted_df = format_logs(make_df(spark, LOG_COLUMNS, rng.sample(rows, len(rows))))
    assert collect_turns(formatted_df) == {
        (conv_id, 1): log for conv_id, log in logs.items()
    }
    loss_texts = TEMPLATE.read_learned(formatted_df.formatted, formatted_df.loss_spans)
    for row in formatted_df.withColumn("learned", loss_texts).collect():
        assert row.learned == [
            text for role, text in logs[row.conv_id] if role == "assistant"
        ]
        assert [
            row.formatted.count(token) for token in ("</s>", "<s>", "[INST]", "[/INST]")
        ] == [4, 0, 0, 0]


def test_format_logs_preserves_null_duplicate_and_long_turns(spark):
    long_text = "long " * 200_000
    log = [
        (1, None, "user", "last"),
        (1, 7, "assistant", long_text),
        (1, 2, None, None),
        *[(1, 3, "user", "")] * 2,
    ]
    formatted_df = format_logs(
        with_conflicting_columns(make_df(spark, LOG_COLUMNS, log))
    )
    serialized_turns = f"\n\nuser\n\nuser\n\nassistant\n{long_text}\nuser\nlast\n"
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (serialized_turns, long_text)
    )
    expected = (
        1,
        5,
        turns_digest,
        len(long_text),
        loss_digest,
        len(formatted_df.first().formatted),
    )
    assert conversation_digests(formatted_df).collect() == [expected]


def test_extracts_loss_spans_from_very_long_conversation(spark):
    header = "<|assistant|>\n"
    text = "é😀 and so on"
    n_turns = 200_000
    turn = f"{header}{text}</s>"
    start_expr = f"i * {len(turn)} + {len(header)}"
    conversation_df = spark.range(1).selectExpr(
        "id AS conv_id",
        f"repeat('{turn}', id + {n_turns}) AS formatted",
        f"transform(sequence(0, {n_turns - 1}), i -> struct({start_expr} AS start, {start_expr} + {len(text)} AS end)) loss_spans",
    )
    digests_df = conversation_digests(conversation_df).select(
        "n_turns", "loss_chars", "loss_sha256"
    )
    assert digests_df.collect() == [
        (n_turns, n_turns * len(text), sha256(text.encode() * n_turns).hexdigest())
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_logs(
            make_df(spark, LOG_COLUMNS, [(1, 1, "user", "a")]).limit(0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("marker", ["#", "###", "a\\b"])
def test_rejects_markers_that_cannot_be_safely_escaped(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
