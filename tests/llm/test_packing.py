"""Tests for tokenisation, document chunking and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridegauge.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from ridegauge.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from ridegauge.llm.queries import VOCABULARY_FILE
from ridegauge.llm.tokens import pack_ids, read_vocabulary, text_encoder
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.rows import make_df

EDGE_CASE_FRAGMENTS = [
    *"aZ's.,!\"#é ÉßÿµİΣ×1\n\t\x1c\x85\xa0北😀",
    "'ll",
    "J\N{COMBINING CARON}",
    "<|endoftext|>",
    "word",
]


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count by trying every assignment of lengths to bins."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(VOCABULARY_FILE)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encode = text_encoder(read_vocabulary(name))
    tokenizer = Tokenizer.from_str(read_vocabulary(name))

    @settings(max_examples=500)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS)
            | st.characters(max_codepoint=0x17F)
            | st.text(max_size=2)
        ).map("".join)
    )
    def assert_token_ids_match(text: str) -> None:
        expected = pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        assert encode(pa.array(["before", text, None, text])[1:]).to_pylist() == [
            expected,
            b"",
            expected,
        ]

    assert_token_ids_match()


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=9))
def test_bin_completion_is_optimal_when_search_finishes(lengths):
    bins = pack_lengths(lengths, 30, steps=10**9)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        sum(bin_lengths) <= 30 for bin_lengths in bins
    )
    assert (
        bin_count_lower_bound(sorted(lengths), 30)
        <= len(bins)
        == brute_force_min_bins(lengths, 30)
    )


@pytest.mark.parametrize("seed", range(5))
def test_bin_completion_beats_best_fit_on_exact_fit_triples(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(12)]
    lengths = [length for a, b in pairs for length in (a, b, 1000 - a - b)]
    assert (
        len(pack_lengths(lengths, 1000, steps=10**6))
        == 12
        < len(best_fit_decreasing(lengths, 1000))
    )
    assert pack_lengths(lengths, 1000, steps=1) == best_fit_decreasing(lengths, 1000)


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text("long", 30_000)),
        *[(7, "b")] * 2,
    ]
    rows += [(5, "a " * 63), (6, "a " * 64)]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, 64, end_id=1
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), 64)
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, pack_ids(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
    assert sorted(key[:2] for key in actual if key[0] in (5, 6)) == [
        (5, 0),
        (6, 0),
        (6, 1),
    ]


def test_grouped_packing_is_contiguous_near_optimal_and_deterministic(
    spark, many_tasks
):
    rng = random.Random(6)
    lengths = [
        17 if i % 3 == 0 else min(256, 1 + int(rng.lognormvariate(3.7, 1)))
        for i in range(3000)
    ]
    chunks_df = make_df(
        spark,
        "doc_id piece length",
        [(i, 0, length) for i, length in enumerate(lengths)],
    )
    packed_rows = pack_chunks(chunks_df, 256, group_size=500).collect()
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, end = accumulate([row.length for row in sequence_rows], initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= 256
    assert len(packed_rows) == 3000 and len(sequences) <= sum(lengths) / 256 + 6
    assert sorted(
        pack_chunks(chunks_df.repartition(5), 256, group_size=500).collect()
    ) == sorted(packed_rows)


@pytest.mark.parametrize("length", [0, 65, None])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            make_df(spark, "doc_id piece length", [(1, 0, 5), (2, 0, length)]), 64
        )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), vocabulary, 64, end_id=1), 64
        ).collect()
        == []
    )
