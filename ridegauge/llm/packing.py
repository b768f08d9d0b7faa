"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long."""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.bin_completion import pack_lengths
from ridegauge.llm.rows import unpack_row, pack_row
from ridegauge.llm.texts import text_slices
from ridegauge.llm.tokens import ID_BYTES, pack_ids, text_encoder
from ridegauge.operators.ordering import number_rows
from ridegauge.sources.scratch import materialize_with_metrics

_BATCH_BYTES = 4 << 20
_CHUNK_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_PLACEMENT_TYPE = pa.struct(
    {"item": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


def chunk_documents(
    documents: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each full text, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    The result has `doc_id`, the 0-based chunk index `piece`, the chunk's `start` token offset in its document, its
    `length`, and its `ids` as little-endian uint32. A null or empty text yields only the end token. Duplicate rows
    and rows with a null id are chunked too. Other columns are ignored, and an empty input yields no chunks.
    """
    end_token = pack_ids([end_id])
    chunk_bytes = capacity * ID_BYTES

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or text_encoder(vocabulary)
            for text_slice in text_slices(batch["text"], _BATCH_BYTES):
                doc_indices, chunks = [], []
                for doc_index, ids in enumerate(
                    encode(batch["text"][text_slice]), text_slice.start
                ):
                    ids = ids.as_py() + end_token
                    for chunk_index, start in enumerate(
                        range(0, len(ids), chunk_bytes)
                    ):
                        chunk = ids[start : start + chunk_bytes]
                        doc_indices.append(doc_index)
                        chunks.append(
                            (
                                chunk_index,
                                start // ID_BYTES,
                                len(chunk) // ID_BYTES,
                                chunk,
                            )
                        )
                chunk_batch = pa.RecordBatch.from_struct_array(
                    pa.array(chunks, _CHUNK_TYPE)
                )
                yield chunk_batch.add_column(
                    0, "doc_id", batch["doc_id"].take(doc_indices)
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    group_size: int = 32_768,
    max_steps: int = 2_000_000,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Chunks are sorted by `length` and distributed round-robin into groups of at most `group_size`, so each group
    has the corpus's length distribution. Each group is packed by bin completion, starting from best fit and
    searching for at most `max_steps` steps; hitting the limit may use extra sequences but never drops chunks.
    The packing tasks receive only lengths, not token ids.

    Chunks of equal length are placed in `doc_id`, `piece` order. A length that is null or outside 1 to `capacity`
    raises ValueError. Other columns pass through unless an output column replaces them.
    """
    items, metrics = materialize_with_metrics(
        chunks.select(pack_row(), F.monotonically_increasing_id().alias("item")),
        pieces="count(*)",
        fitting=f"count_if(row.length BETWEEN 1 AND {capacity:d})",
    )
    if metrics.fitting < metrics.pieces:
        raise ValueError(
            f"{metrics.pieces - metrics.fitting} pieces have no length from 1 to {capacity}"
        )
    num_groups = max(1, ceil(metrics.pieces / group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("position", "descending")])
        lengths = group["length"].to_pylist()
        items_by_length = defaultdict(list)
        for length, item in zip(lengths, group["item"].to_pylist()):
            items_by_length[length].append(item)
        placements = []
        group_id = group["group"][0].as_py()
        for sequence_index, sequence in enumerate(
            pack_lengths(lengths, capacity, max_steps)
        ):
            offset = 0
            for length in sequence:
                placements.append(
                    (
                        items_by_length[length].pop(),
                        group_id + sequence_index * num_groups,
                        offset,
                    )
                )
                offset += length
        return pa.Table.from_struct_array(pa.array(placements, _PLACEMENT_TYPE))

    sort_keys = ["length", "doc_id", "piece", "item"]
    ranked = number_rows(
        items.select("row.length", "row.doc_id", "row.piece", "item"), [], sort_keys
    )
    assigned = ranked.select(
        "item", "length", "position", (F.col("position") % num_groups).alias("group")
    )
    # Groups are small but CPU-heavy, so repartition explicitly to keep them from being coalesced into one task.
    grouped = assigned.repartition(num_groups, "group").groupBy("group")
    placements = grouped.applyInArrow(
        pack_group, "item bigint, sequence_id bigint, offset bigint"
    )
    return unpack_row(items.join(placements, "item"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, token count `length`, and `pieces` (`offset`, `doc_id`)."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
