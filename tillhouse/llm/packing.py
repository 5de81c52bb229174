"""Pack documents into as few fixed-length training sequences as possible, splitting only those too long for one.

Spark tokenizes and splits the documents and counts the pieces of each length. That histogram has at most
``capacity`` rows and is all that :mod:`~tillhouse.llm.packing_plan` needs. The pieces are then numbered in length
order, using range partitioning so that common lengths are not hot keys, and each row number maps to a planned slot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.packing_plan import PackingPattern, plan_sequences
from tillhouse.llm.tokenizer import BpeTokenizer
from tillhouse.operators.ordering import with_dense_key
from tillhouse.operators.tasks import Batches, map_batches
from tillhouse.sources.scratch import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer: BpeTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields one piece containing only ``end_id``. Rows with
    null or duplicate ids are processed normally, and other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_documents(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            piece_lengths = np.minimum(
                capacity, doc_lengths[doc_idx] - piece_idx * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx,
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        lengths_to_offsets(piece_lengths),
                    ),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        split_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to rows that have a ``length``.

    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Input columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are assigned in order
    of content hash, so the result does not depend on partitioning. Duplicate rows each get their own slot, and
    empty input returns no rows.
    """
    content = struct("*")
    keyed = pieces.drop("sequence_id", "offset").select(
        col("length").cast("long"),
        xxhash64(content).alias("ticket"),
        monotonically_increasing_id().alias("serial"),
        content.alias("content"),
    )
    materialized = materialize(keyed)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _Slots.of(plan_sequences(histogram, capacity))
    )

    def assign_slots(batches: Batches) -> Batches:
        for batch in batches:
            sequence_id, offset = broadcast_slots.value.locate(
                batch["number"].to_numpy() - 1
            )
            yield pa.record_batch(
                {
                    "content": batch["content"],
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )

    numbered = with_dense_key(
        materialized, ["length", "ticket", "serial"], "number"
    ).select("number", "content")
    schema = (
        StructType([numbered.schema["content"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_batches(numbered, assign_slots, schema).select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class _Slots:
    """A packing plan encoded as runs of pieces, shortest first, with one run per (pattern, length) pair."""

    first_piece: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray

    @classmethod
    def of(cls, patterns: list[PackingPattern]) -> "_Slots":
        runs, first_sequence = [], 0
        for pieces, num_sequences in patterns:
            offset = 0
            for length, copies in sorted(pieces.items(), reverse=True):
                runs.append(
                    (length, copies, first_sequence, offset, copies * num_sequences)
                )
                offset += copies * length
            first_sequence += num_sequences
        *columns, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(lengths_to_offsets(run_sizes), *columns)

    def locate(self, piece_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its zero-based index in length order."""
        run = np.searchsorted(self.first_piece, piece_indices, "right") - 1
        sequence_idx, copy_idx = np.divmod(
            piece_indices - self.first_piece[run], self.copies[run]
        )
        return (
            self.first_sequence[run] + sequence_idx,
            self.first_offset[run] + copy_idx * self.length[run],
        )
