"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.planning import let
from tillhouse.llm.arrays import flatten_lists, row_sums, slice_bounds
from tillhouse.llm.corpus import sanitized_text, split_words
from tillhouse.llm.gray_index import find_hamming_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.tasks import Batches, map_batches
from tillhouse.sources.scratch import materialize

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_VOTES_PER_BYTE = 255
_HASH_BATCH_SIZE = 2**17


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Rows are connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost.

    Fingerprints cover the full text, with A to Z lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. A bit is 0 if its majority vote is tied. Null texts and texts without words have
    fingerprint 0 and are matched like any other. Rows with null or duplicate ids are treated as separate
    documents, and a group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, col("doc_id"), shingle_words)
    grouped = _with_group_representative(fingerprints, max_distance)
    return grouped.select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. If several rows share that id, only one is kept.
    """
    member = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    grouped = _with_group_representative(
        _compute_fingerprints(docs, member, shingle_words), max_distance
    )
    key_stats = grouped.groupBy("member").agg(
        F.max(col("member") == col("first")).alias("stays"), count("*")
    )
    duplicates = materialize(
        key_stats.toDF("member", "stays", "rows").filter(
            ~col("stays") | (col("rows") > 1)
        )
    )

    rows = docs.select(member.alias("member"), struct("*").alias("row"))
    deduped = lookup_join(rows, duplicates.select("member"), "member", "anti")
    keys_to_dedupe = duplicates.filter("stays").select("member")
    if not keys_to_dedupe.isEmpty():
        deduped = deduped.unionByName(
            lookup_join(rows, keys_to_dedupe, "member", "semi").dropDuplicates(
                ["member"]
            )
        )
    return deduped.select("row.*")


def _compute_fingerprints(
    docs: DataFrame, member: Column, shingle_words: int
) -> DataFrame:
    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                array_join(F.slice(words, start, shingle_words), " ")
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in slice_bounds(
                pc.list_value_length(batch["hashes"]).to_numpy(), _HASH_BATCH_SIZE
            ):
                yield batch[start:end].append_column(
                    "fingerprint", _majority_bits(batch["hashes"][start:end])
                )

    words = split_words(
        translate(sanitized_text(), string.ascii_uppercase, string.ascii_lowercase)
    )
    hashed = docs.select(
        member.alias("member"), let(words, hash_shingles).alias("hashes")
    )
    return materialize(
        map_batches(
            hashed,
            add_fingerprints,
            StructType([hashed.schema["member"]]).add("fingerprint", "long"),
        )
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return the bitwise majority of each list of hashes: the bits set in more than half of them.

    Each 64-bit addition updates eight one-byte counters (SWAR). Blocks are short enough that no counter overflows.
    """
    hashes, offsets = flatten_lists(hash_lists)
    block_offsets = np.union1d(offsets, np.arange(0, len(hashes), _MAX_VOTES_PER_BYTE))
    first_blocks = np.searchsorted(block_offsets, offsets)
    thresholds = np.diff(offsets)[:, None] // 2
    fingerprints = np.zeros((len(hash_lists), 8), np.uint8)
    for bit in range(8):
        lanes = hashes.view(np.uint64) >> np.uint64(bit)
        lanes &= _LOWEST_BIT_OF_EACH_BYTE
        bit_counts = row_sums(
            row_sums(lanes, block_offsets).view(np.uint8).reshape(-1, 8),
            first_blocks,
            np.int64,
        )
        fingerprints |= (bit_counts > thresholds).astype(np.uint8) << bit
    return pa.array(fingerprints.view(np.int64).ravel())


def _with_group_representative(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first``, the smallest ``member`` in each row's connected component."""
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(F.min("member").alias("first"), count("*").alias("rows"))
    )
    components = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    # Filter out singleton groups: they account for most rows and need no label.
    grouped = distinct.join(components, "fingerprint", "left").filter(
        isnotnull("component") | (col("rows") > 1)
    )
    grouped = materialize(
        grouped.select(
            "fingerprint", "first", coalesce("component", "fingerprint").alias("group")
        )
    )
    representatives = materialize(
        grouped.groupBy("group").agg(F.min("first").alias("first"))
    )
    labels = materialize(
        lookup_join(grouped.drop("first"), representatives, "group").drop("group")
    )
    return lookup_join(fingerprints, labels, "fingerprint").withColumn(
        "first", coalesce("first", "member")
    )
