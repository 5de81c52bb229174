"""Byte-pair encoding (BPE) and decoding, with chunk deduplication so that shared text is encoded only once.

1. Split each text into content-defined chunks and count the chunk digests across the corpus.
2. Encode each duplicate chunk in one task and join its token ids to the documents that contain it.
3. Encode each document's remaining chunks locally and re-encode around chunk boundaries, so that the result
   matches the tokenizer's output exactly.

A Bloom filter of bounded size lets documents with no shared chunks skip the shuffle. A false positive only
costs an unnecessary shuffle of the document, after which the chunk is encoded locally.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    unhex,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    lengths_to_offsets,
    row_sums,
    slice_text_batches,
)
from tillhouse.llm.chunks import KEY_BYTES, Chunks
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.tokenizer import TOKEN_ID_DTYPE, BpeTokenizer
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.tasks import Batches, map_batches
from tillhouse.sources.scratch import materialize

_FILTER_PROBES = 4
_FILTER_BITS_PER_CHUNK = 32
_MOST_FILTER_WORDS = 2**21


def encode_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    chunk_bytes: int = 1024,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` packed as little-endian 32-bit integers.

    ``n_chunks`` and ``n_reused`` count the total and reused chunks, and ``with_decoded`` adds the decoded text.
    ``chunk_bytes`` is the mean chunk size and does not affect the ids. Null and empty texts produce no ids.
    Texts are never truncated, null document ids and duplicate rows are preserved, and other columns are
    ignored.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_id_and_text(docs)
    bloom_filter = _ChunkFilter.of(_find_duplicate_chunks(texts, chunk_bytes))
    encoder = sc.broadcast(
        _ChunkEncoder(tokenizer, chunk_bytes, bloom_filter, with_decoded)
    )
    schema = (
        "doc_id bigint, ids binary, n_chunks bigint, n_reused bigint"
        + ", decoded string" * with_decoded
    )

    def encode_without_shared_chunks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            _, offsets = encoder.value.shared_chunks(batch["text"])
            yield encoder.value.encode(batch.filter(np.diff(offsets) == 0), {})

    def encode_with_shared_chunks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            keys, ids = batch["delivered"].flatten().flatten()
            encoded = encoder.value.encode(
                batch, dict(zip(keys.to_pylist(), ids.to_pylist()))
            )
            yield encoded.append_column("copies", batch["copies"])

    shared_df = map_batches(
        _join_shared_chunk_ids(texts, encoder),
        encode_with_shared_chunks,
        f"{schema}, copies bigint",
    )
    return map_batches(texts, encode_without_shared_chunks, schema).unionByName(
        _explode_copies(shared_df)
    )


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text``, including special tokens. Null or empty ``ids`` give empty text."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, column="ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode(tokenizer_bc.value, batch["ids"]),
                }
            )

    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_batches(ids_df, decode, "doc_id bigint, text string")


def _decode(tokenizer: BpeTokenizer, ids: pa.Array) -> pa.Array:
    data, offsets = flatten_strings(ids)
    return tokenizer.decode(
        data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
    )


def _truncate_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64)[:: KEY_BYTES // 8]


def _find_duplicate_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the 8-byte digest prefix of every chunk that occurs more than once."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"key": _truncate_keys(Chunks.cut(batch["text"], chunk_bytes).keys())}
            )

    counts = (
        map_batches(texts.select("text"), hash_chunks, "key bigint")
        .groupBy("key")
        .count()
    )
    return materialize(counts.filter(col("count") > 1).select("key"))


def _join_shared_chunk_ids(texts: DataFrame, encoder: Broadcast) -> DataFrame:
    """Deduplicate the rows that contain shared chunks and attach those chunks' token ids.

    ``copies`` is the number of identical input rows, and ``delivered`` holds each shared chunk's key and ids.
    """

    def extract_shared_chunks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            chunks, offsets = encoder.value.shared_chunks(batch["text"])
            yield batch.append_column("chunks", to_list_array(chunks, offsets)).filter(
                np.diff(offsets) > 0
            )

    def encode_chunks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield batch.append_column(
                "ids", to_binary_array(*encoder.value.tokenizer.encode(batch["text"]))
            )

    schema = (
        "doc_id bigint, text string, chunks array<struct<key: binary, text: string>>"
    )
    row_key = struct("doc_id", unhex(sha2("text", 256)).alias("digest")).alias("row")
    candidate_docs = map_batches(texts, extract_shared_chunks, schema).select(
        row_key, "text", "chunks"
    )
    occurrences = materialize(candidate_docs.select("row", inline("chunks")))
    duplicate_chunks = (
        occurrences.groupBy("key", "text").count().filter(col("count") > 1)
    )
    encodings = materialize(
        map_batches(duplicate_chunks, encode_chunks, "key binary, ids binary")
    )
    chunk = struct("key", "ids").alias("chunk")
    doc_chunks = lookup_join(
        occurrences.select("row", "key"), encodings, "key", "inner"
    ).select("row", chunk)
    grouped_df = (
        candidate_docs.select("row", "text")
        .unionByName(doc_chunks, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            first("text", ignorenulls=True).alias("text"),
            count("text").alias("copies"),
            collect_set("chunk").alias("delivered"),
        )
    )
    return grouped_df.select("row.doc_id", "text", "copies", "delivered")


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to keep the intermediate arrays small."""
    block_size = 2**16
    blocks = df.withColumn(
        "copies", explode(sequence("copies", lit(1), lit(-block_size)))
    )
    return blocks.withColumn(
        "copies", explode(sequence(lit(1), least("copies", lit(block_size))))
    ).drop("copies")


@dataclass(frozen=True)
class _ChunkFilter:
    """Blocked Bloom filter of truncated keys. High bits select a 64-bit word; low bits select the bits within it."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "_ChunkFilter":
        num_words = min(
            keys.count() * _FILTER_BITS_PER_CHUNK // 64 + 1, _MOST_FILTER_WORDS
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {6 * probe}) & 63))"
            for probe in range(_FILTER_PROBES)
        )
        word_index = pmod(shiftright("key", 6 * _FILTER_PROBES), lit(num_words))
        indices, values = (
            keys.groupBy(word_index).agg(bit_or(expr(mask_sql))).toArrow().columns
        )
        words = np.zeros(num_words, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << (keys >> 6 * probe & 63) for probe in range(_FILTER_PROBES)]
        )
        return (
            self.words[(keys >> 6 * _FILTER_PROBES) % len(self.words)] & masks == masks
        )


@dataclass(frozen=True)
class _ChunkEncoder:
    """Broadcast state that tasks use to detect shared chunks and encode documents."""

    tokenizer: BpeTokenizer
    chunk_bytes: int
    shared: _ChunkFilter
    with_decoded: bool

    def shared_chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the ``key`` and ``text`` of the chunks that match the Bloom filter, with per-document offsets."""
        chunks = Chunks.cut(texts, self.chunk_bytes)
        keys = chunks.keys()
        is_shared = self.shared.may_hold(_truncate_keys(keys))
        chunk_structs = pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), chunks.texts()], ["key", "text"]
        )
        return (
            chunk_structs.filter(is_shared),
            lengths_to_offsets(is_shared)[chunks.first_of_text],
        )

    def encode(
        self, docs: pa.RecordBatch, shared_ids: Mapping[bytes, bytes]
    ) -> pa.RecordBatch:
        chunks = Chunks.cut(docs["text"], self.chunk_bytes)
        keys = chunks.keys()
        is_reused = np.array([key in shared_ids for key in keys], bool)
        local_ids = iter(
            to_binary_array(
                *self.tokenizer.encode(chunks.texts().filter(~is_reused))
            ).to_pylist()
        )
        chunk_token_ids = [
            shared_ids[key] if key in shared_ids else next(local_ids) for key in keys
        ]
        ids = pa.array(chunks.join(chunk_token_ids, self.tokenizer), pa.binary())
        columns = {
            "doc_id": docs["doc_id"],
            "ids": ids,
            "n_chunks": np.diff(chunks.first_of_text),
            "n_reused": row_sums(is_reused, chunks.first_of_text, np.int64),
        }
        return pa.record_batch(
            columns
            | ({"decoded": _decode(self.tokenizer, ids)} if self.with_decoded else {})
        )
