"""Exact BPE token counts, computed with a heap and a linked list without generating token ids."""

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import row_sums, slice_text_batches
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.plain_words import parse_merges
from tillhouse.llm.spans import SpanCache
from tillhouse.llm.tokenizer import BpeTokenizer
from tillhouse.operators.tasks import Batches, map_batches


def count_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one scan without a shuffle.

    ``tokenizer`` must be byte-level. No special tokens are added, and one that appears literally in a text
    counts as one token. Null and empty texts have zero bytes and zero tokens. Texts are never truncated,
    null ids and duplicate rows are preserved, and other columns are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(_CachedTokenCounter(tokenizer))

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            texts = batch["text"]
            counts = {
                "n_bytes": pc.binary_length(texts),
                "n_tokens": counter.value.count(texts),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    return map_batches(
        select_id_and_text(docs),
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the adjacent pair with the lowest rank (leftmost on ties).

    Heap entries are invalidated lazily: an entry is stale if either symbol has changed since it was pushed.
    """
    heap = [
        (ranks[pair], left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The trailing empty string is a sentinel for both ends, since index -1 wraps around to it.
    # Symbols consumed by a merge are also set to the empty string.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    num_merges = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_index[left]
        if symbols[left] != first or symbols[right] != second:
            continue
        num_merges += 1
        merged = symbols[left] = first + second
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (pair := (symbols[prev_index[left]], merged)) in ranks:
            heappush(heap, (ranks[pair], prev_index[left], pair))
        if (pair := (merged, symbols[successor])) in ranks:
            heappush(heap, (ranks[pair], left, pair))
    return num_merges


class _BpeRules:
    """The pre-tokenization rules and merge ranks needed to count tokens."""

    def __init__(self, tokenizer: BpeTokenizer):
        config = json.loads(tokenizer.definition)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._ranks = {
            pair: rank for rank, pair in enumerate(parse_merges(config["model"]))
        }
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._normalizer = tokenizer.library.normalizer
        self._splitter = tokenizer.library.pre_tokenizer

    def count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._count, texts.to_pylist()), pa.int32())

    def _count(self, text: str) -> int:
        segments = self._special.split(text)
        num_tokens = len(segments) - 1
        for segment in segments:
            normalized = (
                self._normalizer.normalize_str(segment)
                if self._normalizer is not None
                else segment
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                symbols = [*word[:-1], word[-1] + self._word_end]
                num_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return num_tokens


class _CachedTokenCounter:
    """Counts tokens per text. Each worker reuses the instance, and its cache of span counts, across tasks."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._tokenizer = tokenizer

    @cached_property
    def _counts_of_parts(self) -> SpanCache:
        return SpanCache(_BpeRules(self._tokenizer).count_each)

    def count(self, texts: pa.Array) -> np.ndarray:
        parts, offsets = self._tokenizer.independent_parts(texts)
        return row_sums(self._counts_of_parts(parts).to_numpy(), offsets, np.int64)
