"""Span splitting and caching, so that expensive work runs once per distinct word instead of once per occurrence.

A *span* is a word with its leading whitespace, or the punctuation that follows a word. Spans cover a text without
gaps or overlaps, and tokenizers that split on whitespace and punctuation process each one independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    to_string_array,
    flatten_strings,
    lookup_indices,
    slice_bounds,
)

_CACHE_BYTES = 48 * 1024 * 1024
_COMPUTE_BATCH_BYTES = 32 * 1024

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_SPACE, _PUNCTUATION = 1, 2
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[list(b"!\"#$%&'()*+,-./:;=?@")] = _PUNCTUATION


def span_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of span boundaries.

    A span starts at the beginning of a text, at ASCII whitespace after a character known not to be whitespace,
    or at punctuation after an ASCII letter.
    """
    positions = np.flatnonzero(data[2:] < ord("A")) + 2
    byte_class = _BYTE_CLASSES[data[positions]]
    prev_byte = data[positions - 1]
    may_follow_space = (prev_byte <= 0x20) | (
        (prev_byte >= 0x80) & np.isin(data[positions - 2], _UNICODE_SPACE_BYTES)
    )
    follows_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (byte_class == _SPACE) & ~may_follow_space | (
        byte_class == _PUNCTUATION
    ) & follows_letter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the spans of all ``texts`` as a flat array, along with each text's offset into it."""
    data, offsets = flatten_strings(texts)
    bounds = span_bounds(data, offsets)
    return to_string_array(data, bounds), np.searchsorted(bounds, offsets)


class SpanCache:
    """A size-bounded cache for a function that maps an array of spans to an array of values.

    When the cache is full, the newest entries are evicted, since frequent spans tend to be seen early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._spans = pa.array([], pa.large_string())
        self._values = compute(self._spans)

    def __call__(self, spans: pa.Array) -> pa.Array:
        encoded = spans.dictionary_encode()
        cache_indices = lookup_indices(self._spans, encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._spans) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        values = self._values.take(cache_indices).take(encoded.indices)
        while (
            len(self._spans)
            and self._spans.nbytes + self._values.nbytes > self._max_bytes
        ):
            new_size = len(self._spans) * 7 // 8
            self._spans, self._values = self._spans[:new_size], self._values[:new_size]
        return values

    def _learn(self, spans: pa.Array) -> None:
        bounds = slice_bounds(pc.binary_length(spans).to_numpy(), _COMPUTE_BATCH_BYTES)
        self._values = pa.concat_arrays(
            [self._values, *(self._compute(spans[start:end]) for start, end in bounds)]
        )
        self._spans = pa.concat_arrays([self._spans, spans])
