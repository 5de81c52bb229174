"""Content-defined chunking of texts, and exact merging of per-chunk BPE encodings."""

from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    to_binary_array,
    to_string_array,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
)
from tillhouse.llm.spans import span_bounds
from tillhouse.llm.tokenizer import TOKEN_ID_DTYPE, BpeTokenizer

KEY_BYTES = 16

_HASH_WINDOW_BYTES = 16
_MIN_CHUNK_BYTES = 32


@dataclass(frozen=True)
class Chunks:
    """A batch of texts stored as contiguous UTF-8 ``data``, with the byte offsets of their chunks and spans."""

    data: np.ndarray
    bounds: np.ndarray
    span_bounds: np.ndarray
    first_of_text: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, mean_bytes: int) -> "Chunks":
        """Split texts wherever the rolling hash of the preceding bytes is below a threshold, even mid-word.

        A passage is therefore chunked the same way regardless of its position. A cut point is skipped if it
        would split a character, is too close to the previous one, or is not the first in its span.
        """
        data, offsets = flatten_strings(texts)
        spans = span_bounds(data, offsets)
        cut_points = (
            np.flatnonzero(
                rolling_hashes(data[:-1], _HASH_WINDOW_BYTES) < 2**32 // mean_bytes
            )
            + _HASH_WINDOW_BYTES
        )
        offsets_in_text = (
            cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
        )
        cut_points = cut_points[
            (offsets_in_text >= _MIN_CHUNK_BYTES) & (data[cut_points] & 0xC0 != 0x80)
        ]
        cut_points = cut_points[np.diff(cut_points, prepend=0) >= _MIN_CHUNK_BYTES]
        cut_points = cut_points[
            np.diff(np.searchsorted(spans, cut_points, "right"), prepend=0) > 0
        ]
        bounds = np.union1d(offsets, cut_points)
        return cls(data, bounds, spans, np.searchsorted(bounds, offsets))

    def texts(self) -> pa.Array:
        return to_string_array(self.data, self.bounds)

    def keys(self) -> list[bytes]:
        """Return the truncated SHA-256 digest of each chunk."""
        data = memoryview(self.data)
        return [
            sha256(data[start:end]).digest()[:KEY_BYTES]
            for start, end in pairwise(self.bounds.tolist())
        ]

    def join(
        self, chunk_token_ids: list[bytes], tokenizer: BpeTokenizer
    ) -> list[bytes]:
        """Merge independently encoded chunks into the token ids of each full text.

        Chunks are appended in order. A window around each boundary is re-encoded, doubling its margin until its
        ids match the ids it replaces at both ends. A BPE sequence is correct if every adjacent token pair is,
        so tokens outside such a window cannot change.
        """
        text_indices = offsets_to_row_indices(self.first_of_text)
        text_starts = self.bounds[self.first_of_text[text_indices]]
        boundaries = self.bounds[:-1]
        ends = self.bounds[1:]
        initial_windows = self._encode_windows(
            tokenizer, text_starts, boundaries, ends, margin=1
        )
        ids_by_text = [bytearray() for _ in self.first_of_text[1:]]
        for i, (text_index, ids, window) in enumerate(
            zip(text_indices.tolist(), chunk_token_ids, initial_windows)
        ):
            merged_ids, margin = ids_by_text[text_index], 1
            while not window.agrees_with(merged_ids, ids):
                margin *= 2
                [window] = self._encode_windows(
                    tokenizer, text_starts[[i]], boundaries[[i]], ends[[i]], margin
                )
            merged_ids[len(merged_ids) - len(window.before) :] = (
                window.whole + ids[len(window.after) :]
            )
        return list(map(bytes, ids_by_text))

    def _encode_windows(
        self,
        tokenizer: BpeTokenizer,
        text_start: np.ndarray,
        boundary: np.ndarray,
        chunk_end: np.ndarray,
        margin: int,
    ) -> list["_Window"]:
        """Encode the span at each chunk boundary plus ``margin`` spans on either side, both whole and as two halves."""
        first_span = np.searchsorted(self.span_bounds, boundary, "right") - 1 - margin
        end_span = np.searchsorted(self.span_bounds, boundary, "left") + margin
        start = np.maximum(self.span_bounds.take(first_span, mode="clip"), text_start)
        end = np.minimum(self.span_bounds.take(end_span, mode="clip"), chunk_end)
        starts = np.concatenate([start, boundary, start])
        lengths = np.concatenate([boundary - start, end - boundary, end - start])
        segments = to_string_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        ids = to_binary_array(*tokenizer.encode(segments)).to_pylist()
        count = len(boundary)
        edge_flags = (start == text_start).tolist(), (end == chunk_end).tolist()
        return list(
            map(
                _Window,
                ids[:count],
                ids[count : 2 * count],
                ids[2 * count :],
                *edge_flags
            )
        )


@dataclass(slots=True)
class _Window:
    """Token ids for the text ``before`` a chunk boundary, the text ``after`` it, and the ``whole`` window."""

    before: bytes
    after: bytes
    whole: bytes
    starts_text: bool
    ends_chunk: bool

    def agrees_with(self, left: bytearray, right: bytes) -> bool:
        """Check that the halves match the end of ``left`` and start of ``right``, and keep their outer ids when merged."""
        id_size = TOKEN_ID_DTYPE.itemsize
        left_matches = (
            left.endswith(self.before)
            and b"" != self.before[:id_size] == self.whole[:id_size]
        )
        right_matches = (
            right.startswith(self.after)
            and b"" != self.after[-id_size:] == self.whole[-id_size:]
        )
        return (self.starts_text or left_matches) and (self.ends_chunk or right_matches)
