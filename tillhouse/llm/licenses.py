"""Detect license texts and notices in documents, even when they are re-wrapped, commented out or slightly edited.

Text is normalized to ignore case, spacing and punctuation, and its words are looked up in an index of the template
vocabulary. This gives an upper bound on each template's coverage at each position. Where the bound meets the
threshold, a word-level alignment computes the actual coverage and span, so the prefilter has no false negatives.
Character n-gram fingerprints could not guarantee that, as a few edits can invalidate all of them.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.alignment import banded_alignment
from tillhouse.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.license_templates import STANDARD_TEMPLATES, Template
from tillhouse.operators.tasks import Batches, map_batches

_MATCHES_TYPE = "array<struct<start: bigint, end: bigint, license: string, template: int, coverage: double, text: string>>"
_MIN_TEMPLATE_BYTES = 13
_MAX_BAND_WIDTH = 24

_NORMALIZATION_TABLE = np.array(
    [
        *(ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)),
        *range(128, 256),
    ],
    np.uint8,
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the sorted names of its ``licenses`` and its ``matches`` for each row, without a shuffle.

    Each match has a ``license``, a ``template`` index, a ``coverage`` (the fraction of template words matched in
    order), and the matched ``text`` between character offsets ``start`` (zero-based) and ``end`` (exclusive).
    Overlaps are resolved by the highest count of matched minus missing words, with ties going to the earlier template.

    Null, empty and non-matching texts yield empty lists. Texts are never truncated, null ids and duplicate rows are
    preserved, and other columns are ignored. Raises ``ValueError`` if a template's words total under 13 bytes.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES // 16):
            yield batch.append_column(
                "matches",
                pa.array(broadcast_index.value.scan(batch["text"]), matches_type),
            )

    scanned = map_batches(
        select_id_and_text(docs),
        scan_batches,
        f"doc_id bigint, matches {_MATCHES_TYPE}",
    )
    return scanned.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


class Match(NamedTuple):
    start: int
    end: int
    license: str
    template: int
    coverage: float
    text: str


class _Alignment(NamedTuple):
    """A candidate match that sorts best first, by ``doubt`` (missing minus matched words).

    ``first`` and ``last`` are inclusive word positions in the document.
    """

    doubt: int
    template: int
    first: int
    last: int
    coverage: float


class TemplateIndex:
    """An index of the template vocabulary, with each template's word frequencies and required keywords."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        template_words = [_normalized_words(template.text) for template in templates]
        key_words = [_normalized_words(template.key_words) for template in templates]
        word_to_id = {
            word: word_id
            for word_id, word in enumerate(
                dict.fromkeys(chain(*template_words, *key_words))
            )
        }
        self._templates = templates
        self._min_coverage = min_coverage
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._words = [[word_to_id[word] for word in words] for words in template_words]
        self._key_words = [{word_to_id[word] for word in words} for words in key_words]
        self._occurrences, self._is_key = np.zeros((2, len(word_to_id), len(templates)))
        for template_id, template in enumerate(templates):
            if sum(map(len, template_words[template_id])) < _MIN_TEMPLATE_BYTES:
                raise ValueError(
                    f"The template {template.text!r} is too short to tell a license by."
                )
            np.add.at(self._occurrences[:, template_id], self._words[template_id], 1)
            self._is_key[list(self._key_words[template_id]), template_id] = 1

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matches in each text, ordered by position."""
        data, offsets = flatten_strings(texts)
        normalized = _normalize_bytes(data)
        word_ids, word_offsets = self._numbers(normalized, offsets)
        is_candidate = self._possible(word_ids, word_offsets)
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            row_word_ids = word_ids[word_offsets[row] : word_offsets[row + 1]]
            if alignments := set(
                self._alignments(
                    np.flatnonzero(is_candidate[row]).tolist(), row_word_ids
                )
            ):
                byte_range = slice(offsets[row], offsets[row + 1])
                matches[row] = self._best_matches(
                    sorted(alignments), normalized[byte_range], data[byte_range]
                )
        return matches

    def _numbers(
        self, normalized: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened word ids (-1 if out of vocabulary) and each text's offset into them."""
        is_letter = normalized > 0
        is_boundary = np.append(True, ~is_letter)
        is_boundary[offsets] = True
        is_word_start = is_letter & is_boundary[:-1]
        letters = normalized[is_letter]
        words = to_binary_array(
            letters, np.append(np.flatnonzero(is_word_start[is_letter]), len(letters))
        )
        word_ids = (
            pc.index_in(words, value_set=self._vocabulary).fill_null(-1).to_numpy()
        )
        return word_ids, np.searchsorted(np.flatnonzero(is_word_start), offsets)

    def _possible(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a text-by-template mask, true where all keywords and enough template words occur in any order."""
        has_word = np.zeros((len(offsets) - 1, len(self._vocabulary)))
        has_word[
            offsets_to_row_indices(offsets)[word_ids >= 0], word_ids[word_ids >= 0]
        ] = 1
        meets_coverage = (
            has_word @ self._occurrences / self._occurrences.sum(axis=0)
            >= self._min_coverage
        )
        return meets_coverage & (has_word @ self._is_key == self._is_key.sum(axis=0))

    def _band(self, template_id: int) -> int:
        return min(_MAX_BAND_WIDTH, len(self._words[template_id]) // 3)

    def _diagonals(
        self, template_id: int, positions: dict[int, np.ndarray], word_count: int
    ) -> list[int]:
        """Return the diagonals whose band contains every keyword and enough of the template's words."""
        expected = self._words[template_id]
        band = self._band(template_id)
        band_offsets = len(expected) + np.arange(2 * band + 1)
        hit_counts = np.zeros(word_count + len(expected) + 2 * band, int)
        for template_pos, word in enumerate(expected):
            # NumPy increments a repeated index only once, so each template word counts once per diagonal.
            hit_counts[positions[word][:, None] - template_pos + band_offsets] += 1
        diagonals = (
            np.flatnonzero(hit_counts / len(expected) >= self._min_coverage)
            - len(expected)
            - band
        )
        for word in self._key_words[template_id]:
            start, end = np.searchsorted(
                positions[word], [diagonals - band, diagonals + len(expected) + band]
            )
            diagonals = diagonals[start < end]
        return diagonals.tolist()

    def _alignments(
        self, template_ids: list[int], word_ids: np.ndarray
    ) -> Iterator[_Alignment]:
        """Yield alignments for the candidate diagonals. An exact match is optimal, so its band is not searched."""
        search_words = {
            word for template_id in template_ids for word in self._words[template_id]
        }
        words = word_ids.tolist()
        search_words.update(
            *(self._key_words[template_id] for template_id in template_ids)
        )
        positions = {word: np.flatnonzero(word_ids == word) for word in search_words}
        for template_id in template_ids:
            expected, band = self._words[template_id], self._band(template_id)
            diagonals = self._diagonals(template_id, positions, len(words))
            exact_starts = [
                pos
                for pos in diagonals
                if pos >= 0 and words[pos : pos + len(expected)] == expected
            ]
            yield from (
                _Alignment(
                    -len(expected), template_id, pos, pos + len(expected) - 1, 1.0
                )
                for pos in exact_starts
            )
            fuzzy_diagonals = set(diagonals).difference(
                *(range(pos - band, pos + band + 1) for pos in exact_starts)
            )
            yield from filter(
                None,
                (
                    self._align(template_id, diagonal, words)
                    for diagonal in fuzzy_diagonals
                ),
            )

    def _align(
        self, template_id: int, diagonal: int, words: list[int]
    ) -> _Alignment | None:
        expected = self._words[template_id]
        band = self._band(template_id)
        key_words = self._key_words[template_id]
        pairs = banded_alignment(expected, words, diagonal, band)
        coverage = len(pairs) / len(expected)
        if (
            not pairs
            or coverage < self._min_coverage
            or not key_words.issubset(expected[pos] for pos, _ in pairs)
        ):
            return None
        return _Alignment(
            len(expected) - 2 * len(pairs),
            template_id,
            pairs[0][1],
            pairs[-1][1],
            coverage,
        )

    def _best_matches(
        self, alignments: list[_Alignment], normalized: np.ndarray, data: np.ndarray
    ) -> list[Match]:
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        starts, ends = (
            np.flatnonzero(np.diff(normalized > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_matched = np.zeros(len(starts), bool)
        matches = []
        for _, template_id, first, last, coverage in alignments:
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                start, end = starts[first], ends[last]
                name = self._templates[template_id].license
                text = data[start:end].tobytes().decode()
                matches.append(
                    Match(
                        int(char_offsets[start]),
                        int(char_offsets[end]),
                        name,
                        template_id,
                        coverage,
                        text,
                    )
                )
        return sorted(matches)


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z in UTF-8 bytes, and zero out whitespace and ASCII, Latin-1 and general punctuation."""
    normalized = _NORMALIZATION_TABLE[data]
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    normalized[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = 0
    return normalized


def _normalized_words(text: str) -> list[bytes]:
    return (
        _normalize_bytes(np.frombuffer(text.encode(), np.uint8))
        .tobytes()
        .replace(b"\0", b" ")
        .split()
    )
