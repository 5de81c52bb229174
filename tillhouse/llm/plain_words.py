"""Vectorized byte-pair encoding of plain words, several times faster than one tokenizer call per word."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_list_array, flatten_strings, lengths_to_offsets

# Letters that common normalizers map independently and without changing their length.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^ ?{_LETTER}{{1,32}}$"
_NO_SYMBOL = -1
_NO_RANK = 2**31 - 1
_LOW_32_BITS_MASK = 2**32 - 1


def is_plain_word(spans: pa.Array) -> np.ndarray:
    """Flag spans of 1-32 letters with an optional leading space, which any pre-tokenizer treats as one word."""
    return pc.match_substring_regex(spans, _PLAIN_WORD).to_numpy(zero_copy_only=False)


def parse_merges(model: dict) -> list[tuple[str, str]]:
    """Return the merge pairs of a tokenizer file's model, in rank order."""
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]


class PlainWordEncoder:
    """A byte-level BPE encoder with its merges stored as arrays. Byte symbols are derived by probing the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        vocabulary = model["vocab"]
        merges = parse_merges(model)
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array([vocabulary[left + right] for left, right in merges])
        self._inner = np.full(256, _NO_SYMBOL)
        self._final = np.full(256, _NO_SYMBOL)
        for character in re.findall(
            f" |{_LETTER}", bytes(range(256)).decode("latin-1")
        ):
            normalized = (
                character
                if tokenizer.normalizer is None
                else tokenizer.normalizer.normalize_str(character)
            )
            symbols = "".join(
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
            for byte, symbol in zip(character.encode(), symbols):
                self._inner[byte] = vocabulary[symbol]
                self._final[byte] = vocabulary[
                    symbol + (model["end_of_word_suffix"] or "")
                ]

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word. Each pass merges the leftmost lowest-rank pair in every word."""
        data, offsets = flatten_strings(words)
        ids = self._inner[data]
        ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        offsets = lengths_to_offsets(ids != _NO_SYMBOL)[offsets]
        # Each word is a doubly linked list whose ends point to a shared sentinel at the last index.
        ids = np.append(ids[ids != _NO_SYMBOL], _NO_SYMBOL)
        positions = np.arange(len(ids) - 1)
        prev_pos = np.append(positions - 1, -1)
        next_pos = np.append(positions + 1, -1)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = -1

        def pack_rank_and_position(left: np.ndarray) -> np.ndarray:
            return (
                self._pairs.get_indexer(ids[left] << 32 | ids[next_pos[left]])
                & _NO_RANK
            ) << 32 | left & _LOW_32_BITS_MASK

        merge_keys = pack_rank_and_position(np.arange(len(ids)))
        while True:
            best_keys = np.minimum.reduceat(merge_keys, offsets[:-1])
            best_keys = best_keys[best_keys >> 32 != _NO_RANK]
            if not len(best_keys):
                return to_list_array(
                    ids[ids != _NO_SYMBOL].astype(np.uint32),
                    lengths_to_offsets(ids != _NO_SYMBOL)[offsets],
                )
            left = best_keys & _LOW_32_BITS_MASK
            right = next_pos[left]
            ids[left], ids[right], merge_keys[right] = (
                self._merged[best_keys >> 32],
                _NO_SYMBOL,
                _NO_RANK << 32,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed_positions = np.append(left, prev_pos[left])
            merge_keys[changed_positions] = pack_rank_and_position(changed_positions)
