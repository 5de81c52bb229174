"""A pretrained byte-pair encoding (BPE) tokenizer that can be broadcast and applied to arrays of texts."""

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_list_array, flatten_lists, lengths_to_offsets
from tillhouse.llm.plain_words import PlainWordEncoder, is_plain_word
from tillhouse.llm.spans import SpanCache, split_into_spans

# Token ids are stored in the format that training data loaders memory-map: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Tokenizer pipeline steps that split text on whitespace, and steps that never cross those boundaries.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_UNUSUAL_OPTIONS = ("continuing_subword_prefix", "dropout", "ignore_merges")


class BpeTokenizer:
    """Wraps a ``tokenizers`` JSON definition. Only the JSON is pickled; each worker initialises the rest lazily."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "BpeTokenizer":
        """Load the file ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_into_spans(self) -> bool:
        """Whether encoding a text span by span is guaranteed to give the same ids as encoding the full text."""
        config = json.loads(self.definition)
        steps = [
            *_get_component_steps(config["normalizer"], "normalizers"),
            *_get_component_steps(config["pre_tokenizer"], "pretokenizers"),
        ]
        return (
            any(_matches_any(step, _SPLITTING_STEPS) for step in steps)
            and any(step["type"] == "ByteLevel" for step in steps)
            and all(_matches_any(step, _LOCAL_STEPS) for step in steps)
            and all(map(_is_span_local_token, config["added_tokens"]))
            and not any(config["model"].get(option) for option in _UNUSUAL_OPTIONS)
        )

    def independent_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into parts that can be tokenized independently: spans if possible, otherwise full texts."""
        if self.splits_into_spans:
            return split_into_spans(texts)
        return texts.cast(pa.large_string()), np.arange(len(texts) + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, along with per-text offsets.

        No special tokens are added, but any that appear in a text are encoded as special tokens.
        """
        parts, part_offsets = self.independent_parts(texts)
        ids, offsets = flatten_lists(self._ids_of_parts(parts))
        return ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[part_offsets]

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self.library.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids, including special tokens. If there is no decoder, tokens are joined with spaces."""
        if self.library.decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(ids), offsets),
                pa.scalar(" ", pa.large_string()),
            )
        rows = to_list_array(ids, offsets).to_pylist()
        return pa.array(
            [self.library.decode(row, skip_special_tokens=False) for row in rows],
            pa.large_string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.library.id_to_token, range(self.library.get_vocab_size())),
            pa.large_string(),
        )

    @cached_property
    def _ids_of_parts(self) -> SpanCache:
        library = self.library
        if not self.splits_into_spans:
            return SpanCache(partial(_encode_parts, library))
        word_encoder = PlainWordEncoder(library, json.loads(self.definition)["model"])

        def encode_spans(spans: pa.Array) -> pa.Array:
            is_plain = is_plain_word(spans)
            ids = [
                _encode_parts(library, spans.filter(~is_plain)),
                word_encoder.encode(spans.filter(is_plain)),
            ]
            return pa.concat_arrays(ids).take(
                np.argsort(np.argsort(is_plain, kind="stable"))
            )

        return SpanCache(encode_spans)


def _encode_parts(library: Tokenizer, parts: pa.Array) -> pa.Array:
    encoding = library.encode(
        parts.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(parts))
    return to_list_array(np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths))


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
    return any(pattern.items() <= step.items() for pattern in patterns)


def _is_span_local_token(added_token: dict) -> bool:
    """Return whether a special token fits in one span, is not a plain word, and does not depend on trailing context."""
    content = added_token["content"]
    spans, _ = split_into_spans(pa.array([f"00{content}"]))
    return len(spans) == 1 and not (
        content.isalpha() or added_token["rstrip"] or added_token["single_word"]
    )
