"""The plainest statements of what the corpus operators compute."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import xxhash

from tillhouse.llm.tokenizer import BpeTokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def in_fold(doc_id: int | None, fold: int, folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def token_ids(tokenizer: BpeTokenizer, text: str | None) -> list[int]:
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def id_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def measurements(text: str | None) -> tuple[int, ...]:
    """The words, their characters, the symbols, the repeated lines and the words in repeated windows."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated = {
        start + step
        for start, window in enumerate(windows)
        if counts[window] > 1
        for step in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None) -> int:
    tokens = lowered_words(text)
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(1, len(tokens) - 2))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(each >> bit & 1 for each in hashes) > len(hashes)
    )


def near_pairs(fingerprints: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def components(links: Iterable[tuple]) -> dict:
    """For each node that is linked, the set of all that it reaches."""
    reached = defaultdict(frozenset)
    for left, right in links:
        if right not in reached[left]:
            group = reached[left] | reached[right] | {left, right}
            reached |= dict.fromkeys(group, group)
    return dict(reached)
