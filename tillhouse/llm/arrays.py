"""Helpers for converting between Arrow batches and NumPy arrays within a task.

A ragged array is stored as flat values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.operators.tasks import Batches

SLICE_BYTES = 4 * 1024 * 1024


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of slices whose ``sizes`` sum to about ``target_size``.

    A slice can exceed the target by up to the size of its first item.
    """
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def slice_text_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches on row boundaries into slices of about ``target_bytes`` of ``column`` to bound task memory."""
    for batch in batches:
        for start, end in slice_bounds(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[start:end]


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, which must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (as a zero-copy view) and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert UTF-8 bytes to an Arrow string array. Offsets must fall on character boundaries."""
    return to_binary_array(data, offsets).view(pa.large_string())


def lookup_indices(vocabulary: pa.Array, unique_values: pa.Array) -> np.ndarray:
    """Return the index in ``vocabulary`` of each string in ``unique_values``, or -1 if it is absent.

    The hash table is built only for ``unique_values``, since ``vocabulary`` may be large.
    """
    matches = (
        pc.index_in(vocabulary, value_set=unique_values.cast(vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    found = np.flatnonzero(matches >= 0)
    indices = np.full(len(unique_values), -1)
    indices[matches[found]] = found
    return indices


def rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 32-bit polynomial hash of each window of ``window_size`` bytes. Only the high bits are well mixed.

    Windows are doubled and extended following the binary digits of ``window_size``, in O(log window_size) passes.
    """
    if len(data) < window_size:
        return np.empty(0, np.uint32)
    base = 0x9E3779B1
    byte_hashes = data * np.uint32(base)
    hashes, current_size = byte_hashes, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * np.uint32(pow(base, current_size, 2**32))
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(base) + byte_hashes[current_size:]
            current_size += 1
    return hashes
