"""Find all 64-bit fingerprints within a given Hamming distance using a hierarchical index in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015). Fingerprints that are adjacent by Gray rank share many bits. Each tree node stores the bits common to all
its fingerprints that no ancestor already stores, so a search accumulates the distance as it descends and
prunes a subtree as soon as the threshold is exceeded.

The tree is range-partitioned by rank into cells. The upper tree is broadcast and routes each fingerprint to
the cells it must probe; each cell's subtree is built by the task that processes that cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, col

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillhouse.operators.components import compute_star_edges
from tillhouse.operators.tasks import Batches, map_batches, map_cogroups

_MAX_FRONTIER_SIZE = 2**16
_SAMPLES_PER_CELL = 32
_MAX_CELLS = 2**17
_MIN_CELL_SIZE = 1024
_NO_CHILD = -1


def gray_ranks(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass(frozen=True)
class GrayTree:
    """An array-backed binary tree. A node's children are ``child`` and ``child + 1``; leaves point to an ``entry``."""

    mask: np.ndarray
    pattern: np.ndarray
    child: np.ndarray
    entry: np.ndarray

    @classmethod
    def build(
        cls, codes: np.ndarray, varying_bits: np.ndarray | None = None
    ) -> "GrayTree":
        """Index distinct ``codes``. If a code represents a group, ``varying_bits`` marks the bits that vary in it."""
        order = np.argsort(gray_ranks(codes))
        codes, varying_bits = codes[order], (
            np.zeros_like(codes) if varying_bits is None else varying_bits[order]
        )
        ranks = gray_ranks(codes)
        levels = []
        num_nodes = 0
        start = np.array([0])
        end = np.array([len(codes)])
        inherited_bits = np.zeros(1, np.uint64)
        while len(start):
            sizes = end - start
            num_nodes = num_nodes + len(start)
            member_indices = concat_ranges(start, sizes)
            differing_bits = (
                codes[member_indices] ^ np.repeat(codes[start], sizes)
                | varying_bits[member_indices]
            )
            shared_bits = ~np.bitwise_or.reduceat(
                differing_bits, lengths_to_offsets(sizes)[:-1]
            )
            is_internal = sizes > 1
            child = np.where(
                is_internal, num_nodes + 2 * (np.cumsum(is_internal) - 1), _NO_CHILD
            )
            levels.append(
                (shared_bits & ~inherited_bits, codes[start], child, order[start])
            )
            start, end = start[is_internal], end[is_internal]
            middle = np.searchsorted(
                ranks, _prefix_split_point(ranks[start], ranks[end - 1])
            )
            start = np.column_stack([start, middle]).ravel()
            end = np.column_stack([middle, end]).ravel()
            inherited_bits = np.repeat(shared_bits[is_internal], 2)
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, entry) matches within ``max_distance``, ignoring a group's varying bits."""
        stack = [
            (
                queries,
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            query, node, distance = frontier = stack.pop()
            if len(query) > _MAX_FRONTIER_SIZE:
                stack += zip(*(np.array_split(part, 2) for part in frontier))
                continue
            distance = distance + np.bitwise_count(
                (query ^ self.pattern[node]) & self.mask[node]
            )
            candidates = np.flatnonzero(distance <= max_distance)
            child = self.child[node[candidates]]
            leaves = candidates[child == _NO_CHILD]
            internal = candidates[child != _NO_CHILD]
            child = child[child != _NO_CHILD]
            if len(leaves):
                yield query[leaves], self.entry[node[leaves]]
            if len(internal):
                stack.append(
                    (
                        np.tile(query[internal], 2),
                        np.append(child, child + 1),
                        np.tile(distance[internal], 2),
                    )
                )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 2**20
) -> DataFrame:
    """Return a reduced edge set with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized, with distinct bigints in the ``fingerprint`` column. Dense rank ranges are
    split into narrower cells, so no cell greatly exceeds ``cell_size``. Probes from other cells are streamed.
    """
    fingerprints = fingerprints.select("fingerprint")
    sc = fingerprints.sparkSession.sparkContext
    num_fingerprints = fingerprints.count()
    if not num_fingerprints:
        return fingerprints.select(
            col("fingerprint").alias("left"), col("fingerprint").alias("right")
        )
    cell_size = min(
        cell_size, max(_MIN_CELL_SIZE, num_fingerprints // sc.defaultParallelism)
    )
    boundaries_bc = sc.broadcast(
        _compute_cell_boundaries(
            fingerprints, max(cell_size, num_fingerprints // _MAX_CELLS)
        )
    )

    def get_cell_ids(codes: np.ndarray) -> np.ndarray:
        return np.searchsorted(boundaries_bc.value, gray_ranks(codes), "right") - 1

    def add_cell_column(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(get_cell_ids(_to_unsigned(batch["fingerprint"])))
            )

    cell_assignments = map_batches(
        fingerprints, add_cell_column, "fingerprint bigint, cell int"
    )
    cell_summaries = cell_assignments.groupBy("cell").agg(
        F.min("fingerprint"), bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    )
    cell_ids, representatives, varying_bits = cell_summaries.toArrow().columns
    upper_tree_bc = sc.broadcast(
        (
            GrayTree.build(_to_unsigned(representatives), _to_unsigned(varying_bits)),
            cell_ids.to_numpy(),
        )
    )

    def route_build_side(batches: Batches) -> Batches:
        for codes in (_to_unsigned(batch["fingerprint"]) for batch in batches):
            yield _group_by_cell(codes, get_cell_ids(codes))

    def route_probe_side(batches: Batches) -> Batches:
        tree, entry_to_cell = upper_tree_bc.value
        for batch in batches:
            codes, entries = map(
                np.concatenate,
                zip(*tree.search(_to_unsigned(batch["fingerprint"]), max_distance)),
            )
            # Search for each cross-cell pair only once, in the cell with the lower ID.
            is_lower_cell = entry_to_cell[entries] < get_cell_ids(codes)
            yield _group_by_cell(
                codes[is_lower_cell], entry_to_cell[entries[is_lower_cell]]
            )

    def search_cell(build_batch: pa.RecordBatch, probe_batches: Batches) -> Batches:
        cell_codes = _to_unsigned(build_batch["codes"].flatten())
        tree = GrayTree.build(cell_codes)
        for batch in chain([build_batch], probe_batches):
            for matched_codes, entries in tree.search(
                _to_unsigned(batch["codes"].flatten()), max_distance
            ):
                left, right = compute_star_edges(
                    matched_codes.view(np.int64), cell_codes[entries].view(np.int64)
                )
                yield pa.record_batch({"left": left, "right": right})

    sides = (
        map_batches(fingerprints, route, "cell int, codes array<bigint>")
        for route in (route_build_side, route_probe_side)
    )
    return map_cogroups(*sides, ["cell"], search_cell, "left bigint, right bigint")


def _to_unsigned(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _prefix_split_point(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return ``high`` with all bits cleared below the most significant bit that differs from ``low``."""
    suffix_mask = (low ^ high) >> np.uint64(1)
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_mask |= suffix_mask >> np.uint64(shift)
    return high & ~suffix_mask


def _compute_cell_boundaries(fingerprints: DataFrame, cell_size: int) -> np.ndarray:
    """Return each cell's first rank, splitting ranges by bit prefix until their estimated size fits ``cell_size``."""
    fraction = min(1.0, _SAMPLES_PER_CELL / cell_size)
    ranks = np.sort(
        gray_ranks(_to_unsigned(fingerprints.sample(fraction, seed=0).toArrow()[0]))
    )
    boundaries = [np.zeros(1, np.uint64)]
    start = np.array([0])
    end = np.array([len(ranks)])
    while (is_oversized := end - start > fraction * cell_size).any():
        start = start[is_oversized]
        end = end[is_oversized]
        boundaries.append(_prefix_split_point(ranks[start], ranks[end - 1]))
        middle = np.searchsorted(ranks, boundaries[-1])
        start = np.append(start, middle)
        end = np.append(middle, end)
    return np.sort(np.concatenate(boundaries))


def _group_by_cell(codes: np.ndarray, cell_ids: np.ndarray) -> pa.RecordBatch:
    """Group ``codes`` into one row per cell, which is much more compact than one row per code."""
    order = np.argsort(cell_ids)
    offsets = run_offsets(cell_ids[order])
    code_lists = to_list_array(codes[order].view(np.int64), offsets)
    return pa.record_batch({"cell": cell_ids[order[offsets[:-1]]], "codes": code_lists})
