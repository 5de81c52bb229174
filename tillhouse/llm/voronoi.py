"""Pivot selection, distance bounds and candidate pruning for exact top-k search.

Maximum inner product search is reduced to nearest-neighbour search as in Bachrach et al. (2014): candidates are
scaled into the unit ball and lifted onto the unit sphere with an extra coordinate, and queries are normalised to
unit length. The candidate with the highest inner product is then the nearest neighbour.
"""

from dataclasses import dataclass

import numpy as np

# Tolerance well above the rounding error of distances on the unit sphere, so that ties are never pruned.
_EPSILON = 1e-6
_REFINEMENT_ITERATIONS = 4


def lift_candidates(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max(max_norm, 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return np.column_stack([vectors / np.maximum(norms, 1), np.zeros(len(vectors))])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Return up to ``count`` k-means centroids of the sample, in greedy nearest-neighbour order."""
    pivots = np.random.default_rng(0).permutation(sample)[:count]
    for _ in range(_REFINEMENT_ITERATIONS):
        cells = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    distances = pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


@dataclass(frozen=True)
class QueryCells:
    """Distance bounds and group ranges for the queries in each Voronoi cell.

    Every top-k match of a query is within ``radius`` of that query and within ``reach`` of the cell's pivot.
    A cell's queries belong to groups ``first_group`` to ``last_group`` inclusive; an empty cell has an empty range.
    """

    pivots: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray

    def cells_needing(self, points: np.ndarray) -> np.ndarray:
        """Return a candidate-by-cell mask that is true where the candidate could be a top-k match in that cell.

        The candidate must be within ``reach`` of the cell's pivot, and within ``radius`` of the bisecting
        hyperplane between that pivot and its own nearest pivot.
        """
        distances = pairwise_distances(points, self.pivots)
        nearest_pivot = distances.argmin(axis=1)
        squared_gap = distances**2 - distances.min(axis=1, keepdims=True) ** 2
        pivot_separation = (
            pairwise_distances(self.pivots, self.pivots)[nearest_pivot] + _EPSILON
        )
        return (distances <= self.reach + _EPSILON) & (
            squared_gap <= 2 * pivot_separation * (self.radius + _EPSILON)
        )

    def cells_of(self, group: int) -> np.ndarray:
        return np.flatnonzero((self.first_group <= group) & (group <= self.last_group))
