"""Single-machine reference implementations for operators that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np


def exact_pagerank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    component_by_node: dict[int, set[int]] = {}
    for left, right in edges:
        if left != right:
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def itemsets(
    baskets: Iterable[Sequence], min_support: int, max_size: int
) -> dict[tuple, int]:
    """Count the itemsets of size 2 to ``max_size`` that occur in at least ``min_support`` baskets."""
    sizes = range(2, max_size + 1)
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
