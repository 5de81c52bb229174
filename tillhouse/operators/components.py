"""Distributed connected components for graphs of any size and topology.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which converge in few iterations even for long chains. Before each
iteration, every task contracts its local edges, so most small components are resolved immediately. Leaves,
which make up most nodes when edges point to a group's smallest member, are excluded from the iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from tillhouse.operators.skew import lookup_join
from tillhouse.operators.tasks import map_batches
from tillhouse.sources.scratch import ScratchTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the component's smallest node.

    ``edges`` must have two bigint columns. Nodes that have only self-loops are omitted.
    """
    parent_edges = materialize(
        _contract_local_components(edges.toDF("node", "parent").distinct())
    )
    non_star_nodes = materialize(_find_non_star_nodes(parent_edges))
    if not non_star_nodes.isEmpty():
        core_edges = _collapse_into_stars(
            lookup_join(parent_edges, non_star_nodes, "node", "semi")
        )
        leaves = lookup_join(
            lookup_join(parent_edges, non_star_nodes, "node", "anti"),
            core_edges.toDF("parent", "root"),
            "parent",
        )
        parent_edges = materialize(
            core_edges.union(leaves.select("node", coalesce("root", "parent")))
        )
    roots = parent_edges.select("parent").distinct().withColumn("node", col("parent"))
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _collapse_into_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every non-root node has a single edge, pointing to its component's smallest node."""
    scratch = ScratchTables()
    while True:
        edges = scratch.materialize(_contract_local_components(edges.distinct()))
        scratch.keep_only(edges)
        if _find_non_star_nodes(edges).isEmpty():
            return edges
        edges = _small_star(scratch.materialize(_large_star(edges, scratch)), scratch)


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    has_parent = nodes != nodes[root]
    return nodes[has_parent], nodes[root][has_parent]


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with edges from every node to the smallest node reachable within that batch."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, parent = compute_star_edges(
                *(column.to_numpy() for column in batch.columns)
            )
            yield pa.record_batch({"node": node, "parent": parent})

    return map_batches(edges, contract_batches, "node bigint, parent bigint")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("links") > 1)).select("node")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    grandparents = scratch.materialize(_get_min_parents(edges)).withColumnRenamed(
        "node", "parent"
    )
    return lookup_join(edges, grandparents, "parent").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Attach every node, and its other parents, to its smallest parent."""
    min_parents = scratch.materialize(_get_min_parents(edges))
    other_parents = lookup_join(edges, min_parents, "node", "inner").filter(
        col("parent") != col("smallest")
    )
    return min_parents.union(other_parents.select("parent", "smallest")).toDF(
        "node", "parent"
    )
