"""Partition a node-weighted graph into shards of similar size with a small edge cut.

Implements balanced label propagation (Ugander and Backstrom, 2013). Each iteration joins the edges with the
current assignments and proposes moving each node to the shard with the most of its neighbours. Proposals are
aggregated into *move groups*, whose number depends only on the shard count, and groups are approved subject to
the balance constraints. Isolated nodes are assigned last to even out the shard sizes.
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import ScratchTables, materialize
from tillhouse.sources.tables import create_local_dataframe

_REQUEST_BUCKETS = 16384
_ASSIGNMENT_BUCKETS = 1024


class _MoveGroup(NamedTuple):
    """Proposed moves from ``shard`` to ``target`` that reduce the edge cut by about ``2 ** worth`` per unit of size."""

    shard: int
    target: int
    worth: int
    bucket: int
    size: int


class _BalanceConstraints(NamedTuple):
    """Bounds on shard size.

    No shard may grow beyond ``ceiling``. The total size of the isolated nodes, ``spare``, must be enough to bring
    every shard up to ``floor``.
    """

    floor: float
    ceiling: float
    spare: int


def assign_balanced_shards(
    nodes: DataFrame,
    edges: DataFrame,
    shard_count: int,
    tolerance: float = 0.01,
    max_iterations: int = 12,
) -> DataFrame:
    """Return ``node`` and ``shard`` for a materialized table of distinct ``node`` IDs with a positive ``size``.

    ``edges`` has two columns of node IDs; direction, duplicates and self-loops are ignored. Moves keep each shard
    within ``tolerance`` of the mean size, even if that splits a connected component. The tolerance is exceeded only
    when individual nodes are too large to balance the shards.
    """
    pairs = edges.toDF("node", "neighbour").filter(col("node") != col("neighbour"))
    symmetric_edges = materialize(
        pairs.union(pairs.select("neighbour", "node")).distinct()
    )
    endpoints = symmetric_edges.select("node", lit(True).alias("linked")).distinct()
    flagged_nodes = materialize(
        nodes.select("node", "size").join(endpoints, "node", "left")
    )

    scratch = ScratchTables()
    loads = np.zeros(shard_count, np.int64)
    assignments = scratch.materialize(
        _assign_to_least_loaded(flagged_nodes.filter("linked"), loads)
    )
    total_size = flagged_nodes.agg(F.sum("size")).first()[0] or 0
    constraints = _BalanceConstraints(
        (1 - tolerance) * total_size / shard_count,
        (1 + tolerance) * total_size / shard_count,
        total_size - loads.sum(),
    )
    stalled_iterations = 0
    for iteration in range(max_iterations):
        proposals = scratch.materialize(
            _propose_moves(
                symmetric_edges,
                assignments,
                iteration,
                max(1, _REQUEST_BUCKETS // shard_count**2),
            )
        )
        if proposals.isEmpty():
            break
        group_sizes = (
            proposals.filter("may_move").groupBy(*_MoveGroup._fields[:-1]).sum("size")
        )
        approved = _approve_moves(
            [_MoveGroup(*row) for row in group_sizes.collect()], loads, constraints
        )
        stalled_iterations = 0 if approved else stalled_iterations + 1
        if stalled_iterations == 2:
            break
        assignments = scratch.materialize(
            _apply_moves(assignments, proposals.filter("may_move"), approved)
        )
        scratch.keep_only(assignments)
    scratch.keep_only(assignments)
    return assignments.unionByName(
        _assign_to_least_loaded(flagged_nodes.filter(col("linked").isNull()), loads)
    ).select("node", "shard")


def _hash_bucket(num_buckets: int, seed: int) -> Column:
    return (
        pmod(xxhash64("node", lit(seed)), lit(num_buckets)).cast("int").alias("bucket")
    )


def _assign_to_least_loaded(nodes: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign groups of similarly sized nodes to the least loaded shard, largest first. Updates ``loads`` in place."""
    size_band = F.floor(log2("size")).cast("int").alias("band")
    bucketed_nodes = nodes.select(
        "node",
        "size",
        size_band,
        _hash_bucket(max(_ASSIGNMENT_BUCKETS, 4 * len(loads)), seed=-1),
    )
    load_heap = sorted(zip(loads.tolist(), range(len(loads))))
    assignments = []
    group_sizes = bucketed_nodes.groupBy("band", "bucket").sum("size").collect()
    for *group_key, size in sorted(
        group_sizes, key=lambda row: row[::-1], reverse=True
    ):
        _, shard = load_heap[0]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        assignments.append((*group_key, shard))
    shard_lookup = create_local_dataframe(
        nodes.sparkSession, assignments, "band int, bucket int, shard int"
    )
    return bucketed_nodes.join(broadcast(shard_lookup), ["band", "bucket"]).select(
        "node", "size", "shard"
    )


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, iteration: int, num_buckets: int
) -> DataFrame:
    """Propose a move for each node with more neighbours in a ``target`` shard than in its current shard.

    To keep two neighbours from swapping shards, iterations alternate between allowing moves only towards neighbours
    with smaller IDs and only towards those with larger IDs.
    """
    is_eligible = (
        col("neighbour") > col("node")
        if iteration % 2
        else col("neighbour") < col("node")
    )
    neighbour_shards = lookup_join(
        edges,
        assignments.select("node", "shard").toDF("neighbour", "target"),
        "neighbour",
    )
    votes = neighbour_shards.groupBy("node", "target").agg(
        count("*").alias("votes"), F.max(is_eligible).alias("may_move")
    )
    best_targets = (
        votes.filter(col("target").isNotNull())
        .join(assignments, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.max(
                struct(
                    "votes",
                    "may_move",
                    xxhash64("node", "target", lit(iteration)),
                    "target",
                )
            ).alias("best"),
            F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
                "at_home"
            ),
        )
    )
    gain = col("best.votes") - col("at_home")
    gain_band = F.floor(log2(gain / col("size"))).cast("int").alias("worth")
    proposals = best_targets.filter(gain > 0)
    return proposals.select(
        "node",
        "size",
        "shard",
        "best.target",
        "best.may_move",
        gain_band,
        _hash_bucket(num_buckets, iteration),
    )


def _approve_moves(
    groups: list[_MoveGroup], loads: np.ndarray, constraints: _BalanceConstraints
) -> list[_MoveGroup]:
    """Approve all groups, then roll back the lowest-gain ones that violate a constraint. Updates ``loads`` in place.

    Starting with every group approved lets full shards exchange nodes, which is impossible one move at a time.
    """
    max_loads = np.maximum(constraints.ceiling, loads)
    initial_deficit = np.maximum(constraints.floor - loads, 0)
    incoming = defaultdict(dict)
    outgoing = defaultdict(dict)
    for group in sorted(groups, key=lambda group: (-group.worth, group)):
        incoming[group.target][group] = outgoing[group.shard][group] = None
        loads[[group.shard, group.target]] += -group.size, group.size
    while True:
        deficit = np.maximum(constraints.floor - loads, 0)
        if (loads > max_loads).any():
            group = next(reversed(incoming[(loads - max_loads).argmax()]))
        elif deficit.sum() > max(constraints.spare, initial_deficit.sum()):
            group = next(reversed(outgoing[(deficit - initial_deficit).argmax()]))
        else:
            return [group for approved in incoming.values() for group in approved]
        del incoming[group.target][group], outgoing[group.shard][group]
        loads[[group.shard, group.target]] += group.size, -group.size


def _apply_moves(
    assignments: DataFrame, proposals: DataFrame, approved: list[_MoveGroup]
) -> DataFrame:
    join_keys = list(_MoveGroup._fields[:-1])
    approved_df = create_local_dataframe(
        assignments.sparkSession,
        (group[:-1] for group in approved),
        ", ".join(f"{key} int" for key in join_keys),
    )
    moves = proposals.join(broadcast(approved_df), join_keys, "semi").select(
        "node", "target"
    )
    return assignments.join(moves, "node", "left").select(
        "node", "size", coalesce("target", "shard").alias("shard")
    )
