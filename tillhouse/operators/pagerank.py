"""Weighted PageRank, iterated to convergence. Edges and scores stay distributed regardless of graph size."""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import ScratchTables, cached, materialize

_EDGES_PER_PARTITION = 100_000
_HISTORY_SIZE = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return the ``node`` and ``score`` of every node in ``edges`` (``source``, ``target``, ``weight``).

    A zero-weight edge only declares its nodes. Random jumps and the scores of dangling nodes are
    distributed uniformly. This only rescales the scores, so each iteration adds 1 to every node and the
    result is normalised to sum to 1. Iteration stops when the relative L1 residual falls below
    ``tolerance``. ``edges`` should be materialized.

    Edges are partitioned once, by source, with high-degree nodes salted into several buckets. Anderson
    acceleration (Anderson, 1965) starts each iteration from the combination of recent iterates that
    minimises the residual, which needs far fewer iterations; Spark computes the few dot products required.
    """
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    num_buckets = (floor(count_if(col("weight") > 0) / _EDGES_PER_PARTITION) + 1).alias(
        "parts"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"), num_buckets)
    )
    if nodes.isEmpty():
        return nodes.select("node", lit(0.0).alias("score"))
    transitions = lookup_join(
        edges.filter(col("weight") > 0).withColumnRenamed("source", "node"),
        nodes,
        "node",
    ).select(
        "node",
        pmod(xxhash64("target"), "parts").alias("part"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )

    empty_history = array().cast("array<double>")
    state = nodes.select(
        "node", "parts", empty_history.alias("outcomes"), empty_history.alias("changes")
    )
    scratch = ScratchTables()
    metrics = _iteration_metrics()
    score = lit(1.0)
    gram_matrix = np.zeros((0, 0))
    with cached(
        transitions.repartition(
            get_shuffle_partitions(edges.sparkSession), "node", "part"
        )
    ) as cached_transitions:
        while True:
            observation = Observation()
            next_state = _propagate_scores(
                cached_transitions, state.withColumn("score", score)
            )
            state = scratch.materialize(next_state.observe(observation, *metrics))
            scratch.keep_only(state)
            total_score, residual_norm, *dot_products = (
                value for _, value in sorted(observation.get.items())
            )
            if residual_norm < tolerance * total_score:
                return state.select(
                    "node", (col("outcomes")[0] / total_score).alias("score")
                )
            gram_matrix = _update_gram_matrix(
                gram_matrix,
                [product for product in dot_products if product is not None],
            )
            score = _extrapolate_scores(gram_matrix)


def _propagate_scores(transitions: DataFrame, state: DataFrame) -> DataFrame:
    """Propagate ``score`` along the edges, and prepend the new score and residual to each node's history."""
    replicated_scores = state.select(
        "node", explode(sequence(lit(0), col("parts") - 1)).alias("part"), "score"
    )
    contributions = transitions.join(replicated_scores, ["node", "part"]).groupBy(
        col("target").alias("node")
    )
    inflows = contributions.agg(F.sum(col("share") * col("score")).alias("inflow"))
    new_score = 1 + coalesce("inflow", lit(0.0))
    return state.join(inflows, "node", "left").select(
        "node",
        "parts",
        F.slice(array_prepend("outcomes", new_score), 1, _HISTORY_SIZE).alias(
            "outcomes"
        ),
        F.slice(
            array_prepend("changes", new_score - col("score")), 1, _HISTORY_SIZE
        ).alias("changes"),
    )


def _iteration_metrics() -> list[Column]:
    """Return aggregates for the total score, the latest residual's L1 norm, and its dot product with each stored residual."""
    expressions = ["outcomes[0]", "abs(changes[0])"]
    expressions += [
        f"changes[0] * get(changes, {step})" for step in range(_HISTORY_SIZE)
    ]
    return [
        F.sum(expr(expression)).alias(f"sum_{index:02}")
        for index, expression in enumerate(expressions)
    ]


def _update_gram_matrix(
    previous_matrix: np.ndarray, dot_products: list[float]
) -> np.ndarray:
    """Return the Gram matrix of the residual history, updated with the latest residual's dot products."""
    size = len(dot_products)
    gram_matrix = np.empty((size, size))
    gram_matrix[1:, 1:] = previous_matrix[: size - 1, : size - 1]
    gram_matrix[0] = gram_matrix[:, 0] = dot_products
    return gram_matrix


def _extrapolate_scores(gram_matrix: np.ndarray) -> Column:
    """Combine recent scores using weights that sum to 1 and minimise the combined residual."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    terms = zip_with(
        "outcomes", lit(weights / weights.sum()), lambda score, weight: score * weight
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
