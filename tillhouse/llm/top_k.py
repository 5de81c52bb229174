"""Exact top-k inner-product search as a Voronoi kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012):

1. Assign queries and candidates to the cell of their nearest pivot.
2. Summarise each cell with a few candidates, and use them to bound each query's search radius.
3. Group neighbouring query cells, and replicate each candidate only to the groups whose bounds include it.
4. Search each group block by block in exact integer arithmetic, and merge the per-block top-k results.

Large cells are split across groups and candidates are hash-partitioned into blocks by row id, so duplicate vectors
do not cause task skew. Only pivots and summaries are collected; their size depends on ``pivot_count`` and ``k``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import flatten_lists, lengths_to_offsets
from tillhouse.llm.voronoi import (
    QueryCells,
    choose_pivots,
    pairwise_distances,
    lift_candidates,
    lift_queries,
)
from tillhouse.operators.tasks import Batches, map_batches, map_cogroups
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

_VECTOR_SCHEMA = "row bigint, vec_id bigint, vector array<bigint>"
_SAMPLES_PER_PIVOT = 32
_ROWS_PER_BATCH = 1024
_CANDIDATES_PER_BLOCK = 2**20
_MAX_SCORE = 2**63 - 2
_SENTINEL_SCORE = -_MAX_SCORE - 1


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite values and those too large for bigint become null."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < 2.0**62 / scale, floor(x.cast("double") * scale)),
    )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    pivot_count: int = 256,
    queries_per_group: int = 2048,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for the top ``k`` matches of each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers, and ``is_query`` selects the query rows.
    Self-matches are excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates returns
    them all. Rows with a null id, vector or component are skipped. Scores that overflow a bigint are clamped to
    +/-(2^63 - 2). Shorter vectors are zero-padded. Duplicate rows are treated as separate queries and
    candidates, other columns are ignored, and empty input returns no rows.
    """
    spark = vectors.sparkSession
    rows = _prepare_vectors(vectors, is_query)
    num_rows, num_queries, max_dim, max_norm = rows.agg(
        count("*"), count_if("is_query"), F.max(size("vector")), F.max("length")
    ).first()
    if not num_queries:
        return create_local_dataframe(
            spark, [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )

    space = _VectorBounds(max_dim, max_norm)
    sample = (
        rows.select("vector")
        .sample(min(1.0, _SAMPLES_PER_PIVOT * pivot_count / num_rows), seed=0)
        .toArrow()
    )
    pivots = choose_pivots(
        space.candidates(sample["vector"].combine_chunks()), pivot_count
    )
    queries = _add_search_radius(
        rows.filter("is_query"),
        space,
        pivots,
        _summarise_cells(rows, space, pivots, k),
        k,
    )
    grouped_queries, cells = _group_queries(queries, pivots, queries_per_group)

    num_groups = -(-num_queries // queries_per_group)
    num_blocks = max(
        -(-num_rows // _CANDIDATES_PER_BLOCK),
        spark.sparkContext.defaultParallelism // num_groups,
    )
    candidates = _replicate(
        rows, space, spark.sparkContext.broadcast(cells), num_groups
    )
    block_top_k = _search_blocks(grouped_queries, candidates, space, num_blocks, k)
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _VectorBounds:
    """The maximum dimension (``width``) and maximum L2 norm (``longest``) across all vectors."""

    width: int
    longest: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        components, offsets = flatten_lists(vectors)
        matrix = np.zeros((len(vectors), self.width), np.int64)
        matrix[np.arange(self.width) < np.diff(offsets)[:, None]] = components
        return matrix

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        return lift_candidates(self.matrix(vectors), self.longest)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise inner products, clamping on overflow.

        Doubles are fast, and exact while all partial sums are below 2^53. Integers are exact if the result fits.
        """
        approx = left.astype(float) @ right.astype(float).T
        if self.longest < 2**26:
            return approx.astype(np.int64)
        return np.select(
            [approx >= 2.0**63, approx <= -(2.0**63)],
            [_MAX_SCORE, -_MAX_SCORE],
            left @ right.T,
        )

    @property
    def narrowest_type(self) -> str:
        return "array<smallint>" if self.longest < 2**15 else "array<bigint>"


def _prepare_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    flagged = vectors.select(
        col("vec_id").cast("long"),
        "vector",
        is_query.eqNullSafe(True).alias("is_query"),
    )
    with_norms = flagged.withColumns(
        {"length": norm, "row": monotonically_increasing_id()}
    )
    return materialize(with_norms.dropna(subset=["vec_id", "length"]))


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch[start : start + _ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _summarise_cells(
    rows: DataFrame, space: _VectorBounds, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return each cell's ``k + 1`` candidates nearest to its pivot, lifted onto the unit sphere.

    The extra candidate is needed because the query itself may be among them.
    """

    def assign_candidate_cells(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            yield _assign_cells(
                batch, pairwise_distances(space.candidates(batch["vector"]), pivots)
            )

    assigned = map_batches(
        rows, assign_candidate_cells, f"{_VECTOR_SCHEMA}, cell int, to_pivot double"
    )
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("to_pivot", "row")
    )
    nearest = assigned.withColumn("nearness", distance_rank).filter(
        col("nearness") <= k + 1
    )
    return space.candidates(
        nearest.select("vector").toArrow()["vector"].combine_chunks()
    )


def _assign_cells(batch: pa.RecordBatch, pivot_distances: np.ndarray) -> pa.RecordBatch:
    assigned = batch.append_column("cell", pa.array(pivot_distances.argmin(axis=1)))
    return assigned.append_column("to_pivot", pa.array(pivot_distances.min(axis=1)))


def _add_search_radius(
    queries: DataFrame,
    space: _VectorBounds,
    pivots: np.ndarray,
    summaries: np.ndarray,
    k: int,
) -> DataFrame:
    """Add each query's cell and a search ``radius`` guaranteed to contain ``k`` other rows, if that many exist."""
    summaries_bc = queries.sparkSession.sparkContext.broadcast(summaries)

    def add_radius(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            points = lift_queries(space.matrix(batch["vector"]))
            summary_distances = pairwise_distances(points, summaries_bc.value)
            kth = min(k, len(summaries_bc.value) - 1)
            radius = np.partition(summary_distances, kth, axis=1)[:, kth]
            yield _assign_cells(
                batch, pairwise_distances(points, pivots)
            ).append_column("radius", pa.array(radius))

    return materialize(
        map_batches(
            queries,
            add_radius,
            f"{_VECTOR_SCHEMA}, cell int, to_pivot double, radius double",
        )
    )


def _group_queries(
    queries: DataFrame, pivots: np.ndarray, group_size: int
) -> tuple[DataFrame, QueryCells]:
    """Partition queries into groups of about ``group_size``, ordered by cell and by row id hash within each cell."""
    cell_stats = queries.groupBy("cell").agg(
        count("*"), F.max("radius"), F.max(col("to_pivot") + col("radius"))
    )
    counts = np.zeros(len(pivots), np.int64)
    radius = np.zeros(len(pivots))
    reach = np.zeros(len(pivots))
    for cell, *stats in cell_stats.collect():
        counts[cell], radius[cell], reach[cell] = stats
    offsets = lengths_to_offsets(counts)
    last_group = np.where(counts > 0, (offsets[1:] - 1) // group_size, -1)
    cell = col("cell")
    position = lit(offsets)[cell] + pmod(xxhash64("row"), lit(counts)[cell])
    grouped = queries.withColumn("group", floor(position / group_size))
    return grouped, QueryCells(
        pivots, radius, reach, offsets[:-1] // group_size, last_group
    )


def _replicate(
    rows: DataFrame, space: _VectorBounds, cells: Broadcast, groups: int
) -> DataFrame:
    """Replicate each candidate to every query ``group`` whose distance bounds include it."""

    def replicate(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            in_range = cells.value.cells_needing(space.candidates(batch["vector"]))
            for group in range(groups):
                candidates = batch.filter(
                    in_range[:, cells.value.cells_of(group)].any(axis=1)
                )
                yield candidates.append_column(
                    "group", pa.repeat(group, len(candidates))
                )

    return map_batches(rows, replicate, f"{_VECTOR_SCHEMA}, group bigint")


def _search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    space: _VectorBounds,
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` matches per block. A task buffers one group's queries and streams candidates."""
    columns = "group", "row", "vec_id", col("vector").cast(space.narrowest_type)
    build_side = queries.select(
        *columns, explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
    )
    stream_side = candidates.select(
        *columns, pmod(xxhash64("row"), lit(num_blocks)).alias("block")
    )

    def search_block(group: pa.RecordBatch, block: Batches) -> Batches:
        accumulator = _TopKAccumulator(group, space, k)
        for batch in _slice_batches(block):
            accumulator.offer(batch)
        yield accumulator.as_batch()

    schema = "row bigint, query_id bigint, vec_id bigint, score bigint"
    return map_cogroups(
        build_side,
        stream_side,
        ["group", "block"],
        search_block,
        schema,
        order_by=["vec_id"],
    )


class _TopKAccumulator:
    """Tracks the running top ``k`` per query. Candidates must arrive sorted by id so that ties go to the smaller id."""

    def __init__(self, queries: pa.RecordBatch, space: _VectorBounds, k: int):
        self._queries = queries
        self._space = space
        self._k = k
        self._vectors = space.matrix(queries["vector"])
        self._scores = np.full((len(queries), k), _SENTINEL_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)

    def offer(self, candidates: pa.RecordBatch) -> None:
        scores = self._space.products(
            self._vectors, self._space.matrix(candidates["vector"])
        )
        scores[
            self._queries["row"].to_numpy()[:, None] == candidates["row"].to_numpy()
        ] = _SENTINEL_SCORE
        improved = np.flatnonzero(scores.max(axis=1) > self._scores[:, -1])
        scores = np.hstack([self._scores[improved], scores[improved]])
        ids = np.hstack(
            [
                self._ids[improved],
                np.tile(candidates["vec_id"].to_numpy(), (len(improved), 1)),
            ]
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : self._k]
        self._scores[improved] = np.take_along_axis(scores, top_indices, axis=1)
        self._ids[improved] = np.take_along_axis(ids, top_indices, axis=1)

    def as_batch(self) -> pa.RecordBatch:
        is_filled = self._scores > _SENTINEL_SCORE
        queries = self._queries.select(["row", "vec_id"]).take(is_filled.nonzero()[0])
        matches = {"vec_id": self._ids[is_filled], "score": self._scores[is_filled]}
        return pa.record_batch(
            {"row": queries["row"], "query_id": queries["vec_id"], **matches}
        )
