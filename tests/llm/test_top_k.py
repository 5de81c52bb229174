"""Test that the Voronoi kNN join is exact and prunes candidates that cannot be in the top k."""

from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_rows
from tillhouse.llm import queries, top_k
from tillhouse.llm.top_k import quantize, top_inner_products
from tillhouse.sources.tables import create_local_dataframe

QUERY = queries.nearest_embeddings
VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(matrix: np.ndarray, step: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(matrix), step):
        scores = enumerate((matrix @ matrix[query_id]).tolist())
        ranked = sorted(
            (-score, candidate_id)
            for candidate_id, score in scores
            if candidate_id != query_id
        )
        rows += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_results_match_reference_sql(corpus, result):
    path = Path(corpus, "embeddings.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view("embeddings")
        expected = conn.sql(
            queries.load_reference_sql("nearest_embeddings")
        ).to_arrow_table()
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_clustered_candidates_have_low_replication_factor(large_spark, monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    matrix = np.repeat(
        1000 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True), 100, axis=0
    )
    matrix = (matrix + rng.normal(0, 15, matrix.shape)).astype(np.int64)
    replicas = []
    original_replicate = top_k._replicate
    monkeypatch.setattr(
        top_k,
        "_replicate",
        lambda *args: replicas.append(original_replicate(*args)) or replicas[0],
    )
    vectors_df = create_local_dataframe(
        large_spark, enumerate(matrix.tolist()), VECTOR_SCHEMA
    )
    neighbors_df = top_inner_products(
        vectors_df, col("vec_id") % 4 == 0, k=3, pivot_count=48, queries_per_group=20
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(matrix, 4, 3)
    assert replicas[0].count() < 0.3 * 15 * len(matrix)


@pytest.mark.parametrize("largest", [2, 10**9])
def test_results_are_exact_with_ties_and_large_scores(spark, largest):
    matrix = np.random.default_rng(1).integers(-largest, largest, (500, 3))
    matrix[::3] = matrix[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(matrix.tolist()), VECTOR_SCHEMA
    )
    neighbors_df = top_inner_products(
        vectors_df, lit(True), k=7, pivot_count=32, queries_per_group=30
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(matrix, 1, 7)


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_local_dataframe(
        spark, [(1, [1, 0]), (2, [-3, 4]), (3, [1, None])], VECTOR_SCHEMA
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, lit(True), k=5)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        collect_sorted_rows(
            top_inner_products(vectors_df.filter("vec_id = 1"), lit(True), k=5)
        )
        == []
    )


def test_scores_are_clamped_only_on_int64_overflow(spark):
    vectors_df = create_local_dataframe(
        spark,
        [(1, [2**40 + 1]), (2, [2**22 + 1]), (3, [2**40]), (4, [-(2**40)])],
        VECTOR_SCHEMA,
    )
    actual = collect_sorted_rows(
        top_inner_products(vectors_df, col("vec_id") == 1, k=3)
    )
    assert actual == [
        (1, 1, 3, 2**63 - 2),
        (1, 2, 2, (2**40 + 1) * (2**22 + 1)),
        (1, 3, 4, 2 - 2**63),
    ]


def test_quantize_rounds_down(spark):
    components = lit([0.5, -0.001, 0.0039, float("nan"), float("-inf"), 1e30]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(components, 256)).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
    ]
