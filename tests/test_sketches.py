"""Test that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.compare import collect_sorted_rows, sql_rows
from tests.made_up import create_source_df, sale
from tillhouse.sketches import audit_sample, queries, summaries
from tillhouse.sources.tables import read_bronze


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, scales) -> str:
    return (
        str(scales / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_distinct_customers_within_error_bound(spark, data_dir):
    exact_counts = sql_rows(
        data_dir,
        """SELECT city, order_month, count(*), count(DISTINCT customer_id) FROM customer_sales
           WHERE city IS NOT NULL GROUP BY CUBE (city, order_month) HAVING count(*) > 0""",
    )
    estimates = collect_sorted_rows(queries.approx_distinct_customers(spark, data_dir))
    for estimate, (*group, customer_count) in zip(estimates, exact_counts, strict=True):
        assert estimate == (*group, pytest.approx(customer_count, rel=0.05, abs=2))


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    values = defaultdict(list)
    for city, size, value in sql_rows(
        data_dir, "SELECT city, order_size, total_value FROM sales"
    ):
        values[city, size].append(value)
    estimates = collect_sorted_rows(
        queries.approx_sale_value_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == [
        (*group, len(group_values)) for group, group_values in values.items()
    ]
    for city, size, count, *percentiles in estimates:
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            min_rank = bisect_left(values[city, size], value) + 1
            max_rank = bisect_right(values[city, size], value)
            assert min_rank <= max_rank
            assert (
                max(min_rank - quantile * count, quantile * count - max_rank)
                <= 0.002 * count + 1
            )


@pytest.mark.parametrize("one_in", [10_000, 20])
def test_frequent_customers_are_complete_and_within_error_bound(
    spark, data_dir, one_in
):
    exact_counts = dict(
        sql_rows(
            data_dir,
            "SELECT customer_id, count(*) FROM sales WHERE customer_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    reported = collect_sorted_rows(
        summaries.find_frequent_customers(
            read_bronze(spark, data_dir).repartition(3), one_in
        )
    )
    assert {row[0] for row in reported} >= {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= total / one_in
    }
    for customer_id, estimate, reported_total in reported:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[customer_id])
            <= total / (2 * one_in)
            <= exact_counts[customer_id]
        )


def test_loaded_order_screen_has_no_false_negatives(any_spark, data_dir):
    is_loaded_sql = "SELECT order_id, coalesce(order_id IN (SELECT order_id FROM bronze), false) FROM sales_extract"
    ground_truth = dict(sql_rows(data_dir, is_loaded_sql))
    predictions = collect_sorted_rows(
        queries.approx_loaded_order_screen(any_spark, data_dir)
    )
    assert [order_id for order_id, _ in predictions] == list(ground_truth)
    confusion_matrix = Counter(
        (ground_truth[order_id], maybe_loaded) for order_id, maybe_loaded in predictions
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 3


def test_audit_sample_is_deterministic_subset_covering_all_strata(spark, data_dir):
    sales = Counter(
        sql_rows(
            data_dir,
            "SELECT city, order_size, order_id, product, amount, quantity FROM sales",
        )
    )
    stratum_sizes = Counter(row[:2] for row in sales.elements())
    sampled_rows = collect_sorted_rows(queries.stratified_audit_sample(spark, data_dir))
    expected_draws = [
        (*stratum, draw, size)
        for stratum, size in stratum_sizes.items()
        for draw in range(1, min(size, 20) + 1)
    ]
    assert [row[:4] for row in sampled_rows] == expected_draws
    assert Counter(row[:2] + row[4:] for row in sampled_rows) <= sales
    assert (
        collect_sorted_rows(
            audit_sample.stratified_sample(read_bronze(spark, data_dir).repartition(5))
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            audit_sample.stratified_sample(read_bronze(spark, data_dir), cell_rows=1)
        )
        == sampled_rows
    )


def test_duplicate_and_unique_sales_have_equal_sampling_probability(spark):
    stratum = [sale(order_id=0)] * 100 + [sale(order_id=i) for i in range(1, 201)]
    bronze = create_source_df(spark, stratum).withColumn(
        "city", explode(sequence(lit(1), lit(200)).cast("array<string>"))
    )
    sampled_ids = [
        row.order_id for row in audit_sample.stratified_sample(bronze).collect()
    ]
    bucket_counts = Counter((order_id + 99) // 100 for order_id in sampled_ids)
    assert [
        bucket_counts[bucket] / len(sampled_ids) for bucket in range(3)
    ] == pytest.approx([1 / 3] * 3, abs=0.03)
