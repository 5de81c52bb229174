"""Test the physical plan properties that the core jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tillhouse.layout import Lakehouse
from tillhouse.operators.skew import filter_by_ids
from tillhouse.quality import gate
from tillhouse.reports import customers, products, revenue
from tillhouse.silver.cleaning import clean_sales, dated_sales, typed_sales
from tillhouse.silver.totals import compute_city_product_totals
from tillhouse.sketches import audit_sample
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_bronze
from tillhouse.warehouse import dimensions, star


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def bronze(spark, sample_dir) -> DataFrame:
    return read_bronze(spark, sample_dir)


def test_totals_push_down_filters_and_shuffle_only_partial_aggregates(bronze):
    plan = plan_of(compute_city_product_totals(clean_sales(bronze)))
    assert "GreaterThan(amount,0.0)" in plan and "GreaterThan(quantity,0)" in plan
    assert "customer_id" not in plan and "order_date" not in plan
    assert plan_operators(plan)[:6] == [
        "Scan",
        "Filter",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_quality_gate_uses_one_shared_scan_and_one_id_scan(bronze, known):
    scans = re.findall(
        r"ReadSchema: struct<(order_id.*)>", plan_of(gate.gate_report(bronze, known))
    )
    assert sorted(scan.count(":") for scan in scans) == [1, 5]


def test_fact_key_lookups_use_broadcast_joins_without_shuffle(spark, bronze, tmp_path):
    models = Lakehouse.under(spark, str(tmp_path)).models
    star.write_dimensions(typed_sales(bronze), models)
    operators = plan_operators(
        plan_of(star.fact_rows(typed_sales(bronze), models.table))
    )
    assert operators.count("BroadcastHashJoin") == 3 and "Exchange" not in operators


def test_filter_by_ids_pushes_down_id_range(spark, bronze):
    recent_df = filter_by_ids(bronze, spark.range(700, 705).toDF("batch_id"))
    assert "GreaterThanOrEqual(batch_id,700), LessThanOrEqual(batch_id,704)" in plan_of(
        recent_df
    )


def test_date_is_parsed_once_when_used_in_filter(bronze):
    assert plan_of(dated_sales(bronze)).count("RLIKE") == 1


def test_rankings_avoid_single_partition_shuffle(large_spark, sample_dir):
    bronze = read_bronze(large_spark, sample_dir)
    customer_dim = dimensions.build_customer_dimension(typed_sales(bronze))
    for ranked_df in (
        customer_dim,
        customers.compute_revenue_deciles(bronze),
        products.assign_abc_classes(bronze),
    ):
        assert "SinglePartition" not in plan_of(ranked_df)


def capture_bronze_scan_plans(
    module, job, bronze: DataFrame, monkeypatch
) -> list[list[str]]:
    """Return the plan operators for each DataFrame that scans Bronze and is materialized or returned by ``job``."""
    captured_dfs = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda rows: captured_dfs.append(rows) or materialize(rows),
    )
    captured_dfs.append(job(bronze))
    return [
        plan_operators(plan)
        for plan in map(plan_of, captured_dfs)
        if "GreaterThan(amount,0.0)" in plan
    ]


def test_revenue_cube_scans_sales_once_without_expand(bronze, monkeypatch):
    [operators] = capture_bronze_scan_plans(
        revenue, revenue.revenue_cube, bronze, monkeypatch
    )
    assert operators.count("Scan") == 1 and "Expand" not in operators


def test_audit_sample_shuffles_only_counts_and_candidate_rows(bronze, monkeypatch):
    count_operators, _ = capture_bronze_scan_plans(
        audit_sample, audit_sample.stratified_sample, bronze, monkeypatch
    )
    assert [op for op in count_operators if op != "Project"][:4] == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
    ]
    plan_tree = plan_of(audit_sample.stratified_sample(bronze)).split("\n\n")[0]
    join_input_plan = plan_tree.split("BroadcastHashJoin LeftSemi")[1].split("Scan")[0]
    assert "Exchange" not in join_input_plan
