"""Test that jobs avoid unnecessary shuffles and copies and bound the rows per task. All data is synthetic."""

import re
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.compare import sort_rows, collect_sorted_rows
from tests.made_up import change, create_source_df, erasure_request, sale, write_tables
from tests.test_plan_shapes import plan_operators, plan_of
from tillhouse.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    IdSet,
    reduce_by_key,
)
from tillhouse.plans import nightly, rollback
from tillhouse.plans.erasure import ErasableLayers
from tillhouse.quality import gate
from tillhouse.quality.rekeyed import cluster_duplicate_orders
from tillhouse.reports.revenue import revenue_cube
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.datasets import MAX_FILE_WRITERS_CONF
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.streaming.queries import stream_order_change_match


@dataclass(frozen=True)
class ParquetWrite:
    """A recorded Parquet write. ``sorts`` is true if each task must first sort its rows by the partition columns."""

    columns: list[str]
    plan: str
    sorts: bool


@pytest.fixture
def writes(monkeypatch) -> list[ParquetWrite]:
    """Return a list that records every Parquet write made during the test."""
    recorded_writes = []
    original_save = DataFrameWriter.save

    def record_save(writer, path, file_format, mode=None, partitionBy=None):
        df = writer._df
        requires_sort = (
            bool(partitionBy) and df.sparkSession.conf.get(MAX_FILE_WRITERS_CONF) == "0"
        )
        recorded_writes.append(ParquetWrite(df.columns, plan_of(df), requires_sort))
        original_save(writer, path, file_format, mode, partitionBy)

    def record_parquet(writer, path, *args, **options):
        record_save(writer, path, "parquet", *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_parquet)
    return recorded_writes


@pytest.fixture
def small_tasks(spark) -> SparkSession:
    """Create a session that targets ten rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10")
    return session


@pytest.fixture
def small_broadcasts(spark) -> SparkSession:
    """Create a session that broadcasts at most 25 IDs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def repartition_counts(plan: str, key: str) -> set[int]:
    """Return the partition counts of explicit repartitions by ``key`` that AQE cannot coalesce."""
    return {
        int(num_partitions)
        for num_partitions in re.findall(
            rf"partitioning\(.*\b{key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    }


def writes_with_columns(
    writes: list[ParquetWrite], *columns: str
) -> list[ParquetWrite]:
    return [write for write in writes if set(columns) <= set(write.columns)]


def count_shuffles(writes: list[ParquetWrite]) -> list[int]:
    return [plan_operators(write.plan).count("Exchange") for write in writes]


def create_stored_sales(
    spark: SparkSession, count: int, *extra_rows: dict
) -> DataFrame:
    """Materialize a single batch of ``count`` orders, one per customer, plus ``extra_rows``."""
    return materialize(
        create_source_df(
            spark,
            [*(sale(order_id=i, customer_id=i) for i in range(count)), *extra_rows],
        )
    )


def test_erasure_stages_one_copy_without_shuffling_or_sorting_sales(
    spark, tmp_path, writes
):
    session = spark.newSession()
    layers = ErasableLayers(session, str(tmp_path))
    layers.build(clean_sales(create_stored_sales(session, 50)))
    layers.erase(
        create_source_df(
            session, [erasure_request(1, 7), erasure_request(2, 40)], "erasure_requests"
        )
    )
    assert count_shuffles(writes_with_columns(writes, "total_value")) == [1, 0, 0, 0, 0]
    assert not any(write.sorts for write in writes)
    assert session.conf.get(MAX_FILE_WRITERS_CONF, None) is None
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("*/part=*")
    } == {1}
    assert collect_sorted_rows(layers.sales_by_layer().groupBy("layer").count()) == [
        ("silver", 48),
        ("star", 48),
    ]


def test_reduces_hot_keys_map_side_and_other_keys_in_bounded_tasks(small_tasks):
    small_tasks.conf.set(HOT_KEY_ROWS_SETTING, "20")
    skewed_df = small_tasks.range(100).selectExpr("nullif(least(id, 40), 0) AS key")
    counts_df = reduce_by_key(skewed_df, ["key"], lambda df: df.groupBy("key").count())
    assert repartition_counts(plan_of(counts_df), "key") == {
        10
    } and "Union" in plan_operators(plan_of(counts_df))
    assert collect_sorted_rows(counts_df) == [
        (None, 1),
        *((key, 1) for key in range(1, 40)),
        (40, 60),
    ]


def test_nightly_run_shuffles_new_sales_once_without_reshuffling_existing_sales(
    small_tasks, known, tmp_path, writes
):
    bronze_df = create_stored_sales(
        small_tasks,
        30,
        sale(order_id=3, batch_id=2, quantity=2),
        sale(order_id=99, batch_id=2),
    )
    nightly.run_nightly(
        bronze_df.filter("batch_id = 1"), known, str(tmp_path), run_no=1
    )
    nightly.run_nightly(bronze_df, known, str(tmp_path), run_no=2)
    assert count_shuffles(writes_with_columns(writes, "total_value")) == [
        1,
        0,
        0,
        1,
        0,
        0,
    ]
    expected_history = [(1, 1, 0, 30, 0, 300.0, 0), (2, 1, 0, 1, 1, 320.0, 0)]
    assert (
        collect_sorted_rows(nightly.read_run_history(small_tasks, str(tmp_path)))
        == expected_history
    )


@pytest.mark.parametrize("step", [3, 1000])
def test_large_id_set_filters_exactly_and_is_broadcast_when_dense(
    small_broadcasts, step
):
    ids = {-(2**63), 2**63 - 1, *range(-50 * step, 50 * step, step)}
    other_ids = {None, 1 - 2**63, 2**63 - 2, *range(-200, 200)} - ids
    df = create_local_dataframe(small_broadcasts, zip(ids | other_ids), "id bigint")
    id_set = IdSet(
        create_local_dataframe(small_broadcasts, zip([*ids, None]), "id bigint")
    )
    assert id_set.is_broadcast == (step == 3)
    assert collect_sorted_rows(id_set.keep(df)) == sort_rows(zip(ids))
    assert collect_sorted_rows(id_set.remove(df)) == sort_rows(zip(other_ids))


def test_large_rollback_does_not_shuffle_unaffected_orders(
    small_broadcasts, tmp_path, writes
):
    bronze_df = create_stored_sales(
        small_broadcasts, 50, *(sale(order_id=i, batch_id=2) for i in range(49, 200))
    )
    rollback.run_initial_load(bronze_df, str(tmp_path))
    rollback.withdraw_deliveries(
        bronze_df.filter("batch_id = 2"), bronze_df, str(tmp_path)
    )
    assert count_shuffles(writes_with_columns(writes, "total_value")) == [
        1,
        0,
        0,
        1,
        0,
        0,
    ]
    remaining_df = rollback.read_star_sales(small_broadcasts, str(tmp_path))
    assert collect_sorted_rows(remaining_df.select("order_id", "restored")) == [
        (i, i == 49) for i in range(50)
    ]


def test_revenue_cube_shuffles_customers_once_for_all_rollup_levels(
    small_tasks, writes
):
    cube_df = revenue_cube(
        create_stored_sales(
            small_tasks,
            18,
            *(sale(customer_id=customer_id) for customer_id in (None, -1, 3)),
        )
    )
    plans = "".join([*(write.plan for write in writes), plan_of(cube_df)])
    assert len(
        re.findall(r"partitioning\(.*word_no", plans)
    ) == 1 and repartition_counts(plans, "word_no") == {16}
    assert collect_sorted_rows(
        cube_df.select("rollup_level", "sale_count", "customers")
    ) == [(level, 21, 19) for level in range(8)]


def test_duplicate_orders_are_clustered_by_hash_in_bounded_tasks(small_tasks, writes):
    signed_zero_sales = sale(order_id=100, amount=0.0), sale(order_id=101, amount=-0.0)
    clusters_df = cluster_duplicate_orders(
        create_stored_sales(
            small_tasks, 57, sale(order_id=99, customer_id=4), *signed_zero_sales
        )
    )
    assert [
        repartition_counts(write.plan, "hash")
        for write in writes_with_columns(writes, "hash")
    ] == [{6}]
    assert collect_sorted_rows(clusters_df) == [
        (4, 4, 2),
        (99, 4, 2),
        (100, 100, 2),
        (101, 100, 2),
    ]


def test_batches_are_validated_in_bounded_tasks_and_published_without_sorting(
    small_tasks, known, tmp_path, writes
):
    bronze_df = create_stored_sales(small_tasks, 58, sale(batch_id=2), sale(batch_id=2))
    report_df = gate.publish_passing_batches(
        bronze_df, known, str(tmp_path / "rows"), str(tmp_path / "report")
    )
    assert [
        repartition_counts(write.plan, "order_id")
        for write in writes_with_columns(writes, "passed")
    ] == [{6}]
    assert [write.sorts for write in writes_with_columns(writes, "outcome")] == [False]
    assert collect_sorted_rows(
        report_df.select("batch_id", "duplicate_order_id", "passed")
    ) == [(1, 0, True), (2, 2, False)]


def test_rows_are_quarantined_without_sorting(small_tasks, known, tmp_path, writes):
    quarantined_df = gate.quarantine_failing_rows(
        create_stored_sales(small_tasks, 59, sale()), known, str(tmp_path)
    )
    assert [
        (repartition_counts(write.plan, "order_id"), write.sorts)
        for write in writes[1:]
    ] == [({6}, False), (set(), False)]
    assert (
        collect_sorted_rows(quarantined_df.select("order_id", "failed_checks"))
        == [(1, ["duplicate_order_id"])] * 2
    )


def test_change_backlog_is_matched_in_bounded_tasks(small_tasks, tmp_path, writes):
    orders = [sale(order_id=i) for i in range(36)]
    changes = [change(i, "update", hour=5, order_id=i, quantity=3) for i in range(12)]
    data_dir = write_tables(
        tmp_path / "data", bronze_sales=orders, sales_changes=changes * 2
    )
    matches_df = stream_order_change_match(
        small_tasks, data_dir, str(tmp_path / "output")
    )
    # The join with previously ingested orders needs three partitions, which Spark raises to the session's four.
    assert [
        repartition_counts(write.plan, "order_id")
        for write in writes_with_columns(writes, "quantity_delta")
    ] == [{4, 6}]
    assert not any(write.sorts for write in writes)
    assert collect_sorted_rows(matches_df.select("order_id", "quantity_delta")) == [
        (i, 2) for i in range(12)
    ]
