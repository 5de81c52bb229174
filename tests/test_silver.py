"""Test Silver tables under reruns, late corrections and interrupted writes. All rows are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.compare import collect_sorted_rows
from tests.made_up import change, create_source_df, sale, write_tables
from tillhouse.silver import backfill, corrections, latest, queries, totals, transform
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import VersionedStore


def test_rerun_overwrites_both_datasets_and_logs_summary(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tillhouse")
    clean_path = str(tmp_path / "clean")
    totals_path = str(tmp_path / "totals")
    transform.write_silver(
        create_source_df(spark, [sale(city="Ey")] * 3), clean_path, totals_path
    )
    clean_df = transform.write_silver(
        create_source_df(spark, [sale(city="Straße"), sale(amount=0.0)]),
        clean_path,
        totals_path,
    )
    assert collect_sorted_rows(clean_df) == [
        (1, 10, "Cable", "STRASSE", 10.0, 1, "2025-01-06", 10.0, "single")
    ]
    assert collect_sorted_rows(read_dataset(spark, totals_path)) == [
        ("STRASSE", "Cable", 10.0, 10.0, 1, 1)
    ]
    assert all(
        text in caplog.text
        for text in [
            "Bronze has 2 rows",
            "order_date: string",
            "1 clean sales",
            "STRASSE",
        ]
    )


def test_sales_with_null_order_id_are_quarantined(spark, tmp_path):
    bronze = create_source_df(
        spark,
        [sale(), sale(order_id=None, customer_id=5), sale(order_id=None, quantity=0)],
    )
    assert (
        latest.write_latest_orders(
            bronze, str(tmp_path / "orders"), str(tmp_path / "quarantine")
        ).count()
        == 1
    )
    assert collect_sorted_rows(
        read_dataset(spark, str(tmp_path / "quarantine")).select("customer_id")
    ) == [(5,)]


def test_interrupted_merge_preserves_previous_version(spark, tmp_path, stop_at):
    root = str(tmp_path)
    deletes_df = create_source_df(spark, [change(1, "delete", hour=0)], "sales_changes")
    corrections.initialise_sales_table(
        clean_sales(create_source_df(spark, [sale()])), root
    )
    with stop_at(VersionedStore, "commit"):
        corrections.merge_changes(deletes_df, root)
    assert corrections.read_sales(spark, root).count() == 1
    corrections.merge_changes(deletes_df, root)
    assert corrections.read_sales(spark, root).count() == 0


def test_merge_reads_and_rewrites_only_affected_partitions(large_spark, tmp_path):
    def make_updates(*order_ids: int, hour: int) -> DataFrame:
        rows = (
            change(
                order_id + 1000 * hour, "update", hour, order_id=order_id, quantity=hour
            )
            for order_id in order_ids
        )
        return create_source_df(large_spark, rows, "sales_changes")

    root = str(tmp_path)
    corrections.initialise_sales_table(
        clean_sales(
            create_source_df(large_spark, [sale(order_id=i) for i in range(1000)])
        ),
        root,
    )
    corrections.merge_changes(make_updates(*range(1000), hour=1), root)
    parts_before = {
        table: VersionedStore(large_spark, root).parts(table)
        for table in ("sales", "applied_changes")
    }
    unaffected_dirs = [
        Path(folder)
        for parts in parts_before.values()
        for name, folder in parts.items()
        if int(name) > 4
    ]
    original_contents = {
        file: file.read_bytes()
        for folder in unaffected_dirs
        for file in folder.glob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"deliberately corrupted, so that reading it would fail")
    corrections.merge_changes(make_updates(4, hour=2), root)
    for file, content in original_contents.items():
        file.write_bytes(content)

    for table, parts in parts_before.items():
        assert (
            len(parts) > 3
            and len(
                parts.items() - VersionedStore(large_spark, root).parts(table).items()
            )
            == 1
        )
    merged = corrections.read_sales(large_spark, root)
    assert collect_sorted_rows(merged.select("order_id", "quantity")) == [
        (n, 2 if n == 4 else 1) for n in range(1000)
    ]


def test_correcting_extreme_prices_leaves_no_residual_error_in_totals(spark, tmp_path):
    bronze = [
        sale(order_id=i, amount=amount) for i, amount in enumerate([0.1, 1e300, 3e22])
    ]
    corrections.initialise_totals(
        clean_sales(create_source_df(spark, bronze)), str(tmp_path)
    )
    for order_id, expected_revenue in [(1, 3e22), (2, 20.1)]:
        correction_df = create_source_df(
            spark, [change(order_id, "update", 0, order_id=order_id)], "sales_changes"
        )
        corrections.refresh_totals(correction_df, str(tmp_path))
        assert (
            corrections.read_totals(spark, str(tmp_path)).first().total_revenue
            == expected_revenue
        )


def test_merging_extract_change_feed_reconciles_silver(spark, tmp_path):
    bronze = [
        *(sale(order_id=order_id) for order_id in (1, 2, 3)),
        sale(order_id=9, order_date="2024-01-01"),
    ]
    extract = [sale(order_id=1), sale(order_id=2, quantity=5), sale(order_id=4)]
    change_feed = [change(70, "update", hour=100, order_id=2, quantity=3)]
    data_dir = write_tables(
        tmp_path / "data",
        bronze_sales=bronze,
        sales_extract=extract,
        sales_changes=change_feed,
    )
    changes = queries.extract_change_feed(spark, data_dir)
    changed_at = change_feed[0]["changed_at"]
    expected = [
        (71, "update", changed_at, 2),
        (72, "delete", changed_at, 3),
        (73, "insert", changed_at, 4),
    ]
    assert [row[:4] for row in collect_sorted_rows(changes)] == expected

    root = str(tmp_path / "silver")
    queries.silver_merge_changes(spark, data_dir, root)
    corrections.merge_changes(changes, root)
    merged = corrections.read_sales(spark, root)
    assert collect_sorted_rows(merged.select("order_id", "quantity")) == [
        (1, 1),
        (2, 5),
        (4, 1),
        (9, 1),
    ]


def parquet_file_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.glob("*.parquet")}


def test_backfill_overwrites_only_affected_day_partitions(spark, tmp_path):
    existing_rows = [
        sale(order_date="2025-01-01"),
        sale(order_date="2025-01-02"),
        sale(order_date="soon"),
    ]
    backfill_df = clean_sales(
        create_source_df(
            spark,
            [sale(order_date="2025-01-02", quantity=2)] * 2 + [sale(order_date=None)],
        )
    )
    backfill.write_partitioned_by_day(
        clean_sales(create_source_df(spark, existing_rows)), "bronze", str(tmp_path)
    )
    mtimes_before = parquet_file_mtimes(tmp_path / "order_day=2025-01-01")
    for _ in range(2):
        backfill.overwrite_day_partitions(backfill_df, "extract", str(tmp_path))
    assert (
        mtimes_before
        and parquet_file_mtimes(tmp_path / "order_day=2025-01-01") == mtimes_before
    )
    assert collect_sorted_rows(
        backfill.summarise_day_partitions(spark, str(tmp_path))
    ) == [
        (None, "bronze", 1, 10.0),
        (date(2025, 1, 1), "bronze", 1, 10.0),
        (date(2025, 1, 2), "extract", 2, 40.0),
    ]
