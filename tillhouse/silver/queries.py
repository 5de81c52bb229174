"""Entry points that run the Silver jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import midnight
from tillhouse.layout import Lakehouse, resolve_output_root
from tillhouse.silver import (
    backfill,
    corrections,
    latest,
    snapshots,
    totals,
    transform,
    versions,
)
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.datasets import write_and_read_back
from tillhouse.sources.tables import read_bronze, read_table


def bronze_to_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the Bronze sales, write them and their totals to Silver, and return the written sales."""
    lakehouse = Lakehouse.under(spark, output_dir)
    return transform.write_silver(
        read_bronze(spark, data_dir), lakehouse.silver_clean, lakehouse.silver_totals
    )


def silver_city_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, average price, units and orders by city and product."""
    return totals.compute_city_product_totals(clean_sales(read_bronze(spark, data_dir)))


def silver_latest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest row for each order, so that resends and amendments are not double-counted."""
    root = resolve_output_root(spark, output_dir)
    return latest.write_latest_orders(
        read_bronze(spark, data_dir), f"{root}/orders", f"{root}/quarantine"
    )


def silver_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned sales, merge the change feed into them, and return the updated table."""
    root = resolve_output_root(spark, output_dir)
    corrections.initialise_sales_table(clean_sales(read_bronze(spark, data_dir)), root)
    corrections.merge_changes(read_table(spark, data_dir, "sales_changes"), root)
    return corrections.read_sales(spark, root)


def extract_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Diff the order system's snapshot against Bronze and write the resulting inserts, updates and deletes."""
    bronze = read_bronze(spark, data_dir)
    feed = read_table(spark, data_dir, "sales_changes")
    changes = snapshots.derive_changes_from_extract(
        bronze, read_table(spark, data_dir, "sales_extract")
    )
    return write_and_read_back(
        snapshots.assign_change_metadata(changes, feed, bronze),
        f"{resolve_output_root(spark, output_dir)}/changes",
    )


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_refresh_on: str = "2025-01-01",
) -> DataFrame:
    """Write the city and product totals, then refresh them incrementally with two batches of changes."""
    root = resolve_output_root(spark, output_dir)
    changes = read_table(spark, data_dir, "sales_changes")
    in_first_batch = col("changed_at") < midnight(first_refresh_on)
    corrections.initialise_totals(clean_sales(read_bronze(spark, data_dir)), root)
    corrections.refresh_totals(changes.filter(in_first_batch), root)
    corrections.refresh_totals(changes.filter(~in_first_batch), root)
    return corrections.read_totals(spark, root)


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each changed order, with validity intervals (SCD Type 2)."""
    history = versions.order_versions(read_table(spark, data_dir, "sales_changes"))
    return Lakehouse.under(spark, output_dir).warehouse.replace_table(
        "order_versions", history
    )


def silver_backfill_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Silver partitioned by date, backfill the dates in the extract, and report each partition's origin."""
    path = f"{resolve_output_root(spark, output_dir)}/sales_by_day"
    backfill.write_partitioned_by_day(
        clean_sales(read_bronze(spark, data_dir)), "bronze", path
    )
    backfill.overwrite_day_partitions(
        clean_sales(read_table(spark, data_dir, "sales_extract")), "extract", path
    )
    return backfill.summarise_day_partitions(spark, path)
