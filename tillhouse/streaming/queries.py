"""Entry points for running the streaming jobs over a directory of source tables.

Each job processes all available files and returns its stored output. When rerun with the same
``output_dir``, it resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layout import resolve_output_root
from tillhouse.quality.checks import KnownNames
from tillhouse.silver.cleaning import typed_sales
from tillhouse.silver.totals import compute_exact_sums
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.sources.versioned import VersionedStore
from tillhouse.streaming import aggregates, changes, sales
from tillhouse.streaming.sinks import StreamTarget
from tillhouse.warehouse.incremental import extend_dimensions


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean new Bronze sales and append each to Silver exactly once."""
    return sales.append_clean_sales(
        _read_bronze_stream(spark, data_dir), _create_stream_target(spark, output_dir)
    ).finish()


def stream_resend_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit new and updated orders, dropping exact duplicates no matter how late they arrive."""
    return sales.deduplicate_order_versions(
        _read_bronze_stream(spark, data_dir), _create_stream_target(spark, output_dir)
    ).finish()


def stream_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish dimensions from the extract, then stream Bronze sales into the fact table using their keys."""
    target = _create_stream_target(spark, output_dir)
    dimension_store = VersionedStore(spark, target.folder("dimensions"))
    extract_df = typed_sales(read_table(spark, data_dir, "sales_extract"))
    extend_dimensions(extract_df, dimension_store, compute_exact_sums(extract_df))
    dimension_store.commit()
    return sales.append_facts(
        _read_bronze_stream(spark, data_dir), target.folder("dimensions"), target
    ).finish()


def stream_city_product_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the totals by city and product as sales arrive."""
    return aggregates.maintain_city_product_totals(
        _read_bronze_stream(spark, data_dir), _create_stream_target(spark, output_dir)
    ).finish()


def stream_weekly_city_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly revenue per city, counting and storing late-arriving sales separately."""
    return aggregates.maintain_weekly_revenue(
        _read_bronze_stream(spark, data_dir), _create_stream_target(spark, output_dir)
    ).finish()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when more than 5% of the rows ingested in a seven-day window are invalid."""
    known_names = KnownNames.read(spark, data_dir)
    return aggregates.monitor_quality(
        _read_bronze_stream(spark, data_dir),
        known_names,
        _create_stream_target(spark, output_dir),
    ).finish()


def stream_change_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the CDC feed into a table holding the current state of each changed order."""
    return changes.upsert_orders(
        stream_table(spark, data_dir, "sales_changes"),
        _create_stream_target(spark, output_dir),
    ).finish()


def stream_order_change_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find orders that changed within a week of Bronze ingestion, along with their quantity deltas."""
    changes_df = stream_table(spark, data_dir, "sales_changes")
    return changes.match_orders_with_changes(
        _read_bronze_stream(spark, data_dir),
        changes_df,
        _create_stream_target(spark, output_dir),
    ).finish()


def _read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "bronze_sales")


def _create_stream_target(spark: SparkSession, output_dir: str | None) -> StreamTarget:
    return StreamTarget(spark, resolve_output_root(spark, output_dir))
