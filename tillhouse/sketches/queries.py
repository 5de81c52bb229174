"""Entry points for approximate queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layout import resolve_output_root
from tillhouse.sketches import audit_sample, distinct_customers, order_screen, summaries
from tillhouse.sources.datasets import write_and_read_back
from tillhouse.sources.tables import read_bronze, read_table


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per city and month, then estimate distinct customers at every level from the sketches."""
    sketches_df = distinct_customers.build_monthly_sketches(
        read_bronze(spark, data_dir)
    )
    stored_df = write_and_read_back(
        sketches_df, f"{resolve_output_root(spark, output_dir)}/customer_sketches"
    )
    return distinct_customers.estimate_customers_with_subtotals(stored_df)


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale values per city and order size."""
    return summaries.compute_value_percentiles(read_bronze(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers that could skew a join, without computing an exact count per customer."""
    return summaries.find_frequent_customers(read_bronze(spark, data_dir))


def approx_loaded_order_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of Bronze order ids and use it to identify orders in the extract that are definitely new."""
    root = resolve_output_root(spark, output_dir)
    order_screen.write_bloom_filter(read_bronze(spark, data_dir), root)
    return order_screen.flag_possibly_loaded_orders(
        read_table(spark, data_dir, "sales_extract").select("order_id"), root
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random audit sample of up to 20 sales per city and order size."""
    return audit_sample.stratified_sample(read_bronze(spark, data_dir))
