"""Warehouse jobs that read a directory of source tables. Each job runs the upstream stages it depends on."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import midnight
from tillhouse.layout import Lakehouse, resolve_output_root
from tillhouse.silver import transform
from tillhouse.silver.cleaning import clean_sales, dated_sales, typed_sales
from tillhouse.sources.catalog import Namespace
from tillhouse.sources.tables import read_bronze, read_extract, read_table
from tillhouse.warehouse import (
    dimensions,
    incremental,
    key_map,
    load,
    marts,
    model_tests,
    price_history,
    staging,
    star,
)
from tillhouse.warehouse.descriptions import get_relation_description
from tillhouse.warehouse.dictionary import build_data_dictionary


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both Silver datasets into warehouse tables and return the control totals of those tables."""
    lake = Lakehouse.under(spark, output_dir)
    transform.write_silver(
        read_bronze(spark, data_dir), lake.silver_clean, lake.silver_totals
    )
    load.load_warehouse(lake.warehouse, lake.silver_clean, lake.silver_totals)
    return load.compute_control_totals(lake.warehouse)


def staging_sales_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales extract into the warehouse and return the staging view over it."""
    lake = _load_extract_into_warehouse(spark, data_dir, output_dir)
    staging.publish_staging(lake.warehouse, lake.models)
    return staging.read_staged_sales(lake.models)


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the sales extract and return the stored fact table."""
    lake = _load_extract_into_warehouse(spark, data_dir, output_dir)
    star.build_models(lake.warehouse, lake.models)
    return lake.models.table(star.FACT_TABLE)


def star_model_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from Bronze, skipping the quality gate, and return the eight model test results."""
    lake = Lakehouse.under(spark, output_dir)
    star.write_star_schema(typed_sales(read_bronze(spark, data_dir)), lake.models)
    return model_tests.run_tests(lake.models, lake.test_report)


def star_integrity_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from Bronze, skipping the quality gate, and test joins for dropped or duplicated facts."""
    lake = Lakehouse.under(spark, output_dir)
    star.write_star_schema(typed_sales(read_bronze(spark, data_dir)), lake.models)
    return model_tests.run_tests(
        lake.models, lake.test_report, model_tests.INTEGRITY_TESTS
    )


def star_monthly_city_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the sales extract and write a mart of monthly sales and price index by city."""
    lake = _load_extract_into_warehouse(spark, data_dir, output_dir)
    star.build_models(lake.warehouse, lake.models)
    return star.write_model(
        lake.models, marts.MONTHLY_CITY_TABLE, marts.monthly_city_sales(lake.models)
    )


def fact_sales_with_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from all of Bronze, quarantining sales with invalid dates, and return the fact table."""
    lake = Lakehouse.under(spark, output_dir)
    star.write_star_schema_with_rejects(
        clean_sales(read_bronze(spark, data_dir)), lake.models
    )
    return lake.models.table(star.FACT_TABLE)


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_on: str = "2025-01-01",
) -> DataFrame:
    """Load Bronze into a star schema with stable keys in two incremental runs, and return the facts from both."""
    root = resolve_output_root(spark, output_dir)
    sales_df = typed_sales(read_bronze(spark, data_dir))
    is_first_batch = col("ingested_at") < midnight(first_run_on)
    incremental.append_sales(sales_df.filter(is_first_batch), root, run_no=1)
    incremental.append_sales(sales_df.filter(~is_first_batch), root, run_no=2)
    return incremental.read_facts(spark, root)


def dim_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the city dimension from Bronze sales, with surrogate keys."""
    return _materialize_model(
        "dim_city",
        dimensions.city_dimension(clean_sales(read_bronze(spark, data_dir))),
        output_dir,
    )


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the product dimension from Bronze sales, with surrogate keys and average prices."""
    return _materialize_model(
        "dim_product",
        dimensions.product_dimension(clean_sales(read_bronze(spark, data_dir))),
        output_dir,
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the date dimension from the sales extract, with surrogate keys. An invalid date fails the job."""
    sales_df = staging.stage_sales(
        clean_sales(read_table(spark, data_dir, "sales_extract"))
    )
    return _materialize_model(
        "dim_date", dimensions.date_dimension(sales_df), output_dir
    )


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the customer dimension, with surrogate keys, first and last purchase, and spend."""
    customers_df = dimensions.build_customer_dimension(
        typed_sales(read_bronze(spark, data_dir))
    )
    return _materialize_model("dim_customer", customers_df, output_dir)


def dim_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize a calendar dimension covering full years, so reports can include days with no sales."""
    return _materialize_model(
        "dim_calendar",
        dimensions.build_calendar_dimension(dated_sales(read_bronze(spark, data_dir))),
        output_dir,
    )


def dim_product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each known product's stable-price periods as SCD Type 2 versions with surrogate keys."""
    sales_df = dated_sales(read_bronze(spark, data_dir))
    known_products_df = read_table(spark, data_dir, "known_products")
    return _materialize_model(
        "dim_product_price_history",
        price_history.build_price_history(sales_df, known_products_df),
        output_dir,
    )


def dimension_key_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_on: str = "2025-01-01",
) -> DataFrame:
    """Build the dimensions as of ``first_run_on`` and from all current data, and map old surrogate keys to new."""
    root = resolve_output_root(spark, output_dir)
    old_models, new_models = (
        Lakehouse.under(spark, f"{root}/{build}").models for build in ("old", "new")
    )
    sales_df = typed_sales(read_bronze(spark, data_dir))
    star.write_dimensions(
        sales_df.filter(col("ingested_at") < midnight(first_run_on)), old_models
    )
    star.write_dimensions(sales_df, new_models)
    return key_map.compare_surrogate_keys(old_models, new_models)


def warehouse_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the documented warehouse from the extract and return the data dictionary a new session would see."""
    lake = Lakehouse.under(spark, output_dir)
    transform.write_silver(
        read_extract(spark, data_dir), lake.silver_clean, lake.silver_totals
    )
    load.load_warehouse(lake.warehouse, lake.silver_clean, lake.silver_totals)
    star.build_models(lake.warehouse, lake.models)
    # Use names that are not registered in the catalog, so all metadata is read from storage.
    prefix = f"reopened_{uuid.uuid4().hex[:8]}"
    return build_data_dictionary(
        *(
            Namespace.private(spark, prefix, namespace.location)
            for namespace in (lake.warehouse, lake.models)
        )
    )


def _load_extract_into_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lakehouse:
    lake = Lakehouse.under(spark, output_dir)
    clean_df = clean_sales(read_extract(spark, data_dir))
    lake.warehouse.replace_table(
        load.CLEAN_TABLE, clean_df, get_relation_description(load.CLEAN_TABLE)
    )
    return lake


def _materialize_model(table: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    return star.write_model(
        Lakehouse.under(df.sparkSession, output_dir).models, table, df
    )
