"""Pipeline scenarios over a directory of source tables: halted run, restart, incremental load, rollback and erasure."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import midnight
from tillhouse.ingest import history
from tillhouse.layout import Lakehouse, resolve_output_root
from tillhouse.monitoring.reconciliation import (
    CITY_REVENUE_SCHEMA,
    reconcile_star_with_totals,
)
from tillhouse.plans import nightly, rollback
from tillhouse.plans.erasure import ErasableLayers
from tillhouse.plans.medallion import run_medallion
from tillhouse.quality.checks import KnownNames
from tillhouse.silver import transform
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.tables import (
    read_bronze,
    read_extract,
    read_table,
    create_local_dataframe,
)
from tillhouse.warehouse import load


def medallion_run_halted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract, attempt a quality-gated refresh from Bronze, and return the published totals.

    If the gate halts the refresh, readers still see the extract's totals and ``gate_passed`` is false.
    """
    lake = Lakehouse.under(spark, output_dir)
    transform.write_silver(
        read_extract(spark, data_dir), lake.silver_clean, lake.silver_totals
    )
    load.load_warehouse(lake.warehouse, lake.silver_clean, lake.silver_totals)

    known_names = KnownNames.read(spark, data_dir)
    result = run_medallion(
        lake,
        read_bronze(spark, data_dir),
        known_names,
        last_step="warehouse_aggregated",
    )
    return lake.warehouse.table(load.TOTALS_TABLE).withColumn(
        "gate_passed", lit(result.status("gate") == "ok")
    )


def medallion_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a run between its two warehouse loads, resume it, and reconcile revenue by city.

    Returns an empty DataFrame if a data error prevents the run from building the star schema.
    """
    lake = Lakehouse.under(spark, output_dir)
    extract_df = read_extract(spark, data_dir)
    known_names = KnownNames.read(spark, data_dir)
    run_id = uuid.uuid4().hex
    run_medallion(lake, extract_df, known_names, run_id, last_step="warehouse_clean")
    if (
        run_medallion(lake, extract_df, known_names, run_id).status("fact_sales")
        != "ok"
    ):
        return create_local_dataframe(spark, [], CITY_REVENUE_SCHEMA)
    return reconcile_star_with_totals(lake.warehouse, lake.models)


def medallion_nightly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prior_run_dates: Sequence[str] = ("2025-07-01",),
) -> DataFrame:
    """Run new batches through the quality gate, Silver, star schema and model tests, and return the run history.

    Each run in ``prior_run_dates`` receives the batches fully ingested by that date; a final run receives all batches.
    """
    root = resolve_output_root(spark, output_dir)
    bronze_df = read_bronze(spark, data_dir)
    known_names = KnownNames.read(spark, data_dir)
    for run_no, snapshot_df in enumerate(
        [*history.batches_as_of(bronze_df, prior_run_dates), bronze_df], start=1
    ):
        nightly.run_nightly(snapshot_df, known_names, root, run_no)
    return nightly.read_run_history(spark, root)


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_range: tuple[str, str] = ("2025-11-01", "2025-11-30"),
) -> DataFrame:
    """Load all batches, roll back those completed in ``date_range``, and return the star schema's remaining sales."""
    root = resolve_output_root(spark, output_dir)
    bronze_df = read_bronze(spark, data_dir)
    rollback.run_initial_load(bronze_df, root)
    batches = bronze_df.groupBy("batch_id").agg(
        F.max("ingested_at").cast("date").alias("completed_on")
    )
    rollback.withdraw_deliveries(
        batches.filter(col("completed_on").between(*date_range)), bronze_df, root
    )
    return rollback.read_star_sales(spark, root)


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_date: str = "2026-01-01",
) -> DataFrame:
    """Build Silver and the star schema, apply erasure requests in two runs, and return each layer's remaining sales."""
    layers = ErasableLayers(spark, resolve_output_root(spark, output_dir))
    requests = read_table(spark, data_dir, "erasure_requests")
    layers.build(clean_sales(read_bronze(spark, data_dir)))
    layers.erase(requests.filter(col("requested_at") < midnight(first_run_date)))
    layers.erase(requests)
    return layers.sales_by_layer()
