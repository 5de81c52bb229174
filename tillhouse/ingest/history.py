"""Append-only Bronze history that stores each batch exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.dates import midnight
from tillhouse.operators.skew import filter_by_ids
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedStore

_SALES_TABLE = "bronze_sales"
_LEDGER_TABLE = "loaded_batches"
_LEDGER_SCHEMA = "batch_id bigint, run_no bigint, row_count bigint, order_count bigint"


def find_new_batch_ids(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the distinct incoming ``batch_id`` values missing from the ledger. No other column is read."""
    return materialize(
        incoming_df.select("batch_id").distinct().join(ledger_df, "batch_id", "anti")
    )


def append_batches(incoming_df: DataFrame, root: str, run_no: int) -> None:
    """Append the incoming batches that are not yet in the history at ``root``.

    Rows and their ledger entries are committed atomically, so an interrupted run commits nothing.
    A run with no new batches is a no-op.
    """
    store = VersionedStore(incoming_df.sparkSession, root)
    new_batch_ids = find_new_batch_ids(
        incoming_df, store.read_or_empty(_LEDGER_TABLE, _LEDGER_SCHEMA)
    )
    if new_batch_ids.isEmpty():
        return
    ledger_entries = (
        store.append(_SALES_TABLE, filter_by_ids(incoming_df, new_batch_ids))
        .groupBy("batch_id", lit(run_no).cast("long").alias("run_no"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    store.append(_LEDGER_TABLE, ledger_entries)
    store.commit()


def batches_as_of(bronze_df: DataFrame, days: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per day, containing the batches fully ingested before the start of that day."""
    batches = materialize(
        bronze_df.groupBy("batch_id").agg(F.max("ingested_at").alias("completed_at"))
    )
    completed_ids = (
        batches.filter(col("completed_at") < midnight(day)).select("batch_id")
        for day in days
    )
    return [filter_by_ids(bronze_df, batch_ids) for batch_ids in completed_ids]


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Read all rows of the Bronze history."""
    return VersionedStore(spark, root).read(_SALES_TABLE)


def loaded_batches(spark: SparkSession, root: str) -> DataFrame:
    """Read the ledger: one row per loaded batch, with its run number, row count and distinct order count."""
    return VersionedStore(spark, root).read_or_empty(_LEDGER_TABLE, _LEDGER_SCHEMA)
