"""Streaming jobs that load Bronze into row-level tables. None uses a watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from tillhouse.functions.sales import with_finite_amount
from tillhouse.schemas import FACT_SCHEMA, SALE_SCHEMA, SALE_COLUMNS
from tillhouse.silver.cleaning import clean_sales, typed_sales
from tillhouse.sources.versioned import VersionedStore
from tillhouse.streaming.sinks import StreamingJob, StreamTarget
from tillhouse.warehouse.star import FACT_TABLE, fact_rows


def append_clean_sales(bronze_df: DataFrame, target: StreamTarget) -> StreamingJob:
    """Clean each sale and append it to ``sales_clean`` with its source ``batch_id``."""
    return target.append(
        "sales_clean", clean_sales(bronze_df.select(*SALE_COLUMNS, "batch_id"))
    )


def deduplicate_order_versions(
    bronze_df: DataFrame, target: StreamTarget
) -> StreamingJob:
    """Append the first occurrence of each order version to ``orders``. Rows with a null order ID are all kept.

    Duplicates can arrive at any time, so the state store keeps every version seen, on disk. An aggregation
    combines duplicates before the shuffle, whereas ``dropDuplicates`` would send all copies of a row
    to one task. A version is new if its first and last occurrences are in the same micro-batch.
    """
    orders_df = with_finite_amount(bronze_df).select(*SALE_COLUMNS)
    has_order_id = col("order_id").isNotNull()
    versions_df = (
        orders_df.filter(has_order_id)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*SALE_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    deduplicated_df = (
        versions_df.filter("is_new")
        .drop("is_new")
        .unionByName(orders_df.filter(~has_order_id))
    )

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        target.write_batch("orders", micro_batch_id, batch_df)

    query = target.for_each_batch(
        "orders", deduplicated_df, write_batch, "update", large_state=True
    )
    return StreamingJob([query], lambda: target.read("orders", SALE_SCHEMA))


def append_facts(
    bronze_df: DataFrame, dimensions_root: str, target: StreamTarget
) -> StreamingJob:
    """Append a fact row for each sale, looking up keys in the dimension snapshot that is current on arrival.

    A sale with no matching city, product or date is kept with a null foreign key.
    """

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        dimension_store = VersionedStore(batch_df.sparkSession, dimensions_root)
        target.write_batch(
            FACT_TABLE,
            micro_batch_id,
            fact_rows(typed_sales(batch_df), dimension_store.read),
        )

    query = target.for_each_batch(
        FACT_TABLE, bronze_df.select(*SALE_COLUMNS), write_batch
    )
    return StreamingJob([query], lambda: target.read(FACT_TABLE, FACT_SCHEMA))
