"""Deduplicate resent and amended orders, keeping the latest row for each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillhouse.functions.sales import is_sale
from tillhouse.operators.skew import reduce_by_key
from tillhouse.schemas import ORDER_VALUE_COLUMNS
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.datasets import write_and_read_back, write_dataset

# The most recently ingested row takes precedence. The other columns are deterministic tie-breakers.
_PRECEDENCE = (
    "ingested_at",
    "batch_id",
    "amount",
    "quantity",
    "order_date",
    "customer_id",
    "product",
    "city",
)


def get_latest_rows(
    bronze: DataFrame, also: Sequence[str] = (), in_ranges: bool = False
) -> DataFrame:
    """Return the sale columns of each order's latest row, with a ``superseded_rows`` count.

    Uses an aggregate instead of a window function so that heavily duplicated orders are partially
    aggregated before the shuffle. ``also`` may add ``batch_id`` and ``ingested_at`` to the output.
    If ``in_ranges`` is set, the result is range-partitioned by order id.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_row = F.max(struct(*_PRECEDENCE)).alias("winner")
        return df.groupBy("order_id").agg(
            latest_row, (count("*") - 1).alias("superseded_rows")
        )

    keyed_df = bronze.filter(col("order_id").isNotNull())
    latest_df = (
        reduce_by_key(keyed_df, ["order_id"], deduplicate, in_ranges=True)
        if in_ranges
        else deduplicate(keyed_df)
    )
    return latest_df.select(
        "order_id",
        *(f"winner.{name}" for name in (*ORDER_VALUE_COLUMNS, *also)),
        "superseded_rows",
    )


def get_latest_orders(bronze: DataFrame) -> DataFrame:
    """Return the latest cleaned sale for each order. Invalid rows are filtered out before deduplication."""
    return clean_sales(get_latest_rows(bronze.filter(is_sale())))


def write_latest_orders(
    bronze: DataFrame, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the deduplicated orders, quarantining sales with a null order id."""
    write_dataset(bronze.filter(is_sale() & col("order_id").isNull()), quarantine_path)
    return write_and_read_back(get_latest_orders(bronze), silver_path)
