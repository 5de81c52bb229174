"""Roll back batches from the layers, as if they had never been loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tillhouse.ingest.history import find_new_batch_ids
from tillhouse.operators.skew import lookup_join, filter_by_ids
from tillhouse.sources.scratch import ScratchTables
from tillhouse.sources.versioned import VersionedStore
from tillhouse.warehouse.current import CurrentOrders, get_latest_sales
from tillhouse.warehouse.incremental import SUMS_TABLE
from tillhouse.warehouse.star import join_dimensions

WITHDRAWN_TABLE = "withdrawn_deliveries"

_RESTORED_TABLE = "restored_orders"


def run_initial_load(bronze_df: DataFrame, root: str) -> None:
    """Load each order's latest sale into all layers without a quality gate, unless ``root`` is already loaded."""
    store = VersionedStore(bronze_df.sparkSession, root)
    if not store.parts(SUMS_TABLE):
        with ScratchTables() as scratch:
            sales = scratch.materialize(get_latest_sales(bronze_df))
            CurrentOrders(store).replace(sales.select("order_id"), sales)
        store.commit()


def withdraw_deliveries(batch_ids: DataFrame, loaded_df: DataFrame, root: str) -> None:
    """Roll back batches from the layers at ``root`` in one commit, skipping any that are already rolled back.

    An order whose current sale came from one of them reverts to its latest sale in the remaining Bronze rows of
    ``loaded_df``, or is deleted if there is none. Bronze is unchanged, and the batches are recorded as withdrawn.
    """
    store = VersionedStore(loaded_df.sparkSession, root)
    pending_ids = find_new_batch_ids(
        batch_ids, store.read_or_empty(WITHDRAWN_TABLE, "batch_id bigint")
    )
    if pending_ids.isEmpty():
        return
    store.append(WITHDRAWN_TABLE, pending_ids)
    orders = CurrentOrders(store)
    with ScratchTables() as scratch:
        affected_order_ids = scratch.materialize(
            filter_by_ids(orders.sales.read(), pending_ids).select("order_id")
        )
        remaining_df = lookup_join(
            loaded_df, store.read(WITHDRAWN_TABLE), "batch_id", "anti"
        )
        fallback_df = scratch.materialize(
            filter_by_ids(remaining_df, affected_order_ids)
        )
        restored_sales = scratch.materialize(get_latest_sales(fallback_df))
        orders.replace(affected_order_ids, restored_sales)
        store.append(_RESTORED_TABLE, restored_sales.select("order_id"))
    store.commit()


def read_star_sales(spark: SparkSession, root: str) -> DataFrame:
    """Read the facts joined to their dimensions, with a ``restored`` flag for orders reverted by a rollback."""
    store = VersionedStore(spark, root)
    restored_orders = (
        store.read_or_empty(_RESTORED_TABLE, "order_id bigint")
        .distinct()
        .withColumn("restored", lit(True))
    )
    sales = lookup_join(
        join_dimensions(CurrentOrders(store).facts.read(), store.read),
        restored_orders,
        "order_id",
    )
    output_columns = (
        "order_id",
        "batch_id",
        "customer_id",
        "product",
        "city",
        "amount",
        "quantity",
        "order_date",
        "total_value",
    )
    return sales.select(*output_columns, isnotnull("restored").alias("restored"))
