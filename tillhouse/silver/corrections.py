"""Apply the order system's change data capture (CDC) feed to the stored sales and totals.

Each change carries the order's full new state, so only the latest change per order matters. Both stores
log the latest change applied to each order, including deletes. Applying the feed is therefore idempotent
and independent of how batches are split or ordered. Order-level tables are range-partitioned by order id,
and a batch reads and rewrites only the ranges that contain its orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillhouse.schemas import CLEAN_SALE_SCHEMA, ORDER_VALUE_COLUMNS, SOURCE_TABLES
from tillhouse.silver import totals
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.ranged import RangePartitionedTable
from tillhouse.sources.scratch import ScratchTables
from tillhouse.sources.versioned import VersionedStore

CHANGE_SCHEMA = SOURCE_TABLES["sales_changes"]
CHANGE_ORDER = ("changed_at", "change_id")

_SALES_TABLE = "sales"
_ORIGINAL_SALES_TABLE = "original_sales"
_APPLIED_CHANGES_TABLE = "applied_changes"
_SUMS_TABLE = "city_product_sums"
_SCHEMAS = {
    _SALES_TABLE: StructType([*CLEAN_SALE_SCHEMA, CHANGE_SCHEMA["change_id"]]),
    _ORIGINAL_SALES_TABLE: StructType(
        [
            CLEAN_SALE_SCHEMA[name]
            for name in ("order_id", "city", "product", "amount", "quantity")
        ]
    ),
    _APPLIED_CHANGES_TABLE: CHANGE_SCHEMA,
}


def is_delete() -> Column:
    """Return a predicate that matches deletes. Any other change type is an upsert."""
    return col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    latest = F.max(struct(*CHANGE_ORDER, "change_type", *ORDER_VALUE_COLUMNS)).alias(
        "latest"
    )
    return (
        changes.groupBy("order_id")
        .agg(latest)
        .select("order_id", "latest.*")
        .select(*CHANGE_SCHEMA.names)
    )


def get_sales_to_upsert(changes: DataFrame) -> DataFrame:
    """Return the non-delete changes as cleaned sales."""
    return clean_sales(changes.filter(~is_delete()))


def initialise_sales_table(clean_df: DataFrame, root: str) -> None:
    """Create or overwrite the sales table at ``root`` and reset its change log."""
    store = VersionedStore(clean_df.sparkSession, root)
    store.forget(_APPLIED_CHANGES_TABLE)
    _table(store, _SALES_TABLE).overwrite(
        clean_df.withColumn("change_id", lit(None).cast("long"))
    )
    store.commit()


def merge_changes(changes: DataFrame, root: str) -> None:
    """Insert, update and delete orders in the sales table. Readers see the previous version until the commit.

    All existing rows of a changed order are deleted. Its new row is inserted with its ``change_id``
    if it passes cleaning.
    """
    store = VersionedStore(changes.sparkSession, root)
    with ScratchTables() as scratch:
        new_changes, _ = _log_new_changes(changes, store, scratch)
        if not new_changes.isEmpty():
            _table(store, _SALES_TABLE).replace(
                new_changes.select("order_id"), get_sales_to_upsert(new_changes)
            )
            store.commit()


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of the sales table."""
    return VersionedStore(spark, root).read(_SALES_TABLE)


def initialise_totals(clean_df: DataFrame, root: str) -> None:
    """Initialise incremental totals at ``root``, storing the original sales so they can be retracted later."""
    store = VersionedStore(clean_df.sparkSession, root)
    _table(store, _ORIGINAL_SALES_TABLE).overwrite(clean_df)
    store.write(
        _SUMS_TABLE, totals.compute_incremental_sums(store.read(_ORIGINAL_SALES_TABLE))
    )
    store.forget(_APPLIED_CHANGES_TABLE)
    store.commit()


def refresh_totals(changes: DataFrame, root: str) -> None:
    """Update the totals incrementally by subtracting the changed orders' previous values and adding their new ones.

    Only the changed orders are aggregated, and no sales are rewritten.
    """
    store = VersionedStore(changes.sparkSession, root)
    with ScratchTables() as scratch:
        new_changes, superseded = _log_new_changes(changes, store, scratch)
        if new_changes.isEmpty():
            return
        first_change_keys = scratch.materialize(
            new_changes.select("order_id").join(superseded, "order_id", "anti")
        )
        original_sales = _table(store, _ORIGINAL_SALES_TABLE).rows_with(
            first_change_keys
        )
        retractions = original_sales.unionByName(
            get_sales_to_upsert(superseded).select(*original_sales.columns)
        )
        store.write(
            _SUMS_TABLE,
            totals.update_incremental_sums(
                store.read(_SUMS_TABLE), get_sales_to_upsert(new_changes), retractions
            ),
        )
        store.commit()


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored sums and return the finalised totals."""
    return totals.finalise_incremental_sums(
        VersionedStore(spark, root).read(_SUMS_TABLE)
    )


def _table(store: VersionedStore, name: str) -> RangePartitionedTable:
    return RangePartitionedTable(store, name, "order_id", _SCHEMAS[name])


def _log_new_changes(
    changes: DataFrame, store: VersionedStore, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Log the latest change for each order, skipping stale and already applied changes.

    Return the newly logged changes and the log entries they supersede.
    """
    change_log = _table(store, _APPLIED_CHANGES_TABLE)
    sequence_key = struct(*CHANGE_ORDER)
    incoming_changes = scratch.materialize(get_latest_changes(changes))
    logged_changes = change_log.rows_with(incoming_changes.select("order_id"))
    is_stale = (col("order_id") == col("applied_to")) & (
        sequence_key <= col("applied_moment")
    )
    applied_versions = logged_changes.select("order_id", sequence_key).toDF(
        "applied_to", "applied_moment"
    )
    new_changes = scratch.materialize(
        incoming_changes.join(applied_versions, is_stale, "anti")
    )
    change_log.replace(new_changes.select("order_id"), new_changes)
    return new_changes, logged_changes.join(new_changes, "order_id", "semi")
