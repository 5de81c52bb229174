"""Incremental, atomic updates to Silver, its aggregates and the star schema, keeping the latest sale per order."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.sales import is_sale
from tillhouse.operators.skew import is_broadcast
from tillhouse.schemas import CLEAN_SALE_SCHEMA, FACT_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.silver import totals
from tillhouse.silver.cleaning import clean_sales
from tillhouse.silver.latest import get_latest_rows
from tillhouse.sources.ranged import RangePartitionedTable
from tillhouse.sources.versioned import VersionedStore
from tillhouse.warehouse.dimensions import STAR_DIMENSIONS
from tillhouse.warehouse.incremental import SUMS_TABLE, extend_dimensions, update_sums
from tillhouse.warehouse.load import CLEAN_TABLE
from tillhouse.warehouse.star import FACT_TABLE, fact_rows

_SALE_SCHEMA = (
    StructType([*CLEAN_SALE_SCHEMA])
    .add("batch_id", "long")
    .add("ingested_at", "timestamp_ntz")
)
_FACT_SCHEMA = StructType([*FACT_SCHEMA]).add("batch_id", "long")


def get_latest_sales(bronze_df: DataFrame) -> DataFrame:
    """Return the latest sale for each order, cleaned and with its ``batch_id`` and ``ingested_at``."""
    latest_df = get_latest_rows(
        bronze_df.filter(is_sale()), also=["batch_id", "ingested_at"], in_ranges=True
    )
    return clean_sales(latest_df).select(*_SALE_SCHEMA.names)


class CurrentOrders:
    """All layers in one versioned store. Sales and facts are range-partitioned by order ID; surrogate keys are stable."""

    def __init__(self, store: VersionedStore):
        self._tables = store
        self.sales = RangePartitionedTable(store, CLEAN_TABLE, "order_id", _SALE_SCHEMA)
        self.facts = RangePartitionedTable(store, FACT_TABLE, "order_id", _FACT_SCHEMA)

    def replace(self, order_ids_df: DataFrame, sales_df: DataFrame) -> None:
        """Delete the given orders from all layers, then insert updated or new sales from :func:`get_latest_sales`.

        Both DataFrames must be materialized. The caller must commit.
        """
        # Data files are immutable, so these rows stay readable while Silver is rewritten.
        removed_df = self.sales.rows_with(order_ids_df)

        def update_star_schema() -> None:
            typed_df = sales_df.withColumn("order_date", try_parse_date("order_date"))
            extend_dimensions(
                typed_df,
                self._tables,
                update_sums(self._tables, added=sales_df, removed=removed_df),
            )
            preserves_row_order = all(
                is_broadcast(self._tables.read(dimension.table))
                for dimension in STAR_DIMENSIONS
            )
            self.facts.replace(
                order_ids_df,
                fact_rows(typed_df, self._tables.read, also=["batch_id"]),
                preserves_row_order,
            )

        run_concurrently(
            sales_df.sparkSession,
            lambda: self.sales.replace(order_ids_df, sales_df, in_ranges=True),
            update_star_schema,
        )

    def totals(self) -> DataFrame:
        """Return the current sales totals by city and product."""
        return totals.finalise_incremental_sums(self._tables.read(SUMS_TABLE))
