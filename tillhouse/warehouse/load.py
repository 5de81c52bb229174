"""Load the Silver datasets into warehouse tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import or_zero, sum_sale_values
from tillhouse.sources.catalog import Namespace
from tillhouse.sources.datasets import read_dataset
from tillhouse.warehouse.descriptions import get_relation_description

logger = logging.getLogger(__name__)

CLEAN_TABLE = "sales_clean"
TOTALS_TABLE = "sales_aggregated"


def load_table(warehouse: Namespace, table: str, dataset_path: str) -> int:
    """Load a dataset into ``table``, overwriting its data and schema, and return the row count."""
    df = read_dataset(warehouse.spark, dataset_path)
    row_count = warehouse.replace_table(
        table, df, get_relation_description(table)
    ).count()
    logger.info("Loaded %d rows into %s", row_count, warehouse.qualified(table))
    return row_count


def load_warehouse(warehouse: Namespace, clean_path: str, totals_path: str) -> None:
    """Load both Silver datasets, creating the namespace if it is missing."""
    load_table(warehouse, CLEAN_TABLE, clean_path)
    load_table(warehouse, TOTALS_TABLE, totals_path)


def compute_control_totals(warehouse: Namespace) -> DataFrame:
    """Return each loaded table's size, units and revenue. Units and revenue should reconcile across the tables."""
    clean_totals_df = _compute_table_totals(
        warehouse, CLEAN_TABLE, units="quantity", revenue="total_value"
    )
    return clean_totals_df.unionByName(
        _compute_table_totals(
            warehouse, TOTALS_TABLE, units="total_quantity", revenue="total_revenue"
        )
    )


def _compute_table_totals(
    warehouse: Namespace, table: str, units: str, revenue: str
) -> DataFrame:
    df = warehouse.table(table)
    return df.agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).cast("long").alias("column_count"),
        or_zero(F.sum(units)).alias("total_quantity"),
        sum_sale_values(col(revenue)).double().alias("total_revenue"),
    )
