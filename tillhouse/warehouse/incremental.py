"""Incremental star schema loads. Unlike a full rebuild, they never change existing surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.planning import evaluate_once
from tillhouse.operators.ordering import with_dense_key
from tillhouse.session import map_concurrently
from tillhouse.silver import totals
from tillhouse.sources.versioned import VersionedStore
from tillhouse.warehouse.dimensions import (
    STAR_DIMENSIONS,
    Dimension,
    with_average_prices,
    with_date_parts,
)
from tillhouse.warehouse.star import FACT_TABLE, fact_rows

SUMS_TABLE = "city_product_sums"


def update_sums(
    store: VersionedStore, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update and return the stored sums by city and product. The caller must commit."""
    previous_df = store.read_or_empty(
        SUMS_TABLE, totals.compute_incremental_sums(added).schema
    )
    store.write(SUMS_TABLE, totals.update_incremental_sums(previous_df, added, removed))
    return store.read(SUMS_TABLE)


def extend_dimensions(
    sales_df: DataFrame, store: VersionedStore, sums_df: DataFrame
) -> None:
    """Insert new non-null members into each dimension, assigning the next surrogate keys in ascending order.

    Adds date parts to new dates and recomputes every product's average price from the exact sums in
    ``sums_df``. ``order_date`` must already be a date column. The caller must commit.
    """

    def extend_dimension(dimension: Dimension) -> None:
        members_df = (
            sales_df.select(
                evaluate_once(col(dimension.source)).alias(dimension.member)
            )
            .dropna()
            .distinct()
        )
        max_key = 0
        if store.parts(dimension.table):
            existing_df = store.read(dimension.table)
            members_df = members_df.join(existing_df, dimension.member, "anti")
            max_key = existing_df.count()
        keyed_df = with_dense_key(members_df, [dimension.member], dimension.key)
        new_members_df = keyed_df.withColumn(
            dimension.key, col(dimension.key) + max_key
        )
        if dimension.table == "dim_product":
            existing_products_df = store.read_or_empty(
                dimension.table, new_members_df.schema
            ).select(*new_members_df.columns)
            store.write(
                dimension.table,
                with_average_prices(
                    existing_products_df.unionByName(new_members_df), sums_df
                ),
            )
        else:
            store.append(
                dimension.table,
                (
                    with_date_parts(new_members_df)
                    if dimension.table == "dim_date"
                    else new_members_df
                ),
            )

    map_concurrently(sales_df.sparkSession, extend_dimension, STAR_DIMENSIONS)


def extend_star(sales_df: DataFrame, store: VersionedStore, run_no: int) -> None:
    """Load new dimension members and fact rows from ``sales_df``. The caller must commit."""
    extend_dimensions(
        sales_df, store, update_sums(store, added=sales_df, removed=sales_df.limit(0))
    )
    facts_df = fact_rows(sales_df, store.read).withColumn(
        "run_no", lit(run_no).cast("long")
    )
    store.write(FACT_TABLE, facts_df, part=str(run_no))


def append_sales(sales_df: DataFrame, root: str, run_no: int) -> None:
    """Append sales and new dimension members to the star schema at ``root``, unless ``run_no`` is already loaded.

    Dimensions and facts are committed atomically to preserve referential integrity.
    """
    store = VersionedStore(sales_df.sparkSession, root)
    if str(run_no) not in store.parts(FACT_TABLE):
        extend_star(sales_df, store, run_no)
        store.commit()


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """Read all fact rows, each with the ``run_no`` that loaded it."""
    return VersionedStore(spark, root).read(FACT_TABLE)
