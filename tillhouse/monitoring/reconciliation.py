"""Reconcile the data layers with each other and with the order system."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    lit,
    upper,
    when,
)

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.money import or_zero, sum_sale_values
from tillhouse.functions.sales import is_sale, revenue_where, with_finite_amount
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import ORDER_VALUE_COLUMNS
from tillhouse.silver.snapshots import within_period_of
from tillhouse.sources.catalog import Namespace
from tillhouse.warehouse.load import TOTALS_TABLE
from tillhouse.warehouse.star import FACT_TABLE

CITY_REVENUE_SCHEMA = "city_id bigint, city_name string, fact_rows bigint, fact_revenue double, summary_revenue double"


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Compare each city's row counts and revenue across Bronze, Silver and the fully joined star schema.

    An inner join with all three dimensions drops sales that lack a city, a product or a valid date.
    """
    has_all_keys = (
        col("city").isNotNull()
        & col("product").isNotNull()
        & try_parse_date("order_date").isNotNull()
    )
    in_silver = col("is_sale")
    in_star = col("is_sale") & col("has_all_keys")
    return (
        bronze.withColumns(
            {"is_sale": is_sale().eqNullSafe(True), "has_all_keys": has_all_keys}
        )
        .groupBy(upper("city").alias("city"))
        .agg(
            count("*").alias("bronze_rows"),
            count_if(~in_silver).alias("dropped_rows"),
            count_if(in_silver).alias("silver_rows"),
            revenue_where(in_silver).double().alias("silver_revenue"),
            count_if(in_star).alias("star_rows"),
            revenue_where(in_star).double().alias("star_revenue"),
        )
    )


def reconcile_star_with_totals(warehouse: Namespace, models: Namespace) -> DataFrame:
    """Return each city's revenue from both the fact table and the totals table. The two must match."""
    facts = (
        models.table(FACT_TABLE)
        .groupBy("city_id")
        .agg(
            count("*").alias("fact_rows"),
            sum_sale_values(col("total_value")).double().alias("fact_revenue"),
        )
    )
    totals = (
        warehouse.table(TOTALS_TABLE)
        .groupBy(col("city").alias("city_name"))
        .agg(sum_sale_values(col("total_revenue")).double().alias("summary_revenue"))
    )
    cities = (
        models.table("dim_city")
        .dropna()
        .join(facts, "city_id", "left")
        .join(totals, "city_name", "left")
    )
    return cities.select(
        "city_id", "city_name", "fact_rows", "fact_revenue", "summary_revenue"
    )


def reconcile_bronze_with_extract(bronze: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the orders that are ``missing_in_bronze``, ``missing_in_extract`` or ``different``.

    An order counts as missing from the extract only if it is dated within the extract's period. It is
    different if none of its Bronze rows matches the extract row; ``differing_columns`` then lists the
    columns for which no Bronze row matches. ``extract`` must have one row per order.
    """
    expected = with_finite_amount(extract).select(
        "order_id", *(col(n).alias(f"expected_{n}") for n in ORDER_VALUE_COLUMNS)
    )
    column_matches = {
        name: col(name).eqNullSafe(col(f"expected_{name}"))
        for name in ORDER_VALUE_COLUMNS
    }
    orders = (
        lookup_join(
            with_finite_amount(bronze).filter(col("order_id").isNotNull()),
            expected,
            "order_id",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("bronze_rows"),
            bool_or(within_period_of(extract)).alias("in_period"),
            bool_or(reduce(and_, column_matches.values())).alias("matches"),
            *(
                bool_or(is_match).alias(f"{name}_agrees")
                for name, is_match in column_matches.items()
            ),
        )
        .join(
            extract.select("order_id", lit(True).alias("in_extract")),
            "order_id",
            "full",
        )
    )
    status = (
        when(col("bronze_rows").isNull(), "missing_in_bronze")
        .when(col("in_extract").isNull(), when(col("in_period"), "missing_in_extract"))
        .when(~col("matches"), "different")
    )
    differing_columns = (
        when(col("in_extract") & ~col(f"{name}_agrees"), name)
        for name in ORDER_VALUE_COLUMNS
    )
    return orders.select(
        "order_id",
        status.alias("status"),
        or_zero(col("bronze_rows")).alias("bronze_rows"),
        array_compact(array(*differing_columns)).alias("differing_columns"),
    ).filter(col("status").isNotNull())
