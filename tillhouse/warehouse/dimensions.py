"""Dimension table builders.

Surrogate keys are consecutive from 1 in natural key order (nulls first, strings by code point), so a
rebuild from the same sales produces the same keys. Key assignment is distributed because the
cardinality of unvalidated names and of customers grows with the data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    date_sub,
    dayofmonth,
    explode,
    extract,
    lit,
    map_from_entries,
    month,
    quarter,
    sequence,
    struct,
    trunc,
    try_element_at,
    weekday,
    weekofyear,
    year,
)

from tillhouse.functions.dates import day_name
from tillhouse.functions.money import or_zero, sum_prices
from tillhouse.functions.sales import sales_revenue
from tillhouse.operators.ordering import with_dense_key
from tillhouse.silver.totals import compute_average_prices


def city_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per distinct city in ``sales``."""
    return with_dense_key(
        sales.select(col("city").alias("city_name")).distinct(),
        ["city_name"],
        "city_id",
    )


def product_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per distinct product in ``sales``, with its average price per transaction."""
    avg_price = sum_prices(col("amount")).divided_by(count("*")).double()
    products_df = sales.groupBy(col("product").alias("product_name")).agg(
        avg_price.alias("avg_price")
    )
    return with_dense_key(products_df, ["product_name"], "product_id")


def date_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per distinct date in ``sales``. ``order_date`` must already be a date column."""
    return with_date_parts(
        with_dense_key(sales.select("order_date").distinct(), ["order_date"], "date_id")
    )


def with_average_prices(products_df: DataFrame, sums_df: DataFrame) -> DataFrame:
    """Recompute each product's ``avg_price`` from exact sums. It is null for products with no remaining sales."""
    prices_df = compute_average_prices(sums_df)
    keys_df = products_df.select("product_id", "product_name")
    return keys_df.join(
        prices_df, keys_df.product_name.eqNullSafe(prices_df.product), "left"
    ).drop("product")


def with_date_parts(dates_df: DataFrame) -> DataFrame:
    """Add the year, month, day and weekday of ``order_date``."""
    date_col = col("order_date")
    return dates_df.select(
        "*",
        *_cast_to_long(
            year=year(date_col), month=month(date_col), day=dayofmonth(date_col)
        ),
        day_name(date_col).alias("day_of_week"),
    )


def build_customer_dimension(sales: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics per customer in typed ``sales``, with all guests grouped into one row."""
    customers_df = sales.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count("*").alias("sale_count"),
        sales_revenue().double().alias("revenue"),
    )
    return with_dense_key(customers_df, ["customer_id"], "customer_key")


def build_calendar_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per day of every year present in the dated ``sales``, with the daily sale count."""
    years_df = (
        sales.groupBy("order_date")
        .count()
        .groupBy(trunc("order_date", "year").alias("new_year"))
        .agg(
            map_from_entries(collect_list(struct("order_date", "count"))).alias(
                "sales_on"
            )
        )
    )
    year_end = date_sub(add_months("new_year", 12), 1)
    date_col = col("calendar_date")
    return years_df.withColumn(
        "calendar_date", explode(sequence("new_year", year_end))
    ).select(
        *_cast_to_long(
            date_key=year(date_col) * 10_000
            + month(date_col) * 100
            + dayofmonth(date_col)
        ),
        date_col,
        *_cast_to_long(
            year=year(date_col),
            quarter=quarter(date_col),
            month=month(date_col),
            day=dayofmonth(date_col),
        ),
        day_name(date_col).alias("day_of_week"),
        *_cast_to_long(
            iso_year=extract(lit("YEAROFWEEK"), date_col), iso_week=weekofyear(date_col)
        ),
        (weekday(date_col) >= 5).alias("is_weekend"),
        or_zero(try_element_at("sales_on", date_col)).alias("sale_count"),
    )


def _cast_to_long(**columns: Column) -> list[Column]:
    return [column.cast("long").alias(name) for name, column in columns.items()]


@dataclass(frozen=True)
class Dimension:
    """A dimension lookup: a sale's ``source`` column joins to the natural key ``member`` to get the surrogate ``key``."""

    table: str
    key: str
    member: str
    source: str
    build: Callable[[DataFrame], DataFrame]


STAR_DIMENSIONS = (
    Dimension("dim_city", "city_id", "city_name", "city", city_dimension),
    Dimension(
        "dim_product", "product_id", "product_name", "product", product_dimension
    ),
    Dimension("dim_date", "date_id", "order_date", "order_date", date_dimension),
)
