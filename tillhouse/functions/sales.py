"""Business rules for sales, defined as column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.money import (
    Money,
    finite_or_null,
    sale_value_as_double,
    sum_sale_values,
)

BULK_MIN_QUANTITY = 4
MEDIUM_MIN_QUANTITY = 2
ORDER_SIZES = ("single", "medium", "bulk")


def is_sale() -> Column:
    """Return true for rows with a finite, positive price and a positive quantity.

    Spark sorts NaN above infinity, so plain comparisons exclude it and can still be pushed down to the Parquet scan.
    """
    amount = col("amount")
    return (amount > 0) & (amount < float("inf")) & (col("quantity") > 0)


def total_value() -> Column:
    """Return unit price times quantity, rounded half up to cents."""
    return sale_value_as_double(col("amount"), col("quantity"))


def sales_revenue() -> Money:
    """Sum the sale values in a group."""
    return sum_sale_values(col("amount"), col("quantity"))


def revenue_where(condition: Column) -> Money:
    """Aggregate :func:`sales_revenue` over the rows that match ``condition``, returning zero if there are none."""
    return sum_sale_values(when(condition, col("amount")), col("quantity"))


def order_size() -> Column:
    """Classify an order as ``bulk``, ``medium`` or ``single`` by quantity."""
    quantity = col("quantity")
    return (
        when(quantity >= BULK_MIN_QUANTITY, "bulk")
        .when(quantity >= MEDIUM_MIN_QUANTITY, "medium")
        .otherwise("single")
    )


def arrival_day() -> Column:
    """Return the date on which a row was ingested into Bronze."""
    return col("ingested_at").cast("date")


def with_finite_amount(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null, since they represent missing values in raw data."""
    return df.withColumn("amount", finite_or_null(col("amount")))
