"""Validate unit prices against each product's expected price band in the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.money import (
    divide_to_cents,
    exact,
    finite_or_null,
    exceeds_decimal_limit,
    sale_value,
    price_difference_value,
)
from tillhouse.functions.planning import evaluate_once
from tillhouse.operators.skew import lookup_join
from tillhouse.silver.cleaning import clean_sales


def sales_with_price_band(bronze: DataFrame, known_products: DataFrame) -> DataFrame:
    """Return cleaned sales of known products with their ``min_price`` and ``max_price`` (null if unbounded)."""
    bands = known_products.select(
        "product",
        *(finite_or_null(col(name)).alias(name) for name in ("min_price", "max_price"))
    )
    return lookup_join(clean_sales(bronze), bands, "product", "inner")


def classify_price(price_col: str = "amount") -> Column:
    """Return ``low`` or ``high`` for a price outside its band, otherwise null. Bounds are inclusive."""
    return when(col(price_col) < col("min_price"), "low").when(
        col(price_col) > col("max_price"), "high"
    )


def find_price_violations(bronze: DataFrame, known_products: DataFrame) -> DataFrame:
    """Return sales priced outside their band, with the violated ``price_limit`` and the resulting ``value_gap``."""
    price_limit = when(col("side") == "low", col("min_price")).otherwise(
        col("max_price")
    )
    return (
        sales_with_price_band(bronze, known_products)
        .withColumn("side", classify_price())
        .filter(col("side").isNotNull())
        .select(
            "order_id",
            "product",
            "amount",
            "quantity",
            "side",
            price_limit.alias("price_limit"),
        )
        .withColumn(
            "value_gap",
            price_difference_value(col("amount"), col("price_limit"), col("quantity")),
        )
    )


def find_decimal_shift_errors(
    bronze: DataFrame, known_products: DataFrame
) -> DataFrame:
    """Return sales priced outside their band whose price falls within it when multiplied or divided by ten.

    Each row includes that ``proposed_amount`` and the ``value_change`` from applying it.
    """
    amount = col("amount")
    quantity = col("quantity")
    proposed = col("proposed_amount")
    factor = lit(10)
    scaled_down = when(exceeds_decimal_limit(amount, factor), amount / 10).otherwise(
        divide_to_cents(exact(amount), factor).cast("double")
    )
    shifted_amount = when(
        col("side") == "low", sale_value(amount, factor).double()
    ).otherwise(scaled_down)
    value_change = (
        sale_value(proposed, quantity) - sale_value(amount, quantity)
    ).double()
    return (
        sales_with_price_band(bronze, known_products)
        .withColumn("side", classify_price())
        .filter(col("side").isNotNull())
        .withColumn("proposed_amount", evaluate_once(shifted_amount))
        .filter((proposed > 0) & classify_price("proposed_amount").isNull())
        .select(
            "order_id",
            "product",
            quantity,
            amount,
            proposed,
            value_change.alias("value_change"),
        )
    )
