"""Totals by city and product.

Totals are stored as exact sums that can be added and subtracted, and are only rounded for presentation.
This lets the batch, incremental and streaming jobs share one definition and agree to the cent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, negative, when

from tillhouse.functions.money import Money, exceeds_decimal_limit, sum_prices
from tillhouse.functions.sales import sales_revenue

_GROUP_KEYS = ("city", "product")
_AMOUNT_COLUMNS = ("revenue", "price_sum")
_COUNT_COLUMNS = ("total_quantity", "order_count", "sale_count")


def compute_exact_sums(clean_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate clean sales into additive measures per city and product. Null keys form their own groups."""
    return clean_df.groupBy(*_GROUP_KEYS, *extra_keys).agg(
        sales_revenue().alias("revenue"),
        sum_prices(col("amount")).alias("price_sum"),
        F.sum("quantity").alias("total_quantity"),
        count("order_id").alias("order_count"),
        count("*").alias("sale_count"),
    )


def compute_incremental_sums(clean_df: DataFrame) -> DataFrame:
    """Compute exact sums, grouping sales over the decimal limit separately so they can be retracted losslessly."""
    amount = col("amount")
    quantity = col("quantity")
    return compute_exact_sums(
        clean_df,
        when(
            exceeds_decimal_limit(amount, quantity), concat_ws(" x ", amount, quantity)
        ).alias("huge_sale"),
    )


def update_incremental_sums(
    sums: DataFrame, added_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Apply added and removed clean sales to the incremental ``sums``."""
    retractions_df = compute_incremental_sums(removed_df).withColumns(
        {name: Money.of(name).each(negative).alias(name) for name in _AMOUNT_COLUMNS}
        | {name: negative(name) for name in _COUNT_COLUMNS}
    )
    return _merge_sums(
        sums.unionByName(compute_incremental_sums(added_df)).unionByName(
            retractions_df
        ),
        *_GROUP_KEYS,
        "huge_sale"
    )


def present(sums: DataFrame) -> DataFrame:
    """Convert sums to the published totals. ``avg_price`` is the mean price per transaction, not revenue per unit."""
    revenue = Money.of("revenue").double().alias("total_revenue")
    return sums.select(
        *_GROUP_KEYS, revenue, _average_price(), "total_quantity", "order_count"
    )


def finalise_incremental_sums(sums: DataFrame) -> DataFrame:
    return present(_merge_sums(sums, *_GROUP_KEYS))


def compute_average_prices(sums: DataFrame) -> DataFrame:
    """Return the ``avg_price`` of each ``product`` across all cities."""
    return _merge_sums(sums, "product").select("product", _average_price())


def compute_city_product_totals(clean_df: DataFrame) -> DataFrame:
    """Compute revenue, average price, units and orders per city and product. The order count excludes null ids."""
    return present(compute_exact_sums(clean_df))


def _average_price() -> Column:
    return (
        Money.of("price_sum").divided_by(col("sale_count")).double().alias("avg_price")
    )


def _merge_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate exact sums by ``keys``, dropping groups with no remaining sales."""
    amounts = (Money.of(name).sum().alias(name) for name in _AMOUNT_COLUMNS)
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return sums.groupBy(*keys).agg(*amounts, *counts).filter(col("sale_count") > 0)
