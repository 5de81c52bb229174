"""Market basket analysis. A basket is the set of products one customer bought on one day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, struct

from tillhouse.functions.money import safe_divide
from tillhouse.operators.itemsets import find_frequent_itemsets, count_item_pairs
from tillhouse.operators.skew import lookup_join
from tillhouse.silver.cleaning import customer_sales
from tillhouse.sources.scratch import materialize

MIN_BASKETS = 3


def build_basket_entries(bronze: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized DataFrame of distinct (``basket``, ``item``) rows and the total basket count."""
    sales = (
        customer_sales(bronze)
        .dropna(subset="product")
        .select("customer_id", "order_date", "product")
        .distinct()
    )
    basket_key = struct("customer_id", "order_date").alias("basket")
    basket_items = materialize(sales.select(basket_key, col("product").alias("item")))
    return basket_items, basket_items.select("basket.*").distinct().count()


def compute_pair_affinity(
    bronze: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute confidence in both directions and lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    basket_items, total_baskets = build_basket_entries(bronze)
    item_counts = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    frequent_basket_items = lookup_join(
        basket_items, item_counts.select("item"), "item", "semi"
    )
    pairs = materialize(
        count_item_pairs(frequent_basket_items).filter(col("baskets") >= min_baskets)
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"holding_{side}"), f"item_{side}"
        )
    pair_count = col("baskets")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("pair_baskets"),
        (pair_count / col("holding_a")).alias("confidence_a_to_b"),
        (pair_count / col("holding_b")).alias("confidence_b_to_a"),
        (
            pair_count.cast("double")
            * total_baskets
            / col("holding_a")
            / col("holding_b")
        ).alias("lift"),
    )


def find_product_bundles(
    bronze: DataFrame,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` products that meet both ``min_baskets`` and ``min_support``."""
    basket_items, total_baskets = build_basket_entries(bronze)
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(total_baskets * min_support)), max_size
    ).select(
        col("items").alias("products"),
        size("items").cast("long").alias("set_size"),
        "baskets",
        safe_divide(col("baskets"), lit(total_baskets)).alias("support"),
    )
