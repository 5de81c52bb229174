"""Product sales and pricing reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    first,
    lag,
    row_number,
    trunc,
    when,
    year,
)

from tillhouse.functions.money import Money, safe_divide
from tillhouse.functions.sales import sales_revenue
from tillhouse.operators.ordering import rank_by_amount
from tillhouse.operators.quantiles import interpolated_quantile, with_positions
from tillhouse.silver.cleaning import clean_sales, dated_sales

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def find_best_sellers(bronze: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue per city and quarter, breaking ties by name.

    The quarterly total is included as an extra row that sorts first. This lets Spark apply the
    per-group limit before the shuffle, which a window sum over all products would prevent.
    """
    group_cols = ["city", "quarter_start"]
    revenue = Money.of("revenue")
    products = (
        dated_sales(bronze)
        .dropna(subset=["city", "product"])
        .groupBy(
            "city", trunc("order_date", "quarter").alias("quarter_start"), "product"
        )
        .agg(sales_revenue().alias("revenue"), F.sum("quantity").alias("units"))
        .groupingSets([group_cols, [*group_cols, "product"]], *group_cols, "product")
        .agg(revenue.sum().alias("revenue"), F.sum("units").alias("units"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        revenue.sort_key().desc(), asc_nulls_first("product")
    )
    total_revenue = revenue.each(lambda term: first(term).over(rank_window))
    return (
        products.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .select(
            *group_cols,
            (col("place") - 1).cast("long").alias("product_rank"),
            "product",
            revenue.double().alias("revenue"),
            "units",
            revenue.share_of(total_revenue).alias("revenue_share"),
        )
        .filter(col("product_rank") > 0)
    )


def assign_abc_classes(bronze: DataFrame) -> DataFrame:
    """Classify products by descending revenue: A until the cumulative share reaches 80%, B until 95%, then C."""
    revenue = Money.of("revenue")
    running_total = Money.of("so_far")
    products = (
        clean_sales(bronze)
        .dropna(subset="product")
        .groupBy("product")
        .agg(sales_revenue().alias("revenue"))
    )
    ranked, _, total = rank_by_amount(products, "revenue", "product")
    is_a, is_b = (
        (running_total - revenue) * 100 < total * percent
        for percent in (CLASS_A_PERCENT, CLASS_B_PERCENT)
    )
    return ranked.select(
        "product",
        revenue.double().alias("revenue"),
        col("place").alias("revenue_rank"),
        running_total.share_of(total).alias("cumulative_share"),
        when(is_a, "A").when(is_b, "B").otherwise("C").alias("abc_class"),
    )


def compute_price_quartiles(bronze: DataFrame) -> DataFrame:
    """Compute exact unit price quartiles and the quantity-weighted mean price for each product."""
    price_histogram = (
        clean_sales(bronze)
        .groupBy("product", col("amount").alias("value"))
        .agg(count("*").alias("occurrences"), F.sum("quantity").alias("units"))
    )
    return (
        with_positions(price_histogram, ["product"])
        .groupBy("product")
        .agg(
            F.sum("occurrences").alias("sale_count"),
            F.min("value").alias("min_price"),
            interpolated_quantile(0.25).alias("q1_price"),
            interpolated_quantile(0.5).alias("median_price"),
            interpolated_quantile(0.75).alias("q3_price"),
            F.max("value").alias("max_price"),
            safe_divide(F.sum(col("value") * col("units")), F.sum("units")).alias(
                "weighted_price"
            ),
        )
    )


def compute_price_volume_bridge(bronze: DataFrame) -> DataFrame:
    """Split each product's revenue change between consecutive calendar years into volume and price effects.

    The volume effect is the change in units at the prior year's average price. The price effect is
    the remainder, so the two reconcile with the revenue change to the cent.
    """
    product_window = Window.partitionBy("product").orderBy("year")
    year_over_year = (
        dated_sales(bronze)
        .dropna(subset="product")
        .groupBy("product", year("order_date").cast("long").alias("year"))
        .agg(F.sum("quantity").alias("units"), sales_revenue().alias("revenue"))
        .withColumns(
            {
                f"prior_{name}": lag(name).over(product_window)
                for name in ("year", "units", "revenue")
            }
        )
        .filter(col("prior_year") == col("year") - 1)
    )
    revenue = Money.of("revenue")
    prior_revenue = Money.of("prior_revenue")
    prior_units = col("prior_units")
    volume_effect = (prior_revenue * (col("units") - prior_units)).divided_by(
        prior_units
    )
    return year_over_year.select(
        "product",
        "year",
        prior_units,
        "units",
        prior_revenue.double().alias("prior_revenue"),
        revenue.double().alias("revenue"),
        volume_effect.double().alias("volume_effect"),
        (revenue - prior_revenue - volume_effect).double().alias("price_effect"),
    )
