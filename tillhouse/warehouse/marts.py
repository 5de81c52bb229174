"""Summary tables for dashboards, built from the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.money import Money, sale_value, sum_sale_values
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.catalog import Namespace
from tillhouse.warehouse.star import FACT_TABLE

MONTHLY_CITY_TABLE = "monthly_city_sales"


def monthly_city_sales(models: Namespace) -> DataFrame:
    """Aggregate sales by city and month, with a price index relative to average product prices.

    ``price_index`` is actual revenue divided by the revenue of the same units at average prices, so
    it measures discounting regardless of product mix. Sales without a product have no average price and
    are excluded from the index only. Facts without a city or date are grouped under null.
    """
    facts_df = lookup_join(
        models.table(FACT_TABLE),
        models.table("dim_date").select("date_id", "year", "month"),
        "date_id",
    )
    facts_df = lookup_join(
        facts_df,
        models.table("dim_product").select("product_id", "avg_price"),
        "product_id",
    )
    facts_df = lookup_join(facts_df, models.table("dim_city"), "city_id")
    revenue = Money.of("revenue")
    has_product = col("avg_price").isNotNull()
    revenue_at_avg_price = sale_value(col("avg_price"), col("units"))
    return (
        facts_df.groupBy("year", "month", "city_name", "avg_price")
        .agg(
            count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            sum_sale_values(col("total_value")).alias("revenue"),
        )
        .groupBy("year", "month", "city_name")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("units").alias("units"),
            revenue.sum().double().alias("revenue"),
            revenue.when(has_product)
            .sum()
            .share_of(revenue_at_avg_price.sum())
            .alias("price_index"),
        )
    )
