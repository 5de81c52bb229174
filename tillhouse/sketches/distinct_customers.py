"""Distinct customer estimates from HyperLogLog sketches. Unlike counts, sketches can be merged into any subtotal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillhouse.functions.dates import month_start
from tillhouse.silver.cleaning import customer_sales

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_monthly_sketches(bronze: DataFrame) -> DataFrame:
    """Build a ``customers`` HLL sketch and an exact ``sale_count`` per city and month."""
    return (
        customer_sales(bronze)
        .filter(col("city").isNotNull())
        .groupBy("city", month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_customers_with_subtotals(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers by city and month, with subtotals and a grand total. Rolled-up columns are null."""
    customer_estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return sketches_df.cube("city", "order_month").agg(
        F.sum("sale_count").alias("sale_count"),
        customer_estimate.alias("approx_customers"),
    )
