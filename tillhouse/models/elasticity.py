"""Price elasticity of demand, measured on units per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    ln,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
)

from tillhouse.monitoring.prices import sales_with_price_band, classify_price


def estimate_price_elasticity(
    bronze: DataFrame, known_products: DataFrame, min_sales: int = 30
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) per known product. The slope is the ``elasticity``.

    Prices outside the product's band are excluded as data entry errors. A product needs at least
    ``min_sales`` sales and non-zero variance in both price and quantity.
    """
    log_units = ln("quantity")
    log_price = ln("amount")
    return (
        sales_with_price_band(bronze, known_products)
        .filter(classify_price().isNull())
        .groupBy("product")
        .agg(
            count("*").alias("sale_count"),
            regr_slope(log_units, log_price).alias("elasticity"),
            regr_intercept(log_units, log_price).alias("intercept"),
            try_divide(
                F.pow(covar_pop(log_units, log_price), 2),
                var_pop(log_units) * var_pop(log_price),
            ).alias("r_squared"),
            (
                (F.min("amount") < F.max("amount"))
                & (F.min("quantity") < F.max("quantity"))
            ).alias("varies"),
        )
        .filter(col("varies") & (col("sale_count") >= min_sales))
        .drop("varies")
    )
