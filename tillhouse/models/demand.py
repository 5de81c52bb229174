"""Daily demand forecast per product.

Daily sales of a single product are too noisy to estimate seasonality, so it is pooled across products. The
forecast is the shop's recent sales level, times its weekday seasonality, times the product's recent share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
)

from tillhouse.functions.money import or_zero, sum_where
from tillhouse.silver.cleaning import dated_sales
from tillhouse.sources.scratch import materialize

BASELINE_DAYS = 28

_SHARE_HALF_LIFE_DAYS = 56
_PATTERN_HALF_LIFE_DAYS = 182


def forecast_demand(
    bronze: DataFrame,
    known_products: DataFrame,
    start_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast ``horizon_days`` from ``start_date`` for known products sold before it, using only earlier sales.

    Returns ``forecast_units`` alongside ``actual_units`` and ``baseline_units``, the daily mean of the
    last four weeks.
    """
    daily = materialize(
        dated_sales(bronze)
        .groupBy("product", col("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .join(known_products, "product", "semi")
    )
    history = daily.withColumn("age", datediff(lit(start_date), "day")).filter(
        col("age") > 0
    )
    rates = materialize(_estimate_product_rates(history))
    level = (
        rates.agg(try_divide(F.sum("baseline_units"), F.sum("rate"))).first()[0] or 0.0
    )
    seasonality = lit(_estimate_weekday_seasonality(history))[F.weekday("day")]

    forecast_dates = explode(
        sequence(lit(start_date), date_add(lit(start_date), horizon_days - 1))
    )
    actuals = daily.filter(col("day") >= start_date)
    return (
        rates.withColumn("day", forecast_dates)
        .join(actuals, ["product", "day"], "left")
        .select(
            "product",
            col("day").alias("forecast_date"),
            (col("rate") * level * seasonality).alias("forecast_units"),
            or_zero(col("units")).alias("actual_units"),
            "baseline_units",
        )
    )


def sum_squared_errors(forecast: DataFrame) -> Row:
    """Return the sum of squared errors for the ``forecast`` and the ``baseline``."""
    errors = (
        or_zero(F.sum(F.pow(col(f"{name}_units") - col("actual_units"), 2))).alias(name)
        for name in ("forecast", "baseline")
    )
    return forecast.agg(*errors).first()


def _sum_decayed_units(half_life_days: int) -> Column:
    return F.sum(col("units") * F.pow(0.5, col("age") / half_life_days))


def _estimate_product_rates(history: DataFrame) -> DataFrame:
    """Estimate a rate proportional to each product's recent daily units, excluding days before its first sale."""
    weight_since_launch = 1 - F.pow(0.5, F.max("age") / _SHARE_HALF_LIFE_DAYS)
    return history.groupBy("product").agg(
        (_sum_decayed_units(_SHARE_HALF_LIFE_DAYS) / weight_since_launch).alias("rate"),
        (sum_where(col("age") <= BASELINE_DAYS, col("units")) / BASELINE_DAYS).alias(
            "baseline_units"
        ),
    )


def _estimate_weekday_seasonality(history: DataFrame) -> list[float]:
    """Return seasonal factors for Monday to Sunday, normalised to a mean of 1."""
    units = dict(
        history.groupBy(F.weekday("day"))
        .agg(_sum_decayed_units(_PATTERN_HALF_LIFE_DAYS))
        .collect()
    )
    total = sum(units.values())
    return [
        7 * units.get(weekday, 0.0) / total if total else 1.0 for weekday in range(7)
    ]
