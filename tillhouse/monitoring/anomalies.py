"""Anomaly detection for upstream changes and failures that row-level validation misses."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    least,
    lit,
    row_number,
    unix_date,
    upper,
    weekday,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import Money, or_zero
from tillhouse.functions.sales import sales_revenue
from tillhouse.silver.cleaning import dated_sales
from tillhouse.sources.scratch import materialize


def compute_product_mix_drift(bronze: DataFrame) -> DataFrame:
    """Compute product mix drift (total variation distance, 0 to 1) between consecutive months that both have sales."""
    counts = materialize(
        dated_sales(bronze)
        .groupBy(month_start("order_date").alias("order_month"), "product")
        .count()
    )
    # One row per month, so this is small enough to broadcast.
    monthly_totals = broadcast(
        counts.groupBy("order_month").agg(F.sum("count").alias("month_count"))
    )
    shares = counts.join(monthly_totals, "order_month").withColumn(
        "share", col("count") / col("month_count")
    )
    share = col("share")
    prior_share = col("prior_share")
    next_month = add_months("order_month", 1)
    prior_shares = shares.select(
        next_month.alias("order_month"), "product", share.alias("prior_share")
    )
    return (
        shares.unionByName(prior_shares, allowMissingColumns=True)
        .groupBy("order_month", "product")
        .agg(*(F.max(name).alias(name) for name in ("count", "share", "prior_share")))
        .groupBy("order_month")
        .agg(
            F.sum("count").alias("sale_count"),
            least(
                F.sum(F.abs(or_zero(share) - or_zero(prior_share))) / 2, lit(1.0)
            ).alias("drift"),
            count_if(prior_share.isNull()).alias("new_products"),
            count_if(share.isNull()).alias("vanished_products"),
            ((count(share) > 0) & (count(prior_share) > 0)).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def find_reporting_gaps(
    bronze: DataFrame, known_cities: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` without sales in each known city, within the overall sales date range."""
    day = col("day")
    sales = dated_sales(bronze).select(
        col("city").alias("city_key"), unix_date("order_date").alias("day")
    )
    active_days = materialize(sales.distinct())
    start_sentinel, end_sentinel = active_days.agg(
        F.min(day) - 1, F.max(day) + 1
    ).first()

    # Sentinel days on either side of the range let leading and trailing gaps be detected like any other.
    cities = known_cities.select("city", upper("city").alias("city_key"))
    city_days = cities.join(active_days, "city_key").unionByName(
        cities.withColumn("day", lit(end_sentinel).cast("int"))
    )
    previous_day = coalesce(
        lag(day).over(Window.partitionBy("city").orderBy(day)), lit(start_sentinel)
    )
    return city_days.select(
        "city",
        date_from_unix_date(previous_day + 1).alias("gap_start"),
        date_from_unix_date(day - 1).alias("gap_end"),
        (day - previous_day - 1).cast("long").alias("gap_days"),
    ).filter(col("gap_days") >= min_days)


def detect_revenue_anomalies(
    bronze: DataFrame, min_days: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Return the days on which a city's revenue is more than ``mad_threshold`` MADs from its median for that weekday.

    The median and median absolute deviation (MAD) are robust, so outliers cannot mask themselves. City and
    weekday groups with fewer than ``min_days`` observations or a zero MAD are skipped as uninformative.
    """
    weekday_window = Window.partitionBy("city", "weekday")
    daily = (
        dated_sales(bronze)
        .filter(col("city").isNotNull())
        .groupBy("city", "order_date")
        .agg(sales_revenue().alias("revenue"))
        .withColumn("weekday", weekday("order_date"))
        .withColumn("days", count("*").over(weekday_window))
    )
    residual = Money.of("revenue") - Money.of("usual_revenue")
    mad = Money.of("spread")
    daily = _with_median(daily, weekday_window, "revenue", "usual_revenue").select(
        "*", abs(residual).alias("deviation")
    )
    return (
        _with_median(daily, weekday_window, "deviation", "spread")
        .filter(
            (col("days") >= min_days)
            & (mad.double() > 0)
            & (mad * mad_threshold < Money.of("deviation"))
        )
        .select(
            "city",
            "order_date",
            *(
                Money.of(name).double().alias(name)
                for name in ("revenue", "usual_revenue", "spread")
            ),
            residual.share_of(mad).alias("score"),
        )
    )


def _with_median(
    df: DataFrame, window: WindowSpec, input_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of a money column over ``window``. Partition size is bounded by the number of dates."""
    amount = Money.of(input_col)
    from_middle = (
        2 * row_number().over(window.orderBy(amount.sort_key()))
        - count("*").over(window)
        - 1
    )
    median = amount.when(F.abs("from_middle") <= 1).each(
        lambda term: avg(term).over(window)
    )
    return df.withColumn("from_middle", from_middle).select(
        *df.columns, median.alias(output_col)
    )
