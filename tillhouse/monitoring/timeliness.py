"""Measure late-arriving sales and their impact on previously published figures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    last_day,
    lit,
    sequence,
    size,
    sort_array,
    weekday,
    when,
)

from tillhouse.functions.dates import days_between, month_start, try_parse_date
from tillhouse.functions.money import safe_divide, sum_where
from tillhouse.functions.sales import arrival_day, revenue_where
from tillhouse.operators.skew import lookup_join
from tillhouse.silver.cleaning import dated_sales, typed_sales
from tillhouse.silver.corrections import is_delete, get_latest_changes
from tillhouse.sources.scratch import materialize

# Each nightly delivery contains the previous day's sales.
NORMAL_LAG_DAYS = 1


def compute_arrival_lags(bronze: DataFrame) -> DataFrame:
    """Summarise the lag in days between order date and arrival, per arrival month.

    The 99th percentile is exact. It uses a histogram with one row per lag, whose size is bounded by the date range.
    """
    lag, row_count = col("lag"), col("count")
    month_window = Window.partitionBy("arrival_month")
    dated_count = F.sum(when(lag.isNotNull(), row_count))
    return (
        bronze.groupBy(
            month_start(arrival_day()).alias("arrival_month"),
            days_between(try_parse_date("order_date"), arrival_day()).alias("lag"),
        )
        .count()
        .withColumn(
            "covers_99",
            100 * dated_count.over(month_window.orderBy(lag))
            >= 99 * dated_count.over(month_window),
        )
        .groupBy("arrival_month")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_where(lag.isNull(), row_count).alias("undated_rows"),
            sum_where(lag > NORMAL_LAG_DAYS, row_count).alias("late_rows"),
            safe_divide(F.sum(lag * row_count), dated_count).alias("mean_lag"),
            F.min(when(col("covers_99"), lag)).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def check_daily_volumes(
    bronze: DataFrame, as_of: date | None = None, max_factor: int = 2
) -> DataFrame:
    """Return a row count and ``status`` for each day from the first delivery to the last, or to ``as_of`` if later.

    The baseline, ``usual_rows``, is the median for the same weekday over the previous four weeks. The status
    is ``missing`` for a day with no rows, ``no_history`` in the first four weeks, ``low`` or ``high`` if the
    count differs from the baseline by more than a factor of ``max_factor``, and ``ok`` otherwise.
    """
    day = col("arrival_day")
    row_count = col("row_count")
    baseline = col("usual_rows")
    daily_counts = materialize(
        bronze.groupBy(arrival_day().alias("arrival_day")).agg(
            count("*").alias("row_count")
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min(day), greatest(F.max(day), lit(as_of))).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("arrival_day"))
    baseline_window = Window.partitionBy(weekday(day)).orderBy(day).rowsBetween(-4, -1)
    prior_counts = sort_array(collect_list(row_count).over(baseline_window))
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_history")
        .when(row_count * max_factor < baseline, "low")
        .when(row_count > baseline * max_factor, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, "arrival_day", "left")
        .fillna(0)
        .withColumn(
            "usual_rows",
            when(size(prior_counts) == 4, (prior_counts[1] + prior_counts[2]) / 2),
        )
        .withColumn("status", status)
    )


def compute_restated_revenue(bronze: DataFrame) -> DataFrame:
    """Return the revenue at month-end close and the revenue that arrived later, per city and month.

    A month closes at the start of the second day of the next month, after its final nightly delivery.
    """
    is_late = col("is_late")
    closed_revenue = revenue_where(~is_late)
    late_revenue = revenue_where(is_late)
    return (
        dated_sales(bronze)
        .withColumn(
            "is_late",
            days_between(last_day("order_date"), arrival_day()) > NORMAL_LAG_DAYS,
        )
        .groupBy("city", month_start("order_date").alias("order_month"))
        .agg(
            closed_revenue.double().alias("closed_revenue"),
            late_revenue.double().alias("late_revenue"),
            (closed_revenue + late_revenue).double().alias("final_revenue"),
            count_if(is_late).alias("late_sales"),
        )
        .withColumn(
            "late_share", safe_divide(col("late_revenue"), col("final_revenue"))
        )
    )


def corrected_revenue(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview revenue per city and month before and after the correction feed, without applying it.

    A correction removes all sales for its order and adds at most one replacement, which may be in another
    city or month. Sales without a valid date are grouped under a null month.
    """
    latest_changes = materialize(get_latest_changes(changes))
    originals = lookup_join(
        typed_sales(bronze),
        latest_changes.select("order_id", lit("removed").alias("fate")),
        "order_id",
    )
    replacements = typed_sales(latest_changes.filter(~is_delete())).withColumn(
        "fate", lit("added")
    )
    is_removed, is_added = (
        col("fate").eqNullSafe(status) for status in ("removed", "added")
    )
    unchanged_revenue, removed_revenue, added_revenue = map(
        revenue_where, (isnull("fate"), is_removed, is_added)
    )
    return (
        originals.unionByName(replacements, allowMissingColumns=True)
        .groupBy("city", month_start("order_date").alias("order_month"))
        .agg(
            count_if(is_removed).alias("removed_sales"),
            count_if(is_added).alias("added_sales"),
            (unchanged_revenue + removed_revenue).double().alias("original_revenue"),
            (unchanged_revenue + added_revenue).double().alias("corrected_revenue"),
            (added_revenue - removed_revenue).double().alias("revenue_change"),
        )
    )
