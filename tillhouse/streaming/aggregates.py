"""Streaming aggregations over Bronze rows. The state holds one row of exact sums per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    sequence,
    trunc,
)

from tillhouse.functions.sales import arrival_day, revenue_where
from tillhouse.quality.checks import (
    SINGLE_ROW_CHECKS,
    KnownNames,
    fails_any,
    flag_failures,
)
from tillhouse.silver import totals
from tillhouse.silver.cleaning import clean_sales, dated_sales
from tillhouse.streaming.sinks import StreamingJob, StreamTarget


def maintain_city_product_totals(
    bronze_df: DataFrame, target: StreamTarget
) -> StreamingJob:
    """Keep ``sales_aggregated`` equal to the batch totals of all sales received so far."""
    return target.keep_current(
        "sales_aggregated",
        totals.compute_exact_sums(clean_sales(bronze_df)),
        totals.present,
    )


def maintain_weekly_revenue(
    bronze_df: DataFrame, target: StreamTarget, days_to_close: int = 14
) -> StreamingJob:
    """Maintain ``weekly_revenue`` per city and append late-arriving sales to ``late_sales``.

    A week closes ``days_to_close`` days after its Monday. Lateness is based on each sale's ``ingested_at``
    rather than a watermark, so a replay produces the same results.
    """
    sales_df = dated_sales(bronze_df).withColumn(
        "week_start", trunc("order_date", "week")
    )
    is_late = datediff(arrival_day(), "week_start") >= days_to_close
    weekly_df = sales_df.groupBy("city", "week_start").agg(
        count_if(~is_late).alias("sale_count"),
        revenue_where(~is_late).double().alias("revenue"),
        count_if(is_late).alias("late_sales"),
        revenue_where(is_late).double().alias("late_revenue"),
    )
    weekly_job = target.keep_current("weekly_revenue", weekly_df, lambda df: df)
    late_sales_job = target.append("late_sales", sales_df.filter(is_late))
    return StreamingJob(
        [*weekly_job.queries, *late_sales_job.queries], weekly_job.result
    )


def monitor_quality(
    bronze_df: DataFrame,
    known_names: KnownNames,
    target: StreamTarget,
    window_days: int = 7,
    alert_threshold: float = 0.05,
) -> StreamingJob:
    """Track the invalid row rate in ``quality_windows``, over ``window_days``-day ingestion windows that slide daily.

    A row is invalid if it fails any check other than uniqueness. Rows are pre-aggregated by day, so only
    the daily counts are exploded into the overlapping windows.
    """
    daily_counts_df = (
        flag_failures(bronze_df, known_names, SINGLE_ROW_CHECKS)
        .groupBy(arrival_day().alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_if(fails_any(SINGLE_ROW_CHECKS)).alias("bad_rows"),
        )
    )

    def aggregate_windows(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.withColumn(
                "window_start",
                explode(sequence(date_sub("day", window_days - 1), "day")),
            )
            .groupBy("window_start")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("bad_rows").alias("bad_rows"),
            )
            .withColumn("bad_share", col("bad_rows") / col("row_count"))
            .withColumn("alert", col("bad_share") > alert_threshold)
        )

    return target.keep_current("quality_windows", daily_counts_df, aggregate_windows)
