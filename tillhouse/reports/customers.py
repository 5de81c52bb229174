"""Customer reports: RFM scores, cohort retention, lifecycle, purchase gaps and revenue deciles.

Sales are aggregated to one row per customer and day or month before any window function runs. This bounds
window partitions by the date range and avoids skew, even if a marketplace account has a third of all sales.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    first,
    floor,
    lag,
    lit,
    median,
    sequence,
    struct,
    unix_date,
)

from tillhouse.functions.dates import days_between, month_index, month_start
from tillhouse.functions.money import Money, or_zero, safe_divide
from tillhouse.functions.sales import sales_revenue
from tillhouse.operators.ordering import rank_by_amount
from tillhouse.operators.quantiles import value_at, with_positions
from tillhouse.silver.cleaning import clean_sales, customer_sales
from tillhouse.sources.scratch import materialize

_TOP_SCORE = 5


def with_recency(customers: DataFrame, output_col: str) -> DataFrame:
    """Materialize ``customers`` and replace ``last_day`` with the days from it to the latest ``last_day`` overall."""
    customers = materialize(customers)
    as_of_date = date_from_unix_date(
        lit(customers.agg(F.max(unix_date("last_day"))).first()[0])
    )
    return customers.withColumn(output_col, days_between("last_day", as_of_date)).drop(
        "last_day"
    )


def compute_rfm_scores(bronze: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by the share of customers ranked lower.

    A customer outranks k fifths of all customers exactly when they exceed the k-th quintile boundary.
    Four cut points per metric are therefore enough, which avoids a global sort of the customers.
    """
    customer_metrics = (
        customer_sales(bronze)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            count_distinct("order_date").alias("frequency"),
            sales_revenue().alias("monetary"),
        )
    )
    customers = with_recency(customer_metrics, "recency_days")
    monetary = Money.of("monetary")
    sort_keys = {
        "r_score": Money.from_terms(-col("recency_days")).sort_key(),
        "f_score": Money.from_terms(col("frequency")).sort_key(),
        "m_score": monetary.sort_key(),
    }
    histogram = (
        customers.unpivot(
            [], [key.alias(name) for name, key in sort_keys.items()], "score", "value"
        )
        .groupBy("score", "value")
        .agg(count("*").alias("occurrences"))
    )
    quintile_positions = (
        ceil(col("group_size") * quintile / _TOP_SCORE)
        for quintile in range(1, _TOP_SCORE)
    )
    ranked_histogram = with_positions(histogram, ["score"])
    cut_points = dict(
        ranked_histogram.groupBy("score")
        .agg(array(*map(value_at, quintile_positions)))
        .collect()
    )

    def build_score(name: str) -> Column:
        key_type = histogram.schema["value"].dataType
        cuts = (
            struct(*map(lit, cut)).cast(key_type) for cut in cut_points.get(name, ())
        )
        return reduce(
            add,
            ((sort_keys[name] > cut).cast("long") for cut in cuts),
            lit(1).cast("long"),
        ).alias(name)

    monetary_value = monetary.double().alias("monetary")
    return customers.select(
        "customer_id",
        "recency_days",
        "frequency",
        monetary_value,
        *map(build_score, sort_keys)
    )


def compute_cohort_retention(bronze: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = month_index("order_month") - month_index("cohort_month")
    return (
        customer_sales(bronze)
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(sales_revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            Money.of("revenue").sum().double().alias("revenue"),
        )
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def compute_monthly_lifecycle(bronze: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, including months with no sales."""
    month = col("order_month")
    previous_month = col("previous_month")
    monthly_counts = materialize(
        customer_sales(bronze)
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
        .withColumn(
            "previous_month",
            lag(month).over(Window.partitionBy("customer_id").orderBy(month)),
        )
        .groupBy(month)
        .agg(
            count("*").alias("active_customers"),
            count_if(previous_month.isNull()).alias("new_customers"),
            count_if(previous_month == add_months(month, -1)).alias(
                "retained_customers"
            ),
            count_if(previous_month < add_months(month, -1)).alias(
                "reactivated_customers"
            ),
        )
    )
    month_range = monthly_counts.agg(
        F.min(month).alias("first"), F.max(month).alias("last")
    )
    month_spine = month_range.withColumn(
        "months_in",
        explode(sequence(lit(0), month_index("last") - month_index("first"))),
    ).select(add_months("first", col("months_in").cast("int")).alias("order_month"))
    prior_counts = monthly_counts.select(add_months(month, 1), "active_customers").toDF(
        "order_month", "active_before"
    )
    return (
        month_spine.join(monthly_counts, "order_month", "left")
        .fillna(0)
        .join(prior_counts, "order_month", "left")
        .withColumn(
            "lapsed_customers",
            or_zero(col("active_before")) - col("retained_customers"),
        )
        .drop("active_before")
    )


def compute_purchase_gaps(bronze: DataFrame) -> DataFrame:
    """Summarise the days between purchases for each repeat customer.

    A customer is ``overdue`` when the time since their last purchase exceeds their longest gap.
    """
    previous_day = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_stats = (
        customer_sales(bronze)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", days_between(previous_day, "order_date"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("order_date").alias("last_day"),
        )
    )
    repeat_customers = with_recency(gap_stats, "silent_days").filter(
        col("purchase_days") >= 2
    )
    return repeat_customers.withColumn(
        "overdue", col("silent_days") > col("longest_gap")
    )


def compute_revenue_deciles(bronze: DataFrame) -> DataFrame:
    """Group customers into deciles by descending revenue and compute each decile's cumulative revenue share."""
    revenue = Money.of("revenue")
    sales = clean_sales(bronze).dropna(subset="customer_id")
    customers = sales.groupBy("customer_id").agg(sales_revenue().alias("revenue"))
    ranked, customer_count, total_revenue = rank_by_amount(
        customers, "revenue", "customer_id"
    )
    decile = 1 + floor(safe_divide(10 * (col("place") - 1), lit(customer_count)))
    return ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("customers"),
        revenue.sum().double().alias("revenue"),
        F.min(revenue.double()).alias("min_revenue"),
        F.max(revenue.double()).alias("max_revenue"),
        F.max(Money.of("so_far").share_of(total_revenue)).alias("cumulative_share"),
    )
