"""Revenue reports by location and time period.

Rows are aggregated to a daily or monthly grain before any window function runs. This bounds window
partitions by the date range, regardless of skew in cities or customers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    upper,
    when,
    year,
)

from tillhouse.functions.bits import single_bit
from tillhouse.functions.dates import day_name, month_index, month_start
from tillhouse.functions.money import Money, or_zero, safe_divide, sum_where
from tillhouse.functions.sales import ORDER_SIZES, sales_revenue
from tillhouse.operators.skew import lookup_join, reduce_by_key
from tillhouse.silver.cleaning import clean_sales, dated_sales, typed_sales
from tillhouse.sources.scratch import materialize

_ACTIVE_WINDOW_DAYS = 28
_CUBE_LEVELS = {"year": 4, "city": 2, "product": 1}


def revenue_cube(bronze: DataFrame) -> DataFrame:
    """Build a cube of sales totals over year, city and product, with exact distinct customer counts.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (year 4, city 2, product 1), which
    distinguishes a subtotal from a group with a null key. Sums roll up from the finest grain. Distinct
    counts are not additive, so customers are encoded in bitmap words of 64 consecutive ids and
    deduplicated by bitwise OR. Bronze is read once, and each sale is shuffled once, to the task that
    counts its word at every rollup level.
    """
    dims = list(_CUBE_LEVELS)
    sales_with_year = typed_sales(bronze).withColumn(
        "year", year("order_date").cast("long")
    )
    sales = materialize(
        sales_with_year.select(*dims, "customer_id", "amount", "quantity")
    )
    buyers = sales.dropna(subset="customer_id").select(
        *dims,
        shiftright("customer_id", 6).alias("word_no"),
        col("customer_id").bitwiseAND(63).alias("bit_no"),
    )
    customer_counts = (
        reduce_by_key(
            buyers,
            ["word_no"],
            _customers_by_bitmap_word,
            groups_per_row=2 ** len(dims),
        )
        .groupBy("rollup_level", *dims)
        .agg(F.sum("customers").alias("customers"))
    )
    sums = [
        Money.of("revenue").sum().alias("revenue"),
        *(F.sum(name).alias(name) for name in ("units", "sale_count")),
    ]
    return (
        sales.groupBy(*dims)
        .agg(
            sales_revenue().alias("revenue"),
            F.sum("quantity").alias("units"),
            count("*").alias("sale_count"),
        )
        .cube(*dims)
        .agg(grouping_id().alias("rollup_level"), *sums)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("rollup_level", *dims)
        .agg(*sums, or_zero(F.sum("customers")).alias("customers"))
        .withColumn("revenue", Money.of("revenue").double())
    )


def _customers_by_bitmap_word(buyers: DataFrame) -> DataFrame:
    """Count distinct customers per bitmap word and cube group.

    Unlike grouping sets, ``explode`` lets Spark see that the rows are still partitioned by ``word_no``.
    """
    level = col("rollup_level")
    levels = lit(list(range(2 ** len(_CUBE_LEVELS)))).cast("array<bigint>")
    return (
        buyers.withColumn("rollup_level", explode(levels))
        .withColumns(
            {
                name: when(level.bitwiseAND(bit) == 0, col(name))
                for name, bit in _CUBE_LEVELS.items()
            }
        )
        .groupBy("word_no", "rollup_level", *_CUBE_LEVELS)
        .agg(bit_count(bit_or(single_bit(col("bit_no")))).alias("customers"))
    )


def compute_monthly_growth(bronze: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per city. A missing prior month counts as zero."""
    month_window = Window.partitionBy("city").orderBy(month_index("order_month"))
    revenue = Money.of("revenue")
    prior_month, prior_year = (
        revenue.sum(over=month_window.rangeBetween(-offset, -offset))
        for offset in (1, 12)
    )
    return (
        dated_sales(bronze)
        .groupBy("city", month_start("order_date").alias("order_month"))
        .agg(sales_revenue().alias("revenue"))
        .select(
            "city",
            "order_month",
            revenue.double().alias("revenue"),
            prior_month.double().alias("prior_month_revenue"),
            prior_year.double().alias("prior_year_revenue"),
            (revenue - prior_month).share_of(prior_month).alias("month_growth"),
            (revenue - prior_year).share_of(prior_year).alias("year_growth"),
        )
    )


def compute_moving_totals(bronze: DataFrame) -> DataFrame:
    """Compute rolling revenue and exact active customer counts for every day from each city's first sale to its last.

    To avoid exploding each customer into 28 windows, a purchase increments a running count and
    decrements it 28 days later or at the customer's next purchase, whichever comes first.
    """
    day = col("order_date")
    revenue = Money.of("revenue")
    next_purchase_day = lead(day).over(
        Window.partitionBy("city", "customer_id").orderBy(day)
    )
    daily_purchases = (
        dated_sales(bronze)
        .filter(col("city").isNotNull())
        .groupBy("city", "customer_id", day)
        .agg(sales_revenue().alias("revenue"))
        .withColumn(
            "counts_until", least(next_purchase_day, date_add(day, _ACTIVE_WINDOW_DAYS))
        )
    )
    active_delta = col("customer_id").isNotNull().cast("long")
    purchase_event = struct(
        day.alias("event_day"), "revenue", active_delta.alias("joined")
    )
    null_revenue = lit(None).alias("revenue")
    expiry_event = struct(
        col("counts_until").alias("event_day"),
        null_revenue,
        (-active_delta).alias("joined"),
    )
    events = (
        daily_purchases.select("city", inline(array(purchase_event, expiry_event)))
        .groupBy("city", "event_day")
        .agg(revenue.each(F.sum).alias("revenue"), F.sum("joined").alias("joined"))
    )

    city_window = Window.partitionBy("city")
    event_day = col("event_day")
    last_sale_day = F.max(when(revenue.exact.isNotNull(), event_day)).over(city_window)
    next_event_day = lead(event_day).over(city_window.orderBy(event_day))
    daily_series = (
        events.withColumn(
            "quiet_until", least(date_sub(next_event_day, 1), last_sale_day)
        )
        .filter(event_day <= col("quiet_until"))
        .withColumn("order_date", explode(sequence(event_day, "quiet_until")))
        .select(
            "city",
            day,
            *(
                when(day == event_day, col(name)).alias(name)
                for name in ("revenue", "joined")
            ),
        )
    )
    day_window = city_window.orderBy(day)
    return daily_series.select(
        "city",
        day,
        or_zero(revenue.double()).alias("revenue"),
        revenue.sum(over=day_window.rowsBetween(-6, 0)).double().alias("revenue_7d"),
        revenue.sum(over=day_window.rowsBetween(-27, 0)).double().alias("revenue_28d"),
        revenue.sum(over=Window.partitionBy("city", year(day)).orderBy(day))
        .double()
        .alias("revenue_ytd"),
        F.sum("joined").over(day_window).alias("customers_28d"),
    )


def compute_weekday_size_mix(bronze: DataFrame) -> DataFrame:
    """Compute the count and revenue of single, medium and bulk sales per city and day of week."""
    size_conditions = {size: col("order_size") == size for size in ORDER_SIZES}
    return (
        dated_sales(bronze)
        .groupBy("city", day_name("order_date").alias("day_of_week"), "order_size")
        .agg(count("*").alias("sales"), sales_revenue().alias("revenue"))
        .groupBy("city", "day_of_week")
        .agg(
            *(
                sum_where(cond, col("sales")).alias(f"{size}_sales")
                for size, cond in size_conditions.items()
            ),
            *(
                Money.of("revenue").when(cond).sum().double().alias(f"{size}_revenue")
                for size, cond in size_conditions.items()
            ),
        )
    )


def compute_category_mix_by_province(
    bronze: DataFrame, known_cities: DataFrame, known_products: DataFrame
) -> DataFrame:
    """Compute each category's share of revenue per province.

    A ``mix_index`` above 1 means the category's share in the province exceeds its overall share.
    Sales with an unmatched city or product are grouped under a null province or category.
    """
    province_lookup = known_cities.groupBy(upper("city").alias("city")).agg(
        F.min("province").alias("province")
    )
    sales = lookup_join(clean_sales(bronze), province_lookup, "city")
    sales = lookup_join(sales, known_products.select("product", "category"), "product")
    subtotals = materialize(
        sales.groupBy("province", "category").agg(sales_revenue().alias("revenue"))
    )

    revenue = Money.of("revenue")
    total_revenue = Money.from_terms(
        *subtotals.agg(revenue.sum().alias("total")).first().total
    )
    province_share = revenue.share_of(revenue.sum(over=Window.partitionBy("province")))
    category_share = revenue.sum(over=Window.partitionBy("category")).share_of(
        total_revenue
    )
    return subtotals.select(
        "province",
        "category",
        revenue.double().alias("revenue"),
        province_share.alias("province_share"),
        safe_divide(province_share, category_share).alias("mix_index"),
    )
