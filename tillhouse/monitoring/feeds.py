"""Quality reports for the order system's two feeds: revenue overcounted by resends, and invalid change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import Money
from tillhouse.functions.sales import is_sale, sales_revenue, with_finite_amount
from tillhouse.operators.ordering import OrderedGroups
from tillhouse.operators.skew import lookup_join
from tillhouse.quality.checks import find_duplicate_values
from tillhouse.silver.cleaning import typed_sales
from tillhouse.silver.corrections import CHANGE_ORDER
from tillhouse.silver.latest import get_latest_rows
from tillhouse.silver.versions import order_state
from tillhouse.sources.scratch import materialize


def overcounted_revenue(bronze: DataFrame) -> DataFrame:
    """Return Silver's reported revenue per city and month, and the portion that comes from superseded sales.

    Silver keeps every copy of a resent or amended order. Only orders with duplicate IDs go through
    deduplication, so for all other orders only the ID is shuffled.
    """

    def aggregate_by_month(df: DataFrame, weight: int) -> DataFrame:
        grouped = typed_sales(df).groupBy(
            "city", month_start("order_date").alias("order_month")
        )
        return grouped.agg(
            count("*").alias("sales"),
            sales_revenue().alias("revenue"),
            lit(weight).alias("weight"),
        )

    sales = bronze.filter(is_sale())
    duplicate_ids = materialize(
        find_duplicate_values(sales, "order_id").select("order_id")
    )
    duplicates = materialize(lookup_join(sales, duplicate_ids, "order_id", "semi"))
    # The overcount is the total of all duplicate rows minus the latest row of each order.
    weight = col("weight")
    revenue = Money.of("revenue")
    reported = revenue.when(weight == 0).sum()
    overcounted = (revenue.when(weight != 0) * weight).sum()
    return (
        aggregate_by_month(sales, weight=0)
        .unionByName(aggregate_by_month(duplicates, weight=1))
        .unionByName(aggregate_by_month(get_latest_rows(duplicates), weight=-1))
        .groupBy("city", "order_month")
        .agg(
            reported.double().alias("reported_revenue"),
            F.sum(weight * col("sales")).alias("superseded_sales"),
            overcounted.double().alias("overcounted_revenue"),
            overcounted.share_of(reported).alias("overcounted_share"),
        )
    )


def audit_change_feed(changes: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count distinct ``changes`` and their ``deliveries`` per month, change type and ``finding``.

    An insert for an existing order is flagged ``already_exists``. Other changes can be flagged
    ``unknown_order``, ``deleted_order``, or ``no_effect`` if they repeat the previous change. The rest
    are ``ok``. Before its first change, an order is considered to exist if it appears anywhere in Bronze.
    """
    order_history = OrderedGroups(["order_id"], CHANGE_ORDER)
    distinct_changes = materialize(
        with_finite_amount(changes)
        .groupBy(*changes.columns)
        .agg(count("*").alias("deliveries"))
        .select(
            "order_id",
            *CHANGE_ORDER,
            "change_type",
            "deliveries",
            order_state().alias("state")
        )
    )
    changed_orders = distinct_changes.select("order_id").distinct()
    existing_orders = changed_orders.join(
        bronze.select("order_id").distinct(), "order_id", "semi"
    )
    flagged = lookup_join(
        distinct_changes,
        materialize(existing_orders).withColumn("in_bronze", lit(True)),
        "order_id",
    )

    # Wrap the state in a struct to distinguish an order's first change from one that follows a delete.
    transitions = order_history.with_previous(
        order_history.split(flagged.withColumn("step", struct("state"))),
        "step",
        "previous",
    )
    is_first = isnull("previous")
    previous_state = col("previous.state")
    order_exists = when(is_first, isnotnull("in_bronze")).otherwise(
        previous_state.isNotNull()
    )
    finding = (
        when(
            col("change_type") == "insert",
            when(order_exists, "already_exists").otherwise("ok"),
        )
        .when(~order_exists, when(is_first, "unknown_order").otherwise("deleted_order"))
        .when(col("state") == previous_state, "no_effect")
        .otherwise("ok")
    )
    month = month_start(col("changed_at").cast("date")).alias("change_month")
    return transitions.groupBy(month, "change_type", finding.alias("finding")).agg(
        count("*").alias("changes"), F.sum("deliveries").alias("deliveries")
    )
