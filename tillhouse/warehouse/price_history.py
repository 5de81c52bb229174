"""Product price history (SCD Type 2), for analyses that need more than a single average price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import or_zero
from tillhouse.operators.ordering import with_dense_key
from tillhouse.operators.quantiles import value_at, with_positions
from tillhouse.operators.skew import lookup_join


def build_price_history(
    sales: DataFrame, known_products: DataFrame, change_threshold: float = 0.05
) -> DataFrame:
    """Return one row per known product and stable-price period in the dated ``sales``.

    The monthly price is the lower median, which is robust to mistyped prices. A new version starts when its
    relative change from the current version's ``opening_price`` exceeds ``change_threshold``, so gradual
    drift also creates versions. Each version is valid until the next one starts.
    """
    group_keys = ["product", "order_month"]
    histogram_df = (
        lookup_join(sales, known_products.select("product"), "product", "semi")
        .groupBy(
            "product",
            month_start("order_date").alias("order_month"),
            col("amount").alias("value"),
        )
        .agg(count("*").alias("occurrences"))
    )
    monthly_prices_df = (
        with_positions(histogram_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            value_at(ceil(col("group_size") / 2)).alias("price"),
            F.sum("occurrences").alias("sale_count"),
        )
    )

    def assign_version(acc: Column, month: Column) -> Column:
        current_version = try_element_at(acc, lit(-1))
        is_stable = (
            F.abs(month.price - current_version.price)
            <= change_threshold * current_version.price
        )
        next_version = struct(
            (or_zero(current_version.version_no) + 1).alias("version_no"),
            month.price.alias("price"),
        )
        return array_append(
            acc, when(is_stable, current_version).otherwise(next_version)
        )

    # The collected arrays stay small: each product now has at most one row per month.
    history = sort_array(
        collect_list(struct("order_month", "price", "sale_count"))
    ).alias("history")
    monthly_versions = aggregate(
        "history",
        array().cast("array<struct<version_no: bigint, price: double>>"),
        assign_version,
    )
    versions_df = (
        monthly_prices_df.groupBy("product")
        .agg(history)
        .select(
            "product", inline(arrays_zip("history", monthly_versions.alias("opening")))
        )
        .select("product", "history.*", "opening.version_no")
        .groupBy("product", "version_no")
        .agg(
            F.min("order_month").alias("valid_from"),
            min_by("price", "order_month").alias("opening_price"),
            F.sum("sale_count").alias("sale_count"),
        )
        .select(
            col("product").alias("product_name"),
            "version_no",
            "valid_from",
            lead("valid_from")
            .over(Window.partitionBy("product").orderBy("version_no"))
            .alias("valid_to"),
            "opening_price",
            "sale_count",
        )
    )
    return with_dense_key(
        versions_df, ["product_name", "version_no"], "price_version_id"
    )
