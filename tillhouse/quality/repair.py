"""Suggest repairs for invalid rows. Suggestions require manual approval; Bronze is never modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
)

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.money import or_zero
from tillhouse.functions.sales import arrival_day, is_sale
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.skew import lookup_join
from tillhouse.quality.checks import CHECKS, KnownNames, fails_any, flag_failures
from tillhouse.quality.diagnosis import suggest_name_corrections
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.scratch import materialize


def impute_missing_cities(bronze: DataFrame) -> DataFrame:
    """Impute each null city with the value that makes up over half of the customer's non-null cities, if any."""
    sales = clean_sales(bronze)
    customer_city_stats = materialize(
        sales.dropna(subset=["customer_id", "city"])
        .groupBy("customer_id", "city")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("evidence_rows"),
            F.max("count").alias("top_rows"),
            max_by("city", "count").alias("top_city"),
        )
    )
    has_majority = 2 * col("top_rows") > col("evidence_rows")
    return lookup_join(
        sales.filter(col("city").isNull()), customer_city_stats, "customer_id"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        when(has_majority, col("top_city")).alias("filled_city"),
        when(has_majority, col("top_rows") / col("evidence_rows")).alias("confidence"),
        or_zero(col("evidence_rows")).alias("evidence_rows"),
    )


def repair_misspelled_names(bronze: DataFrame, known_names: KnownNames) -> DataFrame:
    """Return the failing rows that pass all checks after spelling correction, along with their original names.

    A name is corrected only if its closest match is unique and the edit distance is under half that match's length.
    """
    is_confident_match = ~col("is_tied") & (2 * col("distance") < length("suggestion"))
    corrections = materialize(
        suggest_name_corrections(bronze, known_names).filter(is_confident_match)
    )
    flagged_df = flag_failures(bronze, known_names).filter(fails_any())
    for check in (check for check in CHECKS if check.expectation == "in_set"):
        original_name = col(check.column)
        corrected_name = col("suggestion")
        column_corrections = corrections.filter(col("column_name") == check.column)
        column_updates = {
            f"misspelt_{check.column}": when(corrected_name.isNotNull(), original_name),
            check.column: coalesce(corrected_name, original_name),
            check.failure: col(check.failure) & corrected_name.isNull(),
        }
        flagged_df = lookup_join(
            flagged_df,
            column_corrections.select(
                col("raw_value").alias(check.column), corrected_name
            ),
            check.column,
        )
        flagged_df = flagged_df.withColumns(column_updates).drop("suggestion")
    return flagged_df.filter(~fails_any()).select(
        *bronze.columns, "misspelt_product", "misspelt_city"
    )


def impute_order_dates(bronze: DataFrame) -> DataFrame:
    """Suggest a ``repaired_date`` and its ``basis`` for each sale with a missing or invalid order date.

    Use the first candidate on or before the arrival date, in priority order: ``same_order``, the earliest date on any
    row of the order; ``neighbours``, the date shared by the previous and next dated orders by id; ``text``, the raw
    value parsed with an alternate date format. If no candidate qualifies, the basis is ``none``.
    """
    undated_sales = bronze.filter(is_sale() & try_parse_date("order_date").isNull())
    candidates = {
        "same_order": col("day"),
        "neighbours": col("day_of_neighbours"),
        "text": _parse_alternate_date_formats(),
    }
    valid_candidates = (
        when(
            candidate_date <= arrival_day(),
            struct(candidate_date.alias("repaired_date"), lit(basis).alias("basis")),
        )
        for basis, candidate_date in candidates.items()
    )
    imputed_df = lookup_join(
        undated_sales, _find_candidate_dates(bronze), "order_id"
    ).withColumn("choice", coalesce(*valid_candidates))
    return imputed_df.select("order_id", "batch_id", "order_date", "choice.*").fillna(
        "none", "basis"
    )


def _find_candidate_dates(bronze: DataFrame) -> DataFrame:
    """For each order with a missing or invalid date, return its own ``day`` and ``day_of_neighbours``, if available.

    Dated orders are indexed sequentially by id, so neighbours can be joined by index regardless of gaps between ids.
    """
    day = col("day")
    index = col("number")
    has_date = isnotnull("day").cast("int")
    parsed_df = bronze.dropna(subset="order_id").select(
        "order_id", try_parse_date("order_date").alias("day")
    )
    orders = parsed_df.groupBy("order_id").agg(
        F.min(day).alias("day"), bool_or(day.isNull()).alias("is_wanted")
    )
    indexed_orders = materialize(
        with_running_totals(orders, ["order_id"], number=has_date)[0]
    )
    date_lookup = indexed_orders.dropna(subset="day").select(index, day)
    orders_to_repair = indexed_orders.filter("is_wanted").withColumns(
        {"below": index - has_date, "above": index + 1}
    )
    for side in ("below", "above"):
        orders_to_repair = materialize(
            lookup_join(orders_to_repair, date_lookup.toDF(side, f"day_{side}"), side)
        )
    neighbour_date = when(col("day_below") == col("day_above"), col("day_below"))
    return orders_to_repair.select(
        "order_id", day, neighbour_date.alias("day_of_neighbours")
    )


def _parse_alternate_date_formats() -> Column:
    """Parse ``order_date`` strictly as dd/MM/yyyy, dd.MM.yyyy or yyyyMMdd, returning null otherwise."""
    raw_date = col("order_date")
    patterns = {
        r"\A(\d\d)([/.])(\d\d)\2(?!0000)(\d{4})\z": "$4-$3-$1",
        r"\A(?!0000)(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
    }
    iso_dates = (
        when(raw_date.rlike(pattern), regexp_replace(raw_date, pattern, replacement))
        for pattern, replacement in patterns.items()
    )
    return coalesce(*iso_dates).try_cast("date")
