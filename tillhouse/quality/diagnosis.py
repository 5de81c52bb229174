"""Diagnostic reports for investigating quality gate failures and gaps in check coverage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tillhouse.functions.dates import is_invalid_date
from tillhouse.functions.money import or_zero, sum_where
from tillhouse.functions.sales import with_finite_amount
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.spelling import join_by_edit_distance
from tillhouse.quality.checks import (
    KnownNames,
    fails_any,
    flag_failures,
    find_duplicate_values,
)
from tillhouse.quality.rules import TEXT_COLUMNS
from tillhouse.schemas import ORDER_VALUE_COLUMNS, SALE_COLUMNS
from tillhouse.sources.scratch import materialize

_UNCHECKED_NULL_COLUMNS = ("customer_id", "product", "city", "quantity", "order_date")


def find_coverage_gaps(bronze: DataFrame, known_names: KnownNames) -> DataFrame:
    """For each issue no check covers, count the affected rows, batches, and affected rows that pass all checks."""
    issues = {
        f"null_{column}": col(column).isNull() for column in _UNCHECKED_NULL_COLUMNS
    }
    issues["bad_order_date"] = is_invalid_date("order_date")
    batch_issue_counts = (
        flag_failures(bronze, known_names)
        .groupBy("batch_id", fails_any().alias("flagged"))
        .agg(*(count_if(has_issue).alias(issue) for issue, has_issue in issues.items()))
        .unpivot(["batch_id", "flagged"], list(issues), "issue", "rows")
    )
    all_issues_df = bronze.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(issues))).alias("issue")
    )
    return (
        batch_issue_counts.filter(col("rows") > 0)
        .unionByName(all_issues_df, allowMissingColumns=True)
        .groupBy("issue")
        .agg(
            or_zero(F.sum("rows")).alias("row_count"),
            count_distinct("batch_id").alias("batch_count"),
            sum_where(~col("flagged"), col("rows")).alias("unflagged_count"),
        )
    )


def find_duplicate_orders(bronze: DataFrame) -> DataFrame:
    """Summarize each duplicate order id, marking it as ``conflicting`` if its rows have different order values."""
    duplicate_ids = materialize(
        find_duplicate_values(bronze, "order_id").select("order_id")
    )
    return (
        lookup_join(with_finite_amount(bronze), duplicate_ids, "order_id", "semi")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(struct(*ORDER_VALUE_COLUMNS)).alias("version_count"),
            count_distinct("batch_id").alias("batch_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .withColumn("conflicting", col("version_count") > 1)
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute the exact null count, distinct count, top value frequency and range of each sale column.

    Each column is aggregated separately. With Parquet column pruning this reads no more than one
    full scan, and the grouping keys keep their native, narrow types.
    """
    df = with_finite_amount(bronze)
    return reduce(
        DataFrame.unionByName, (_profile_column(df, column) for column in SALE_COLUMNS)
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value = col(column)
    count = col("count")
    is_text = column in TEXT_COLUMNS
    numeric_value = (lit(None) if is_text else value).cast("double")
    length = (F.length(value) if is_text else lit(None)).cast("long")
    stats = (
        df.groupBy(column)
        .count()
        .agg(
            or_zero(F.sum(count)).alias("row_count"),
            sum_where(value.isNull(), count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            or_zero(F.max(when(value.isNotNull(), count))).alias("top_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )
    return stats.select(lit(column).alias("column_name"), "*")


def suggest_name_corrections(
    bronze: DataFrame, known_names: KnownNames, max_edits: int = 2
) -> DataFrame:
    """Return each unknown city or product name with its closest known name, if one is within ``max_edits``.

    Edit distance ignores case and surrounding spaces. Ties resolve to the first name in code point
    order and are flagged by ``is_tied``.
    """
    columns = ["city", "product"]
    join_keys = ["column_name", "raw_value"]
    allowed_values = reduce(
        DataFrame.union,
        (known_names.of(column).select(lit(column), column) for column in columns),
    )
    value_counts = (
        bronze.unpivot([], columns, *join_keys)
        .dropna()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    unknown_values = materialize(
        value_counts.join(allowed_values.toDF(*join_keys), join_keys, "anti")
    )

    fuzzy_matches = join_by_edit_distance(
        unknown_values.withColumn("raw_text", lower(trim("raw_value"))),
        allowed_values.toDF("known_column", "suggestion").withColumn(
            "known_text", lower(trim("suggestion"))
        ),
        "raw_text",
        "known_text",
        max_edits,
    ).filter(col("column_name") == col("known_column"))
    first_match = F.min(struct("distance", "suggestion"))
    last_match = F.max(struct(-col("distance"), "suggestion"))
    best_matches = fuzzy_matches.groupBy(*join_keys).agg(
        first_match["suggestion"].alias("suggestion"),
        first_match["distance"].alias("distance"),
        (first_match["suggestion"] != last_match["suggestion"]).alias("is_tied"),
    )
    return unknown_values.join(best_matches, join_keys, "left")
