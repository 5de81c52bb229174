"""Snapshot-based change data capture, for when the order system sends a full extract instead of a change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.sales import with_finite_amount
from tillhouse.operators.ordering import with_dense_key
from tillhouse.schemas import ORDER_VALUE_COLUMNS
from tillhouse.silver.latest import get_latest_rows
from tillhouse.sources.scratch import materialize


def within_period_of(extract: DataFrame) -> Column:
    """Return a predicate that checks whether ``order_date`` is within the range of valid dates in ``extract``."""
    day = unix_date(try_parse_date("order_date"))
    first_day, last_day = extract.agg(F.min(day), F.max(day)).first()
    return day.between(lit(first_day), lit(last_day))


def derive_changes_from_extract(bronze: DataFrame, extract: DataFrame) -> DataFrame:
    """Diff ``extract`` against each order's latest Bronze row and return the inserts, updates and deletes.

    The extract has one row per order and covers a limited date range, so a missing order is deleted only
    if its date is within that range. As in the change feed, a delete carries only the order id.
    """
    values = struct(*ORDER_VALUE_COLUMNS)
    old_values = col("delivered")
    new_values = col("current")
    existing = get_latest_rows(with_finite_amount(bronze)).select(
        "order_id",
        values.alias("delivered"),
        within_period_of(extract).alias("is_covered"),
    )
    change_type = (
        when(old_values.isNull(), "insert")
        .when(new_values.isNull(), when(col("is_covered"), "delete"))
        .when(old_values != new_values, "update")
    )
    return (
        existing.join(
            with_finite_amount(extract).select("order_id", values.alias("current")),
            "order_id",
            "full",
        )
        .select(change_type.alias("change_type"), "order_id", "current.*")
        .filter(col("change_type").isNotNull())
    )


def assign_change_metadata(
    changes: DataFrame, feed: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Add ``change_id`` and ``changed_at`` to the output of :func:`derive_changes_from_extract` so it can be merged.

    Ids continue from the highest in ``feed``, ordered by order id. The timestamp is the latest in the feed
    or Bronze, so the extract takes precedence over existing records but not over later changes.
    """
    existing_metadata = feed.select("change_id", "changed_at").union(
        bronze.select(lit(None), "ingested_at")
    )
    max_id, max_timestamp = existing_metadata.agg(
        F.max("change_id"), F.max("changed_at").cast("string")
    ).first()
    changed_at = lit(max_timestamp or "1970-01-01").cast("timestamp_ntz")
    metadata = {"change_id": col("change_id") + (max_id or 0), "changed_at": changed_at}
    return (
        with_dense_key(materialize(changes), ["order_id"], "change_id")
        .withColumns(metadata)
        .select(*feed.columns)
    )
