"""Order history as versions with validity intervals (SCD Type 2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.sales import with_finite_amount
from tillhouse.operators.ordering import OrderedGroups
from tillhouse.schemas import ORDER_VALUE_COLUMNS
from tillhouse.silver.corrections import CHANGE_ORDER, is_delete


def order_state() -> Column:
    """Return a struct of the order's values after a change, or null for a delete."""
    return when(~is_delete(), struct(*ORDER_VALUE_COLUMNS))


def order_versions(changes_df: DataFrame) -> DataFrame:
    """Return one row per order version, valid from ``valid_from`` until ``valid_to`` (null if current).

    A deleted order has a null state. No-op changes are ignored, including duplicate deliveries,
    updates with unchanged values and deletes of nonexistent orders. Every other change closes the
    previous version.
    """
    timeline = OrderedGroups(["order_id"], CHANGE_ORDER)
    state = order_state().alias("state")
    states_df = timeline.split(
        with_finite_amount(changes_df).select("order_id", *CHANGE_ORDER, state)
    )

    transitions_df = timeline.with_previous(states_df, "state", "before").filter(
        ~col("state").eqNullSafe(col("before"))
    )
    transitions_df = transitions_df.withColumn(
        "opens", col("state").isNotNull().cast("long")
    )
    transitions_df = timeline.with_running_total(
        timeline.with_next(transitions_df, "changed_at", "valid_to"),
        "opens",
        "version_no",
    )
    return transitions_df.filter(col("opens") == 1).select(
        "order_id",
        "version_no",
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
