"""Exact distributed order statistics. Spark's built-in ``percentile`` collects all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tillhouse.operators.ordering import OrderedGroups
from tillhouse.sources.scratch import materialize


def with_positions(histogram: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add each histogram value's cumulative count within its group as ``last_position``.

    ``histogram`` has one row per group and ``value``, with its count in ``occurrences``. The
    result can be grouped again and aggregated with :func:`value_at` or :func:`interpolated_quantile`;
    ``group_size`` holds the number of values in the group.
    """
    groups = OrderedGroups(group_by, ["value"])
    cumulative_counts = groups.with_running_total(
        groups.split(materialize(histogram)), "occurrences", "last_position"
    )
    return groups.with_group_total(cumulative_counts, "occurrences", "group_size")


def value_at(position: Column) -> Column:
    """Return an aggregate for the value at the 1-based ``position`` in the group's sorted values."""
    return F.min(when(col("last_position") >= position, col("value")))


def interpolated_quantile(probability: float) -> Column:
    """Return an aggregate for the quantile at ``probability``, linearly interpolated between the two nearest values."""
    position = 1 + probability * (col("group_size") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
