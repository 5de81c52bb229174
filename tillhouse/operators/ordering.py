"""Row numbers, running totals and lag/lead without sorting a whole table or group in one task.

A window function processes each window partition in a single task. These operators range-partition
the rows instead. Windows run within each range, and a summary with one row per range carries state
across range boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import MAX_PREC, Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.money import Money, or_zero
from tillhouse.operators.skew import hot_key_condition
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

Totals = dict[str, int | float | Decimal]

_RANGE = "_range"
_ROW_ID = "_serial"
_SUMMARY = "_summary"
_CARRIED = "_carried"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Tag each row with its range partition ID. The result is materialized so a retry cannot change the boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, spark_partition_id())
    )


def _compute_range_offsets(
    partitioned: DataFrame, values: Mapping[str, Column]
) -> tuple[dict[str, Column], Totals]:
    """Return the offset (sum over preceding ranges) and the grand total for each of ``values``."""
    sums = partitioned.groupBy(_RANGE).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    sums_by_range = {row[_RANGE]: row for row in sums.collect()}
    ordered_sums = [
        sums_by_range.get(range_id)
        for range_id in range(max(sums_by_range, default=0) + 1)
    ]

    offsets, totals = {}, {}
    for name in values:
        with localcontext(prec=MAX_PREC):
            *prefix_sums, totals[name] = accumulate(
                (row[name] if row else 0 for row in ordered_sums), initial=0
            )
        # A single string literal needs only one JVM call, regardless of the number of ranges.
        offset_strings = F.split(lit(",".join(map(str, prefix_sums))), ",")
        offsets[name] = offset_strings.cast(ArrayType(sums.schema[name].dataType))[
            col(_RANGE)
        ]
    return offsets, totals


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> tuple[DataFrame, Totals]:
    """Add the running total of each of ``values`` over the whole table, and return the grand totals too.

    ``order_by`` must uniquely identify each row. The values must be numeric and non-null.
    """
    partitioned = _partition_by_range(df, order_by)
    offsets, totals = _compute_range_offsets(partitioned, values)
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offsets[name] + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    # Hash partitioning would assign several ranges to some tasks and none to others.
    one_range_per_task = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), _RANGE
    )
    return one_range_per_task.withColumns(running_totals).drop(_RANGE), totals


def rank_by_amount(
    df: DataFrame, column: str, tie_breaker: str
) -> tuple[DataFrame, int, Money]:
    """Add a descending rank (``place``) and running total (``so_far``). Also return the row count and grand total."""
    amount = Money.of(column)
    ranked, totals = with_running_totals(
        df,
        [amount.sort_key().desc(), tie_breaker],
        place=lit(1),
        exact=amount.exact,
        huge=amount.huge,
    )
    running_total = Money(col("exact"), col("huge")).alias("so_far")
    grand_total = Money.from_terms(totals["exact"], totals["huge"])
    return (
        ranked.select(*df.columns, "place", running_total),
        totals["place"],
        grand_total,
    )


def with_dense_key(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 as the first column. ``order_by`` must uniquely identify each row.

    Each range is numbered as it is materialized, so the rows are shuffled only once.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION + 1
    numbered = materialize(
        sorted_df.withColumns(
            {_RANGE: spark_partition_id(), output_col: local_row_number}
        )
    )
    if len(numbered.inputFiles()) > 1:
        offsets, _ = _compute_range_offsets(numbered, {output_col: lit(1)})
        numbered = numbered.withColumn(
            output_col, offsets[output_col] + col(output_col)
        )
    return numbered.select(output_col, *df.columns)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions over groups of any size.

    Call :meth:`split` first; rows may be filtered between calls to the other methods. Only groups with hot
    keys are range-partitioned. If there are none, Catalyst prunes the summaries and plans one plain window.
    """

    group_by: Sequence[str]
    order_by: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the groups with hot keys.

        All rows are kept. Rows that tie on the sort key must be exact duplicates; a unique row ID lets
        even those be split across ranges.
        """
        unsplit_df = df.withColumn(_RANGE, lit(None).cast("int"))
        is_hot = hot_key_condition(df, self.group_by)
        if is_hot is None:
            return unsplit_df
        numbered = materialize(
            df.filter(is_hot).withColumn(_ROW_ID, monotonically_increasing_id())
        )
        hot_df = _partition_by_range(
            numbered, [*self.group_by, *self.order_by, _ROW_ID]
        ).drop(_ROW_ID)
        return unsplit_df.filter(~is_hot).unionByName(hot_df)

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the value of ``column`` from the group's previous row, or null for the first row."""
        wrapped = struct(column)
        last_in_range = max_by(wrapped, struct(*self.order_by))
        df = self._carry(df, last_in_range, lag(_SUMMARY).over(self._across_ranges()))
        return df.withColumn(
            output_col, coalesce(lag(wrapped).over(self._in_range()), _CARRIED)[column]
        ).drop(_CARRIED)

    def with_next(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the value of ``column`` from the group's next row, or null for the last row."""
        wrapped = struct(column)
        first_in_range = min_by(wrapped, struct(*self.order_by))
        df = self._carry(df, first_in_range, lead(_SUMMARY).over(self._across_ranges()))
        return df.withColumn(
            output_col, coalesce(lead(wrapped).over(self._in_range()), _CARRIED)[column]
        ).drop(_CARRIED)

    def with_running_total(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the running total of ``column`` within each group, including the current row."""
        preceding_ranges = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._carry(df, F.sum(column), F.sum(_SUMMARY).over(preceding_ranges))
        running_window = self._in_range().rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(
            output_col, F.sum(column).over(running_window) + or_zero(col(_CARRIED))
        ).drop(_CARRIED)

    def with_group_total(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the sum of ``column`` over the whole group."""
        df = self._carry(
            df, F.sum(column), F.sum(_SUMMARY).over(Window.partitionBy(*self.group_by))
        )
        whole_range = self._in_range().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn(
            output_col, coalesce(_CARRIED, F.sum(column).over(whole_range))
        ).drop(_CARRIED)

    def _in_range(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by, _RANGE).orderBy(*self.order_by)

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by).orderBy(_RANGE)

    def _carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Summarise each hot-key range, evaluate ``carry_expr`` over the summaries and join the result back.

        The number of summaries is at most the number of ranges plus the number of hot keys. Both are
        bounded by the number of shuffle partitions, so the broadcast is safe.
        """
        join_key = struct(*self.group_by, _RANGE)
        summaries = (
            df.filter(col(_RANGE).isNotNull())
            .groupBy(*self.group_by, _RANGE)
            .agg(summary_expr.alias(_SUMMARY))
        )
        carry_values = summaries.select(
            join_key.alias("_place"), carry_expr.alias(_CARRIED)
        )
        return (
            df.withColumn("_place", join_key)
            .join(broadcast(carry_values), "_place", "left")
            .drop("_place")
        )
