"""Skew-aware joins and aggregations that check sizes before broadcasting and spread hot keys across tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillhouse.functions.bits import single_bit
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import is_auto_broadcastable

BROADCAST_BYTES_SETTING = "spark.tillhouse.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
TASK_ROWS_SETTING = "spark.tillhouse.taskRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_HOT_KEY_ROWS = 10_000
_DEFAULT_TASK_ROWS = 2_000_000
_MIN_TASK_ROWS = 50_000
_ROW_OVERHEAD_BYTES = 32
_SALTS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 200
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def is_broadcastable(table: DataFrame) -> bool:
    """Scan ``table`` to check whether its uncompressed size fits within ``spark.tillhouse.broadcastBytes``."""
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def is_broadcast(table: DataFrame) -> bool:
    """Return whether :func:`lookup_join` broadcasts ``table``, which avoids shuffling the other side."""
    return is_auto_broadcastable(table) or is_broadcastable(table)


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none.

    A key is hot if its row count exceeds both ``spark.tillhouse.hotKeyRows`` and half an average
    shuffle partition, so there are at most about two hot keys per partition. They are detected by
    sampling, which only affects how rows are partitioned and never which rows are returned.
    Pass ``row_count``, if known, to avoid counting ``df`` again.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    threshold = max(
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))),
        row_count / (2 * get_shuffle_partitions(spark)),
    )
    if row_count <= threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*keys)
    key_counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_hashes = [
        row.key_hash
        for row in key_counts.filter(col("count") > threshold * fraction).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps the cores busy and caps each task at about ``spark.tillhouse.taskRows`` rows."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    return max(1, parallelism, math.ceil(row_count / rows_per_task))


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_func: Callable[[DataFrame], DataFrame],
    in_ranges: bool = False,
    groups_per_row: int = 1,
) -> DataFrame:
    """Apply ``reduce_func``, an aggregation that groups by at least ``keys`` and has about as many groups as rows.

    At this cardinality, map-side aggregation saves nothing and holds a whole input split in memory. Rows are first
    repartitioned into tasks of bounded size, by hash or by range if ``in_ranges`` is set, and only hot keys are
    aggregated map-side. ``df`` should be cheap to scan, because it is read more than once.
    """
    row_count = df.count()
    num_tasks = estimate_task_count(df.sparkSession, row_count * groups_per_row)
    if num_tasks == 1:
        return reduce_func(df)
    is_hot = hot_key_condition(df, keys, row_count)
    cold_df = df if is_hot is None else df.filter(~is_hot)
    reduced_df = reduce_func(
        cold_df.repartitionByRange(num_tasks, *keys)
        if in_ranges
        else cold_df.repartition(num_tasks, *keys)
    )
    return (
        reduced_df
        if is_hot is None
        else reduced_df.unionByName(reduce_func(df.filter(is_hot)))
    )


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has one row per join key.

    A small table is broadcast in full. For a large table, only the row for each hot key is broadcast,
    so just the remaining, evenly distributed keys are shuffled. ``how`` is ``left``, ``inner``,
    ``semi`` or ``anti``. The join keys must have the same types on both sides, and both sides
    should be cheap to scan, because they are read more than once.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcast(table):
        return df.join(broadcast(table), keys, how)
    is_hot = None if df.isStreaming else hot_key_condition(df, keys)
    if is_hot is None:
        return df.join(table, keys, how)
    hot_joined_df = df.filter(is_hot).join(broadcast(table.filter(is_hot)), keys, how)
    return df.filter(~is_hot).join(table, keys, how).unionByName(hot_joined_df)


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], num_tasks: int = 1
) -> DataFrame:
    """Inner join ``skewed_df`` to ``other_df``, which may have any number of rows per key, salting the hot keys.

    Hot-key rows are salted across all tasks, and their matches in ``other_df`` are replicated per salt. The
    salt is a hash of the row, so retries are deterministic; exact duplicates need a column that distinguishes
    them. If ``num_tasks`` is above 1, the join uses at least that many tasks, however well the data compresses.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_tasks > 1:
            left, right = (
                side.repartition(num_tasks, *on).hint("merge") for side in (left, right)
            )
        return left.join(right, on)

    is_hot = hot_key_condition(skewed_df, keys)
    if is_hot is None:
        return join(skewed_df, other_df, list(keys))
    num_salts = when(
        is_hot,
        _SALTS_PER_TASK
        * max(num_tasks, get_shuffle_partitions(skewed_df.sparkSession)),
    ).otherwise(1)
    salted_df = skewed_df.withColumn(
        "_salt", pmod(F.hash(*skewed_df.columns), num_salts)
    )
    replicated_df = other_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


class IdSet:
    """Filters rows by membership in ``ids``, a materialized table with one column of distinct integers.

    IDs that exceed the broadcast limit are packed into a bitmap of 64-bit words. For sequential IDs the bitmap
    is usually small enough to broadcast, which avoids a shuffle. Otherwise :attr:`is_broadcast` is false and the
    rows being filtered are shuffled.
    """

    def __init__(self, ids: DataFrame):
        [self._key] = ids.columns
        self._ids, self._words = ids, None
        self.is_broadcast = is_broadcast(ids)
        if not self.is_broadcast:
            word = bit_or(single_bit(col(self._key))).alias("_word")
            bitmap_df = materialize(
                ids.groupBy(shiftright(self._key, 6).alias("_word_no")).agg(word)
            )
            if is_broadcastable(bitmap_df):
                self._words, self.is_broadcast = bitmap_df, True

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ID is in the set."""
        return self._join(df, "semi")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ID is null or not in the set."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._words is not None:
            has_bit = col("_word").bitwiseAND(single_bit(col(self._key))) != 0
            return df.join(
                broadcast(self._words),
                (shiftright(self._key, 6) == col("_word_no")) & has_bit,
                how,
            )
        if self.is_broadcast:
            return df.join(broadcast(self._ids), self._key, how).select(*df.columns)
        return lookup_join(df, self._ids, self._key, how).select(*df.columns)


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ID is in ``ids``, a materialized table with one column of distinct integers.

    The ID range is pushed down to the scan. IDs tend to increase over time, so filtering for
    recent ones skips the older row groups.
    """
    [key] = ids.columns
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    return IdSet(ids).keep(df.filter(col(key).between(lit(min_id), lit(max_id))))
