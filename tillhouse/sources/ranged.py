"""Versioned tables that are range-partitioned by id, so an update rewrites only the affected partitions."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    split,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.skew import IdSet, filter_by_ids
from tillhouse.sources.versioned import VersionedStore

ROWS_PER_RANGE_CONF = "spark.tillhouse.rangeRows"

_DEFAULT_ROWS_PER_RANGE = 2**25
_MIN_ID = -(2**63)
_NULL_ID_PARTITION = "none"
_RANGE_COLUMN = "from_id"
_SAMPLES_PER_RANGE = 32


class RangePartitionedTable:
    """A :class:`VersionedStore` table that is range-partitioned on the bigint column ``key``.

    Each partition is named after the lower bound of its range, and rows with a null id have their own partition.
    A range that exceeds ``spark.tillhouse.rangeRows`` is split on its next write, so partition size stays bounded
    as the data grows. Only range boundaries are collected to the driver. The caller must commit the store.
    """

    def __init__(self, store: VersionedStore, table: str, key: str, schema: StructType):
        self._store = store
        self._table = table
        self._key = key
        self._schema = schema

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._store.read_or_empty(self._table, self._schema, partitions)

    def rows_with(self, ids_df: DataFrame) -> DataFrame:
        """Return rows matching ``ids_df``, a materialized table of distinct ids. Other partitions are never listed."""
        partitions = self._ranges_holding(ids_df)
        return (
            filter_by_ids(self.read(partitions), ids_df)
            if partitions
            else self.read(partitions)
        )

    def overwrite(self, df: DataFrame) -> None:
        self._store.forget(self._table)
        self._write(df.limit(0), df, replacing=())

    def replace(
        self, ids_df: DataFrame, new_df: DataFrame, in_ranges: bool = False
    ) -> None:
        """Delete all rows whose id is in ``ids_df`` and insert ``new_df``.

        Set ``in_ranges`` if the files of ``new_df`` are already clustered by id, to insert it without a shuffle.
        """
        affected_partitions = self._ranges_holding(
            ids_df.select(self._key).union(new_df.select(self._key))
        )
        new_df = new_df.select(*self._schema.names)
        clustered_df, unclustered_df = (
            (new_df, new_df.limit(0)) if in_ranges else (new_df.limit(0), new_df)
        )
        if affected_partitions:
            replaced_ids = IdSet(ids_df.select(self._key))
            retained_df = replaced_ids.remove(self.read(affected_partitions))
            if replaced_ids.is_broadcast:
                clustered_df = clustered_df.unionByName(retained_df)
            else:
                unclustered_df = unclustered_df.unionByName(retained_df)
        self._write(clustered_df, unclustered_df, replacing=affected_partitions)

    def _starts(self) -> list[int]:
        return sorted(
            {
                _MIN_ID,
                *(
                    int(partition)
                    for partition in self._store.parts(self._table)
                    if partition != _NULL_ID_PARTITION
                ),
            }
        )

    def _ranges_holding(self, ids_df: DataFrame) -> set[str]:
        if not self._store.parts(self._table):
            return set()
        return {
            row[0]
            for row in ids_df.select(
                _find_range_partition(col(self._key), self._starts())
            )
            .distinct()
            .collect()
        }

    def _write(
        self,
        clustered_df: DataFrame,
        unclustered_df: DataFrame,
        replacing: Collection[str],
    ) -> None:
        """Write ``clustered_df`` without a shuffle, and ``unclustered_df`` after rebalancing and sorting by range."""
        clustered_df, unclustered_df = (
            df.select(*self._schema.names) for df in (clustered_df, unclustered_df)
        )
        lower_bounds = sorted(
            {*self._starts(), *self._split_points(clustered_df.union(unclustered_df))}
        )
        partition = _find_range_partition(col(self._key), lower_bounds)
        rebalanced_df = (
            unclustered_df.withColumn(_RANGE_COLUMN, partition)
            .hint("rebalance", _RANGE_COLUMN)
            .sortWithinPartitions(_RANGE_COLUMN, self._key)
        )
        self._store.write_parts(
            self._table,
            clustered_df.withColumn(_RANGE_COLUMN, partition).union(rebalanced_df),
            _RANGE_COLUMN,
            replacing,
        )

    def _split_points(self, df: DataFrame) -> list[int]:
        """Sample ``df`` to estimate the ids at which oversized ranges should be split."""
        rows_per_range = int(
            df.sparkSession.conf.get(ROWS_PER_RANGE_CONF, str(_DEFAULT_ROWS_PER_RANGE))
        )
        fraction = min(1.0, _SAMPLES_PER_RANGE / rows_per_range)
        key = col(self._key)
        sample_df = df.select(key).dropna().sample(fraction, seed=0)
        ids_by_range_df = sample_df.groupBy(
            _find_range_partition(key, self._starts())
        ).agg(sort_array(collect_list(key)).alias("ids"))
        step = math.ceil(fraction * rows_per_range)
        split_points = F.filter(
            "ids", lambda _, index: (index > 0) & (index % step == 0)
        )
        return [
            row[0] for row in ids_by_range_df.select(explode(split_points)).collect()
        ]


def _find_range_partition(key: Column, lower_bounds: list[int]) -> Column:
    """Return the name of the range partition that contains ``key``, using binary search."""
    bounds_array = split(lit(",".join(map(str, lower_bounds))), ",").cast(
        "array<bigint>"
    )
    steps = lit([2**power for power in reversed(range(len(lower_bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    index = aggregate(steps, lit(0), advance)
    return when(key.isNull(), _NULL_ID_PARTITION).otherwise(
        get(bounds_array, index).cast("string")
    )
