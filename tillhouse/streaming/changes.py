"""Streaming jobs over the change data capture (CDC) feed. History is kept in Parquet tables, not a state store."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.sales import with_finite_amount
from tillhouse.operators.skew import (
    lookup_join,
    reduce_by_key,
    salted_join,
    estimate_task_count,
)
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.silver.corrections import CHANGE_SCHEMA, is_delete, get_latest_changes
from tillhouse.sources.datasets import MICRO_BATCH_COLUMN, without_partition_sort
from tillhouse.sources.files import Location
from tillhouse.sources.ranged import RangePartitionedTable
from tillhouse.sources.scratch import ScratchTables
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import VersionedStore
from tillhouse.streaming.sinks import StreamingJob, StreamTarget

_ORDERS_TABLE = "orders"
_DELTAS_TABLE = "deltas"

MATCH_SCHEMA = (
    "order_id bigint, batch_id bigint, ingested_at timestamp_ntz, "
    "change_id bigint, change_type string, changed_at timestamp_ntz, quantity_delta bigint"
)


def upsert_orders(
    changes_df: DataFrame, target: StreamTarget, max_deltas: int = 16
) -> StreamingJob:
    """Upsert the latest change for each order into ``orders`` using merge-on-read.

    Each micro-batch writes only its own changes, as a delta. Once ``max_deltas`` have accumulated, they
    are compacted into the affected order ID ranges. Deletes are retained as tombstones, hidden from
    readers, so an older change that arrives out of order cannot restore a deleted order.
    """

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        store = VersionedStore(batch_df.sparkSession, target.folder(_ORDERS_TABLE))
        store.write(
            _DELTAS_TABLE, get_latest_changes(batch_df), part=str(micro_batch_id)
        )
        if len(store.parts(_DELTAS_TABLE)) >= max_deltas:
            _merge_deltas(store)
        store.commit()

    def read_current_orders() -> DataFrame:
        store = VersionedStore(target.spark, target.folder(_ORDERS_TABLE))
        base_df = store.read_or_empty(_ORDERS_TABLE, CHANGE_SCHEMA)
        deltas_df = store.read_or_empty(_DELTAS_TABLE, CHANGE_SCHEMA)
        changed_ids_df = deltas_df.select("order_id").distinct()
        resolved_df = get_latest_changes(
            lookup_join(base_df, changed_ids_df, "order_id", "semi").unionByName(
                deltas_df
            )
        )
        latest_df = lookup_join(
            base_df, changed_ids_df, "order_id", "anti"
        ).unionByName(resolved_df)
        return latest_df.filter(~is_delete()).select(
            *SALE_COLUMNS, "change_id", "changed_at"
        )

    return StreamingJob(
        [
            target.for_each_batch(
                _ORDERS_TABLE, with_finite_amount(changes_df), upsert_batch
            )
        ],
        read_current_orders,
    )


def _merge_deltas(store: VersionedStore) -> None:
    orders_table = RangePartitionedTable(
        store, _ORDERS_TABLE, "order_id", CHANGE_SCHEMA
    )
    deltas_df = store.read(_DELTAS_TABLE)
    with ScratchTables() as scratch:
        changed_ids_df = scratch.materialize(deltas_df.select("order_id").distinct())
        orders_table.replace(
            changed_ids_df,
            scratch.materialize(
                get_latest_changes(
                    orders_table.rows_with(changed_ids_df).unionByName(deltas_df)
                )
            ),
        )
    store.forget(_DELTAS_TABLE)


def match_orders_with_changes(
    bronze_df: DataFrame,
    changes_df: DataFrame,
    target: StreamTarget,
    match_window: timedelta = timedelta(days=7),
) -> StreamingJob:
    """Join each Bronze row to its order's changes made within ``match_window`` after ingestion; append to ``matches``.

    Either side may arrive first, with unbounded delay. A stream-stream join would need either a watermark,
    which drops matches, or unbounded state. Instead, both sides are logged to a narrow table partitioned
    by time bucket, and each micro-batch lists and reads only the buckets that can contain its matches.
    """
    arrival_struct = struct(
        "order_id",
        "batch_id",
        "ingested_at",
        "quantity",
        lit(None).cast("long").alias("row_no"),
    )
    change_struct = struct(
        "order_id",
        "change_id",
        "change_type",
        "changed_at",
        col("quantity").alias("new_quantity"),
    )
    events_df = (
        bronze_df.filter(col("order_id").isNotNull())
        .select(arrival_struct.alias("arrival"))
        .unionByName(
            changes_df.select(change_struct.alias("change")), allowMissingColumns=True
        )
    )
    event_log = _EventLog(target.folder("events"), events_df.schema)

    def match_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        spark = batch_df.sparkSession
        arrival_with_id = col("arrival").withField(
            "row_no", monotonically_increasing_id()
        )
        bucketed_df = batch_df.withColumn(
            "slot",
            _time_bucket(
                coalesce("arrival.ingested_at", "change.changed_at"), match_window
            ),
        )
        bucket_aggs = (
            collect_set(when(isnotnull(side), col("slot")))
            for side in ("arrival", "change")
        )
        arrival_buckets, change_buckets = bucketed_df.agg(*bucket_aggs).first()
        event_log.write(
            bucketed_df.withColumn("arrival", arrival_with_id), micro_batch_id
        )

        is_current_batch = col(MICRO_BATCH_COLUMN) == micro_batch_id
        is_prior_batch = col(MICRO_BATCH_COLUMN) < micro_batch_id
        batch_arrivals_df, batch_changes_df = _split_arrivals_and_changes(
            event_log.read(spark, {*arrival_buckets, *change_buckets}).filter(
                is_current_batch
            )
        )
        _, seen_changes_df = _split_arrivals_and_changes(
            event_log.read(spark, change_buckets).filter(is_prior_batch)
        )
        _, prior_changes_df = _split_arrivals_and_changes(
            event_log.read(spark, _with_adjacent_buckets(arrival_buckets, +1)).filter(
                is_prior_batch
            )
        )
        prior_arrivals_df, _ = _split_arrivals_and_changes(
            event_log.read(spark, _with_adjacent_buckets(change_buckets, -1)).filter(
                is_prior_batch
            )
        )

        with ScratchTables() as scratch:
            new_changes_df = scratch.materialize(
                _deduplicate_changes(batch_changes_df).join(
                    seen_changes_df, "change_id", "anti"
                )
            )
            matches_df = _pairs(
                batch_arrivals_df,
                new_changes_df.unionByName(_deduplicate_changes(prior_changes_df)),
                match_window,
            )
            target.write_batch(
                "matches",
                micro_batch_id,
                matches_df.unionByName(
                    _pairs(prior_arrivals_df, new_changes_df, match_window)
                ),
            )

    return StreamingJob(
        [target.for_each_batch("matches", events_df, match_batch)],
        lambda: target.read("matches", MATCH_SCHEMA),
    )


@dataclass(frozen=True)
class _EventLog:
    """An event log partitioned by time bucket, then micro-batch. A replayed batch overwrites its own partitions."""

    path: str
    schema: StructType

    def write(self, events_df: DataFrame, micro_batch_id: int) -> None:
        writer = (
            events_df.hint("rebalance", "slot")
            .withColumn(MICRO_BATCH_COLUMN, lit(micro_batch_id))
            .write
        )
        with without_partition_sort(events_df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", ["slot", MICRO_BATCH_COLUMN]
            )

    def read(self, spark: SparkSession, buckets: Collection[int]) -> DataFrame:
        schema = StructType([*self.schema]).add(MICRO_BATCH_COLUMN, "long")
        paths = [
            path
            for bucket in buckets
            if Location(spark, path := f"{self.path}/slot={bucket}").exists()
        ]
        if not paths:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)


def _time_bucket(timestamp: Column, match_window: timedelta) -> Column:
    """Return the time bucket. It is wider than ``match_window``, so a change only matches its own or the previous one."""
    return floor(unix_date(timestamp.cast("date")) / (match_window.days + 1))


def _with_adjacent_buckets(buckets: Collection[int], offset: int) -> set[int]:
    return {*buckets, *(bucket + offset for bucket in buckets)}


def _split_arrivals_and_changes(events_df: DataFrame) -> list[DataFrame]:
    """Split logged events into an arrivals DataFrame and a changes DataFrame."""
    return [
        events_df.select(f"{side}.*").filter(col("order_id").isNotNull())
        for side in ("arrival", "change")
    ]


def _deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    return reduce_by_key(changes_df, ["change_id"], lambda df: df.distinct())


def _pairs(
    arrivals_df: DataFrame, changes_df: DataFrame, match_window: timedelta
) -> DataFrame:
    """Join arrivals to changes on order ID and time bucket to reduce skew, salting any remaining hot keys."""
    change_bucket = _time_bucket(col("changed_at"), match_window)
    changes_df = changes_df.withColumn(
        "slot", explode(array(change_bucket - 1, change_bucket))
    )
    arrivals_df = arrivals_df.withColumn(
        "slot", _time_bucket(col("ingested_at"), match_window)
    )
    num_tasks = estimate_task_count(
        arrivals_df.sparkSession, arrivals_df.count() + changes_df.count()
    )
    return (
        salted_join(arrivals_df, changes_df, ["order_id", "slot"], num_tasks)
        .filter(
            col("changed_at").between(
                col("ingested_at"), col("ingested_at") + match_window
            )
        )
        .withColumn("quantity_delta", col("new_quantity") - col("quantity"))
        .select(
            "order_id",
            "batch_id",
            "ingested_at",
            "change_id",
            "change_type",
            "changed_at",
            "quantity_delta",
        )
    )
