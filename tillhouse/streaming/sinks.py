"""Output locations, checkpoints and exactly-once sinks for streaming jobs.

After an interruption, Spark replays the last micro-batch with the same rows and the same ID. Every sink
here is idempotent, so writing a batch twice produces the same table as writing it once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import temporary_settings
from tillhouse.sources.datasets import MICRO_BATCH_COLUMN, finished_at
from tillhouse.sources.files import Location
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import VersionedStore

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A handle to a job's running ``queries``, with a ``result`` callable that reads the output written so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one query fails, stop them all."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.result()


@dataclass(frozen=True)
class StreamTarget:
    """A job's output and checkpoint location. Restarting with the same ``root`` resumes from the checkpoint.

    With a trigger ``interval`` such as ``"5 minutes"`` the job keeps running; otherwise it stops once caught up.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def append(self, table: str, stream_df: DataFrame) -> StreamingJob:
        """Append ``stream_df`` to ``table`` using Spark's file sink."""
        query = self._start(
            table,
            stream_df.writeStream.format("parquet").option("path", self.folder(table)),
        )
        return StreamingJob([query], lambda: self.read(table, stream_df.schema))

    def keep_current(
        self,
        table: str,
        aggregate_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingJob:
        """After each micro-batch, atomically replace ``table`` with ``transform`` applied to ``aggregate_df``."""

        def publish_snapshot(batch_df: DataFrame, micro_batch_id: int) -> None:
            store = VersionedStore(batch_df.sparkSession, self.folder(table))
            store.write(table, transform(batch_df))
            store.commit()

        def read_result() -> DataFrame:
            return VersionedStore(self.spark, self.folder(table)).read_or_empty(
                table, transform(aggregate_df).schema
            )

        return StreamingJob(
            [self.for_each_batch(table, aggregate_df, publish_snapshot, "complete")],
            read_result,
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. ``large_state`` keeps state off-heap in RocksDB."""
        with temporary_settings(
            self.spark, _ROCKSDB_STATE_STORE_CONFIG if large_state else {}
        ):
            return self._start(
                name,
                stream_df.writeStream.outputMode(output_mode).foreachBatch(
                    process_batch
                ),
            )

    def write_batch(self, table: str, micro_batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch to its own partition of ``table``, unless an earlier attempt already completed it."""
        path = f"{self.folder(table)}/{MICRO_BATCH_COLUMN}={micro_batch_id}"
        # A stateful batch must be fully evaluated to commit its state, even if its output already exists.
        already_written = finished_at(self.spark, path) is not None
        df.write.save(path, "noop" if already_written else "parquet", "overwrite")

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table, returning an empty DataFrame if nothing has been written yet."""
        if not Location(self.spark, self.folder(table)).last_name("[^_.]*"):
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder(table))
            .drop(MICRO_BATCH_COLUMN)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
