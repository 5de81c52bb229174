"""Parquet datasets that are fully overwritten by one job and read by downstream jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import IncompleteOutputError
from tillhouse.sources.files import Location

MICRO_BATCH_COLUMN = "micro_batch"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Writer options for frequently rewritten tables. Parquet v2 delta-encodes sorted ids.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_active_context_sessions: list[SparkSession] = []
_active_context_sessions_lock = Lock()

_DEFAULT_MAX_FILE_WRITERS = 16
_SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*.parquet}"


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a file or a non-empty directory with no Spark output, to guard against mistyped paths."""
    target = Location(spark, path)
    if target.is_file() or (
        target.last_name("*") and not target.last_name(_SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"{path} holds something other than a Parquet dataset and will not be replaced."
        )


@contextmanager
def without_partition_sort(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so that partitioned writes need not buffer and sort all rows first.

    An existing session setting is preserved. Contexts may overlap across threads; the last to exit unsets the config.
    """
    with _active_context_sessions_lock:
        owns_conf = (
            spark in _active_context_sessions
            or spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(MAX_FILE_WRITERS_CONF, _DEFAULT_MAX_FILE_WRITERS)
            _active_context_sessions.append(spark)
    try:
        yield
    finally:
        with _active_context_sessions_lock:
            if owns_conf:
                _active_context_sessions.remove(spark)
                if spark not in _active_context_sessions:
                    spark.conf.unset(MAX_FILE_WRITERS_CONF)


def write_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> None:
    """Overwrite the dataset at ``path``. ``options`` are passed to the Parquet writer.

    ``rows`` must not be read from ``path``. For tables that are updated from their own contents,
    use a :class:`~tillhouse.sources.versioned.VersionedStore`.
    """
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.options(partitionOverwriteMode="static", **options).parquet(
        path, "overwrite", list(partition_by)
    )


def finished_at(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of the dataset's success marker, or None if the write never completed."""
    marker = Location(spark, f"{path}/{_SUCCESS_MARKER}")
    return marker.modified_at() if marker.exists() else None


def require_committed(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is a committed output directory or a single file."""
    if finished_at(spark, path) is None and not Location(spark, path).is_file():
        raise IncompleteOutputError(
            f"{path} is missing or half-written; run the step that writes it."
        )


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset, raising if its write was not committed."""
    require_committed(spark, path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_committed_batches(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read the committed micro-batches at ``path``, or return None if it has no micro-batch partitions."""
    table_dir = Location(spark, path)
    latest_batch_id = max(
        (
            int(name.removeprefix(f"{MICRO_BATCH_COLUMN}="))
            for name in table_dir.names(f"{MICRO_BATCH_COLUMN}=*")
        ),
        default=None,
    )
    if latest_batch_id is None:
        return None
    is_committed = (
        finished_at(spark, f"{path}/{MICRO_BATCH_COLUMN}={latest_batch_id}") is not None
    )
    df = spark.read.schema(
        StructType([*schema]).add(MICRO_BATCH_COLUMN, "long")
    ).parquet(path)
    return df.filter(df[MICRO_BATCH_COLUMN] < latest_batch_id + is_committed).drop(
        MICRO_BATCH_COLUMN
    )


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``rows`` and read it back."""
    write_dataset(rows, path)
    return read_dataset(rows.sparkSession, path, rows.schema)
