"""Helpers for running this library's Python code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import scratch_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 * 1024 * 1024

_STREAMED = "_passing"

_shipped_contexts: set[SparkContext] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that may import this library, and cast its output to ``schema``."""
    prepare_python_tasks(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Batches) -> Batches:
        for batch in func(batches):
            if batch.num_rows:
                yield batch.select(arrow_schema.names).cast(arrow_schema)
        # Python workers are reused, and their memory pools would otherwise retain the memory this task freed.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply_and_cast, schema)


def map_cogroups(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: StructType | str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Cogroup two DataFrames by integer ``keys``, and call ``func`` for each key present in ``buffered_df``.

    Unlike Spark's cogroup, this holds only a key's ``buffered_df`` rows in memory; the caller must bound their size.
    Any number of ``streamed_df`` rows are streamed, sorted by ``order_by``. Each side has the columns of both inputs.
    """

    def process_partition(batches: Batches) -> Batches:
        for group in iter_sorted_groups(batches, keys):
            buffered_batches, first_streamed = [], []
            for batch in group:
                num_buffered = batch[_STREAMED].false_count
                buffered_batches += [batch[:num_buffered]] if num_buffered else []
                if num_buffered < len(batch):
                    first_streamed.append(batch[num_buffered:])
                    break
            if buffered_batches:
                yield from func(
                    pa.concat_batches(buffered_batches), chain(first_streamed, group)
                )

    tagged_dfs = buffered_df.withColumn(_STREAMED, lit(False)), streamed_df.withColumn(
        _STREAMED, lit(True)
    )
    combined_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    partitioned_df = combined_df.repartition(
        get_shuffle_partitions(buffered_df.sparkSession), *keys
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, _STREAMED, *order_by),
        process_partition,
        schema,
    )


def iter_sorted_groups(batches: Batches, keys: Sequence[str]) -> Iterator[Batches]:
    """Stream the groups of a partition that is sorted by integer ``keys``, without buffering them in memory."""

    def split_batches_by_key() -> Batches:
        for batch in filter(len, batches):
            key_values = np.array([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0))
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return (
        group
        for _, group in groupby(
            split_batches_by_key(),
            lambda chunk: [chunk[key][0].as_py() for key in keys],
        )
    )


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets a limit.

    Each batch is copied several times off-heap when sent to Python, and executors have little off-heap memory.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext not in _shipped_contexts:
        archive = Location(
            spark, f"{scratch_path(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
        )
        archive.create_with_bytes(_zip_modules())
        spark.sparkContext.addPyFile(archive.uri())
        _shipped_contexts.add(spark.sparkContext)


@cache
def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_modules(resources.files("tillhouse"), "tillhouse"):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
