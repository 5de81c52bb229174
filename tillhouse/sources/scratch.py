"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryFolder


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


@cache
def _get_app_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    temp_dir = TemporaryFolder(spark, shared_folder, "tillhouse-")
    temp_dir.remove_at_exit()
    return temp_dir.uri()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark, _get_scratch_root(spark))}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a scan of it.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning and
    accurate size statistics.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """Tracks scratch tables so that they can be deleted during a job or on exit from a ``with`` block."""

    def __init__(self) -> None:
        self._written: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_only()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table is deleted by any :meth:`keep_only` call that omits it."""
        spark = rows.sparkSession
        temp_dir = TemporaryFolder(
            spark, _get_app_scratch_dir(spark, _get_scratch_root(spark))
        )
        df = _write_and_read_back(rows, f"{temp_dir.uri()}/rows")
        self._written.append((df, temp_dir))
        return df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables written by this instance except ``retained_dfs``."""
        written, self._written = self._written, []
        for df, temp_dir in written:
            if any(df is retained_df for retained_df in retained_dfs):
                self._written.append((df, temp_dir))
            else:
                temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
