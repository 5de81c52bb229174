"""Readers for the source tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources.sizes import repartition_small_scan

FILES_PER_MICRO_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Bronze sales, which are typed but not validated."""
    return read_table(spark, data_dir, "bronze_sales")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order system extract, repartitioned if small, for jobs that rewrite it in full."""
    return repartition_small_scan(
        read_table(spark, data_dir, "sales_extract"), "order_id"
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV exports, one row per line."""
    return read_table(spark, data_dir, "sales_csv_lines")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a source table as a stream that picks up new files, processing any backlog in bounded micro-batches."""
    # The file source treats a plain path as a directory. A glob also matches a single file.
    glob = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SOURCE_TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has size statistics and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
