"""Corpus table readers and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from tillhouse.sources.sizes import estimate_size_bytes

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_PARTITION_BYTES = 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` (where known) and any additional columns."""
    return repartition_if_needed(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding``, an array of floats."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few row groups to use half of the cores; otherwise return it unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_PARTITION_BYTES,
    )
    if num_partitions > 2 * (
        size_bytes // _DEFAULT_ROW_GROUP_BYTES
    ) and num_partitions > 2 * len(df.inputFiles()):
        return df.repartition(num_partitions)
    return df


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
