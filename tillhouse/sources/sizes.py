"""DataFrame size estimates that do not trigger a Spark job."""

from pyspark.sql import DataFrame

_MIN_PARTITION_BYTES = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that has so few input splits that most cores would be idle.

    This is worthwhile before work that costs far more per row than a shuffle, such as text parsing. Tables
    with enough splits, including all large ones, are returned unchanged.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_PARTITION_BYTES,
    )
    if num_partitions > 2 and num_partitions > 2 * df.rdd.getNumPartitions():
        return df.repartition(num_partitions, *unique_key)
    return df
