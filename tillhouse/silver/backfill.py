"""Silver sales partitioned by order date, so that individual days can be backfilled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.sales import sales_revenue
from tillhouse.schemas import CLEAN_SALE_SCHEMA
from tillhouse.sources.datasets import read_dataset, require_committed, write_dataset

_PARTITION_COLUMN = "order_day"
_SCHEMA = (
    StructType(list(CLEAN_SALE_SCHEMA))
    .add("origin", "string")
    .add(_PARTITION_COLUMN, "date")
)


def write_partitioned_by_day(clean_df: DataFrame, origin: str, path: str) -> None:
    """Overwrite the whole table. Sales without a valid order date go to the null partition."""
    write_dataset(_prepare_for_write(clean_df, origin), path, [_PARTITION_COLUMN])


def overwrite_day_partitions(clean_df: DataFrame, origin: str, path: str) -> None:
    """Overwrite the partitions for the valid dates in ``clean_df``, leaving all other partitions untouched."""
    require_committed(clean_df.sparkSession, path)
    dated_df = _prepare_for_write(clean_df, origin).filter(
        col(_PARTITION_COLUMN).isNotNull()
    )
    dated_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", _PARTITION_COLUMN
    )


def summarise_day_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Return the origin, row count and revenue of each date partition."""
    return (
        read_dataset(spark, path, _SCHEMA)
        .groupBy(col(_PARTITION_COLUMN).alias("order_date"), "origin")
        .agg(count("*").alias("row_count"), sales_revenue().double().alias("revenue"))
    )


def _prepare_for_write(clean_df: DataFrame, origin: str) -> DataFrame:
    """Add the origin and partition columns and rebalance by date.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
    """
    df = clean_df.select(
        *CLEAN_SALE_SCHEMA.names,
        lit(origin).alias("origin"),
        try_parse_date("order_date").alias(_PARTITION_COLUMN)
    )
    return df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
        _PARTITION_COLUMN
    )
