"""The Bronze to Silver stage."""

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import CLEAN_SALE_SCHEMA, SALE_COLUMNS
from tillhouse.silver.cleaning import clean_sales
from tillhouse.silver.totals import compute_city_product_totals
from tillhouse.sources.datasets import read_dataset, write_and_read_back

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 10


def write_clean(bronze: DataFrame, clean_path: str) -> int:
    """Overwrite the clean dataset and return its row count."""
    # This count is served from the Parquet footers. Counting during the write would block filter pushdown.
    logger.info(
        "Bronze has %d rows and this schema:\n%s",
        bronze.count(),
        bronze.schema.treeString().rstrip(),
    )
    return _log_dataset_summary(
        "clean sales",
        write_and_read_back(clean_sales(bronze.select(*SALE_COLUMNS)), clean_path),
    )


def write_totals(spark: SparkSession, clean_path: str, totals_path: str) -> int:
    """Recompute and overwrite the totals from the stored clean dataset, and return their row count."""
    totals_df = compute_city_product_totals(
        read_dataset(spark, clean_path, CLEAN_SALE_SCHEMA)
    )
    return _log_dataset_summary(
        "city and product totals", write_and_read_back(totals_df, totals_path)
    )


def write_silver(bronze: DataFrame, clean_path: str, totals_path: str) -> DataFrame:
    """Overwrite both Silver datasets and return the clean dataset, read back from storage."""
    write_clean(bronze, clean_path)
    write_totals(bronze.sparkSession, clean_path, totals_path)
    return read_dataset(bronze.sparkSession, clean_path, CLEAN_SALE_SCHEMA)


def _log_dataset_summary(label: str, df: DataFrame) -> int:
    """Log a dataset's row count and a preview, and return the row count."""
    row_count = df.count()
    preview = pd.DataFrame(df.take(_PREVIEW_ROWS), columns=df.columns, dtype=object)
    logger.info(
        "Wrote %d %s:\n%s",
        row_count,
        label,
        preview.to_string(index=False, max_colwidth=40),
    )
    return row_count
