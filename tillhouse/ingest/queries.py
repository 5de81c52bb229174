"""Ingestion jobs that run on a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest import history, lines
from tillhouse.layout import resolve_output_root
from tillhouse.sources.tables import read_bronze, read_csv_lines


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift."""
    return lines.infer_column_types(read_csv_lines(spark, data_dir))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines in rejected exports, with reasons, so that the sender can fix them."""
    return lines.malformed_lines(read_csv_lines(spark, data_dir))


def csv_header_mapped_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exports of any column layout into Bronze by header name, quarantining only their malformed lines."""
    root = resolve_output_root(spark, output_dir)
    return lines.ingest_by_header(
        read_csv_lines(spark, data_dir), f"{root}/bronze", f"{root}/quarantine"
    )


def bronze_append_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_run_dates: Sequence[str] = ("2025-01-01", "2025-07-01"),
) -> DataFrame:
    """Build the append-only Bronze history from runs with overlapping input and report which run loaded each batch.

    Each earlier run receives every batch completed before its date; the final run receives all batches.
    """
    root = resolve_output_root(spark, output_dir)
    bronze_df = read_bronze(spark, data_dir)
    for run_no, incoming_df in enumerate(
        [*history.batches_as_of(bronze_df, earlier_run_dates), bronze_df], start=1
    ):
        history.append_batches(incoming_df, root, run_no)
    return history.loaded_batches(spark, root)
