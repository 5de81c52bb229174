"""Streaming ingestion of CSV exports from the landing directory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, localtimestamp, when
from pyspark.sql.types import StructType

from tillhouse.functions.csv_fields import is_simple_record
from tillhouse.functions.money import or_zero
from tillhouse.ingest.landing import (
    export_id,
    export_name,
    position_in_file,
    scan_lines,
)
from tillhouse.ingest.lines import parse_records
from tillhouse.ingest.parsing import validate_headers
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import FILES_PER_MICRO_BATCH
from tillhouse.streaming.sinks import StreamingJob, StreamTarget

BRONZE_SCHEMA = StructType(
    [*StructType().add("file_id", "long"), *SOURCE_TABLES["bronze_sales"]]
)
QUARANTINE_SCHEMA = "file_id bigint, file string, reason string, line_text string"


def ingest_landing_folder(landing_dir: str, target: StreamTarget) -> StreamingJob:
    """Append valid records from new exports to ``bronze`` and invalid ones, as raw text, to ``quarantine``.

    Files must appear atomically, for example via a rename. All records in a file with a non-standard header
    are quarantined. Files of an export that land together share a ``batch_id`` greater than all earlier
    ones, so the nightly run can read this table. The job's result is an ingestion summary per export.
    """
    export_col = export_name(target.spark, landing_dir, col("file"))
    may_be_invalid = col("bad_header") | ~is_simple_record(col("line_text"))
    is_valid = col("reason").isNull()

    def parse_and_validate(records_df: DataFrame) -> DataFrame:
        reason = when(col("bad_header"), "bad_header").otherwise(col("reason"))
        return parse_records(records_df).withColumn("reason", reason)

    def load_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        lines_df = batch_df.withColumn("place", position_in_file())
        # The unpartitioned window is safe: it has one row per file, and files per micro-batch are capped.
        export_rank = (
            dense_rank()
            .over(Window.orderBy(export_id(export_col), export_col))
            .cast("long")
        )
        id_columns = {
            "file_id": export_id(export_col),
            "batch_id": micro_batch_id * FILES_PER_MICRO_BATCH + export_rank,
        }
        with cached(validate_headers(lines_df).withColumns(id_columns)) as files_df:
            joined_df = lookup_join(
                lines_df.filter(col("line_text") != ""), files_df, "file", "inner"
            )
            records_df = joined_df.filter("place != header_place").withColumn(
                "ingested_at", localtimestamp()
            )
            valid_df = parse_and_validate(records_df).filter(is_valid)
            invalid_df = parse_and_validate(records_df.filter(may_be_invalid)).filter(
                ~is_valid
            )
            target.write_batch(
                "bronze", micro_batch_id, valid_df.select(*BRONZE_SCHEMA.names)
            )
            target.write_batch(
                "quarantine",
                micro_batch_id,
                invalid_df.select("file_id", "file", "reason", "line_text"),
            )

    stream_df = scan_lines(
        target.spark.readStream.option("maxFilesPerTrigger", FILES_PER_MICRO_BATCH),
        landing_dir,
    )
    return StreamingJob(
        [target.for_each_batch("bronze", stream_df, load_batch)],
        lambda: _summarize_ingested_files(target),
    )


def _summarize_ingested_files(target: StreamTarget) -> DataFrame:
    loaded_df = target.read("bronze", BRONZE_SCHEMA).select("file_id", "quantity")
    quarantined_df = target.read("quarantine", QUARANTINE_SCHEMA).select(
        "file_id", "reason"
    )
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            count_if(col("reason").isNull()).alias("loaded_rows"),
            count("reason").alias("quarantined_rows"),
            or_zero(F.sum("quantity")).alias("loaded_units"),
        )
    )
