"""Parse, validate and cast the lines of standard-layout files in a single pass."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, min_by, struct, when

from tillhouse.functions.csv_fields import STANDARD_HEADER
from tillhouse.ingest.landing import line_bytes, has_byte_order_mark
from tillhouse.ingest.lines import parse_records
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.scratch import ScratchTables


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed records and per-file validation results.

    ``sales`` holds every valid record with its ``file``, even if that file has errors elsewhere.
    ``files`` reports whether each file has a ``bad_header``, its ``malformed_lines`` count if the header is
    valid, and whether any line has ``bad_quoting``. Check ``files`` before publishing any records.
    """

    sales: DataFrame
    files: DataFrame


def parse_files(lines: DataFrame, scratch: ScratchTables) -> ParsedFiles:
    """Parse scanned ``lines``, which must include their position in the file as ``place``."""
    is_record = (col("line_text") != "").alias("is_record")
    staged_df = scratch.materialize(
        parse_records(lines).select(
            *_header_check_columns(), is_record, *SALE_COLUMNS, "reason"
        )
    )
    has_parse_error = col("is_record") & col("reason").isNotNull()
    bad_quoting = bool_or(col("reason") == "bad_quoting").alias("bad_quoting")
    file_stats = _aggregate_header_checks(
        staged_df, count_if(has_parse_error).alias("unparsed"), bad_quoting
    )
    # A valid header never parses as a record, so exclude it from the malformed count.
    malformed_count = (
        when(~col("bad_header"), col("unparsed") - 1)
        .otherwise(0)
        .alias("malformed_lines")
    )
    return ParsedFiles(
        staged_df.filter(col("reason").isNull()).select("file", *SALE_COLUMNS),
        scratch.materialize(
            file_stats.select("file", "bad_header", malformed_count, "bad_quoting")
        ),
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return the header position (``header_place``) and ``bad_header`` flag per ``file``, without parsing records."""
    return _aggregate_header_checks(lines.select(*_header_check_columns())).select(
        "file", "header_place", "bad_header"
    )


def _header_check_columns() -> list[Column | str]:
    is_standard = (col("line_text") == STANDARD_HEADER).alias("is_standard")
    return ["file", "file_bytes", "place", line_bytes().alias("bytes"), is_standard]


def _aggregate_header_checks(line_checks: DataFrame, *extra_aggs: Column) -> DataFrame:
    serial = when(col("place.split_start") == 0, col("place.serial"))
    file_stats = line_checks.groupBy("file", "file_bytes").agg(
        struct(
            lit(0).cast("long").alias("split_start"), F.min(serial).alias("serial")
        ).alias("header_place"),
        min_by("is_standard", serial).eqNullSafe(True).alias("is_standard"),
        F.sum("bytes").alias("bytes"),
        *extra_aggs,
    )
    return file_stats.withColumn(
        "bad_header", ~col("is_standard") | has_byte_order_mark(col("bytes"))
    )
