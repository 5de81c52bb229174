"""Strict ingestion of CSV files into Bronze. Values are cast to the schema; validation is left to the quality gate."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tillhouse.errors import MalformedExtractError
from tillhouse.ingest.landing import (
    export_id,
    export_name,
    join_quoted_lines,
    position_in_file,
    quote_count,
    scan_lines,
)
from tillhouse.ingest.parsing import parse_files
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.datasets import write_and_read_back
from tillhouse.sources.scratch import ScratchTables

logger = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 1000


def ingest_exports(
    spark: SparkSession, landing_path: str, bronze_path: str, rejections_path: str
) -> DataFrame:
    """Overwrite Bronze with the valid exports in ``landing_path`` and return the written data.

    An export with a non-standard header or any malformed record is rejected in full.
    All rejections are written to ``rejections_path``, and the first thousand are also logged.
    """
    with ScratchTables() as scratch:
        parsed = parse_files(_read_lines_with_position(spark, landing_path), scratch)
        files_df = parsed.files.withColumn(
            "export", export_name(spark, landing_path, col("file"))
        )
        error_aggs = bool_or("bad_header").alias("bad_header"), F.sum(
            "malformed_lines"
        ).alias("malformed_lines")
        rejections_df = write_and_read_back(
            files_df.filter(_is_invalid_file()).groupBy("export").agg(*error_aggs),
            rejections_path,
        )
        for rejection in rejections_df.take(_MAX_LOGGED_REJECTIONS):
            logger.warning(
                "Refused %s: it has %s",
                rejection.export,
                _describe_file_error(rejection),
            )

        accepted_files_df = files_df.join(rejections_df, "export", "anti").select(
            "file", export_id(col("export")).alias("file_id")
        )
        bronze_df = write_and_read_back(
            lookup_join(parsed.sales, accepted_files_df, "file", "inner").select(
                "file_id", *SALE_COLUMNS
            ),
            bronze_path,
        )
    _log_ingest_summary(bronze_df, bronze_path)
    return bronze_df


def ingest_extract(
    spark: SparkSession, csv_path: str, bronze_path: str, multiline: bool = False
) -> int:
    """Overwrite Bronze with a single extract of one or more files and return the row count.

    A partial load would be mistaken for a complete one, so any parse error raises :class:`MalformedExtractError`
    and leaves Bronze unchanged. ``multiline`` allows line breaks in quoted fields; extracts that
    contain them take longer, because their lines must be merged into records first.
    """
    with ScratchTables() as scratch:
        lines_df = _read_lines_with_position(spark, csv_path)
        parsed = parse_files(lines_df, scratch)
        invalid_file = parsed.files.filter(_is_invalid_file()).first()
        if invalid_file and invalid_file.bad_quoting and multiline:
            lines_df = scratch.materialize(lines_df)
            _require_closed_quotes(lines_df)
            parsed = parse_files(join_quoted_lines(lines_df), scratch)
            invalid_file = parsed.files.filter(_is_invalid_file()).first()
        if invalid_file:
            raise MalformedExtractError(
                f"{invalid_file.file} has {_describe_file_error(invalid_file)}."
            )
        return _log_ingest_summary(
            write_and_read_back(parsed.sales.select(*SALE_COLUMNS), bronze_path),
            bronze_path,
        )


def _read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    return scan_lines(spark.read, path).withColumn("place", position_in_file())


def _is_invalid_file() -> Column:
    return col("bad_header") | (col("malformed_lines") > 0)


def _describe_file_error(file_summary: Row) -> str:
    return (
        "a bad header"
        if file_summary.bad_header
        else f"{file_summary.malformed_lines} malformed line(s)"
    )


def _require_closed_quotes(lines_df: DataFrame) -> None:
    invalid_file = (
        lines_df.groupBy("file")
        .agg(F.sum(quote_count()).alias("quotes"))
        .filter(col("quotes") % 2 == 1)
        .first()
    )
    if invalid_file:
        raise MalformedExtractError(
            f"{invalid_file.file} has a quote that is never closed."
        )


def _log_ingest_summary(bronze_df: DataFrame, path: str) -> int:
    row_count = bronze_df.count()
    logger.info(
        "Loaded %d rows into %s with the columns %s",
        row_count,
        path,
        ", ".join(bronze_df.columns),
    )
    return row_count
