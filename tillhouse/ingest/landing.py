"""Read CSV exports from the landing directory.

An export is a top-level entry in that directory: either a CSV file or a directory of part files that each
start with the header. Its ``file_id`` is the last number in its name, so ``sales_1042.csv`` is export 1042.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.planning import evaluate_once
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"

_COMPRESSED_FILE = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read all lines under ``path``, with their ``file`` and input split offset (``split_start``).

    Lines are split on line feeds only. ``raw_text`` is everything before the line feed, and ``line_text``
    is the same text with one trailing carriage return removed.
    """
    lines = reader.options(recursiveFileLookup=True, lineSep="\n").text(path)
    return _with_line_text(
        lines.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("file_bytes"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("raw_text"),
        )
    )


def line_bytes() -> Column:
    return octet_length("raw_text") + 1


def has_byte_order_mark(bytes_read: Column) -> Column:
    """Check whether a file starts with a byte-order mark (BOM), given the sum of its :func:`line_bytes`.

    Spark's reader strips the BOM, so it can only be inferred from the file size exceeding the bytes read.
    It cannot be detected in compressed files.
    """
    return (col("file_bytes") > bytes_read) & ~col("file").rlike(_COMPRESSED_FILE)


def quote_count() -> Column:
    return regexp_count("raw_text", lit('"'))


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records by appending each line that starts inside quotes to the previous line.

    ``lines`` must be materialized and have a ``place`` column, and each file must contain an even number of
    quotes. Record boundaries are derived from running totals so that the work stays parallel.
    """
    quote_totals_df, _ = with_running_totals(
        lines, ["file", "place"], quotes=quote_count()
    )
    is_record_start = ((col("quotes") - quote_count()) % 2 == 0).cast("int")
    numbered_df, _ = with_running_totals(
        quote_totals_df, ["file", "place"], record_no=is_record_start
    )
    sorted_lines = sort_array(collect_list(struct("place", "raw_text")))
    records = numbered_df.groupBy("file", "file_bytes", "record_no").agg(
        F.min("place").alias("place"),
        array_join(sorted_lines["raw_text"], "\n").alias("raw_text"),
    )
    return _with_line_text(records)


def _with_line_text(lines: DataFrame) -> DataFrame:
    raw = col("raw_text")
    stripped = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
    return lines.withColumn("line_text", evaluate_once(stripped))


def position_in_file() -> Column:
    """Return a sort key for the lines of a file. Apply it directly to :func:`scan_lines`, before any shuffle.

    A task reads its splits in the same order on every attempt, so the values are stable across retries.
    """
    return struct("split_start", monotonically_increasing_id().alias("serial"))


def export_name(spark: SparkSession, landing_dir: str, file_path: Column) -> Column:
    """Return the name of the top-level entry in ``landing_dir`` that ``file_path`` belongs to."""
    depth = len(re.split("/+", Location(spark, landing_dir).uri().rstrip("/")))
    segments = split(file_path, "/+")
    name = coalesce(get(segments, depth), element_at(segments, -1))
    return url_decode(replace(name, lit("+"), lit("%2B")))


def export_id(name: Column) -> Column:
    """Extract the last number in an export's name, ignoring file extensions. Return null if there is none."""
    stem = regexp_replace(name, r"(\.[A-Za-z][A-Za-z0-9]*)+\z", "")
    return regexp_extract(stem, r"((?:(?<==)-)?[0-9]+)[^0-9]*\z", 1).try_cast("long")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into the table of lines expected by :mod:`tillhouse.ingest.lines`.

    ``file_id`` is the file's path. Large files are still read in parallel: lines are counted per
    split, and each split's line numbers are offset by the total of the preceding splits.
    """
    split_keys = ["file", "split_start"]
    serial = monotonically_increasing_id().alias("serial")
    lines = scan_lines(spark.read, path).select(
        *split_keys, serial, "file_bytes", line_bytes().alias("bytes"), "line_text"
    )
    lines = materialize(lines)
    split_stats = lines.groupBy(*split_keys, "file_bytes").agg(
        count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.max("serial").alias("last_serial"),
    )
    file_window = Window.partitionBy("file")
    line_offset = F.sum("lines").over(file_window.orderBy("split_start")) - col(
        "last_serial"
    )
    has_bom = has_byte_order_mark(F.sum("bytes").over(file_window))
    split_offsets = materialize(
        split_stats.select(
            *split_keys, line_offset.alias("shift"), has_bom.alias("has_mark")
        )
    )
    line_no = col("serial") + col("shift")
    bom = when(col("has_mark") & (line_no == 1), BYTE_ORDER_MARK).otherwise("")
    return lookup_join(lines, split_offsets, split_keys).select(
        col("file").alias("file_id"),
        line_no.alias("line_no"),
        concat(bom, "line_text").alias("line_text"),
    )
