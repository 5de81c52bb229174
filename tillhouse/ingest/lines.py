"""Parse and validate CSV files stored as a table of lines: ``file_id``, ``line_no`` and ``line_text``.

A file's first line is its header and every other non-empty line is one record. Headers are joined
onto the records without repartitioning by file, so a large file is never collected into a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    size,
    transform,
    trim,
    try_element_at,
    when,
)

from tillhouse.functions.csv_fields import (
    STANDARD_HEADER,
    has_invalid_number,
    is_decimal_number,
    is_simple_record,
    split_fields,
    raw_column_name,
    to_integer,
    cast_sale_columns,
    unescape,
    unless_null_marker,
)
from tillhouse.functions.planning import evaluate_once
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.datasets import write_and_read_back, write_dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import repartition_small_scan


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` and ``header_line_no`` of each file."""
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header"),
    )


def extract_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines, inner-joined to ``headers`` on ``file_id``."""
    non_empty_lines = lines.filter(col("line_text") != "")
    return lookup_join(non_empty_lines, headers, "file_id", "inner").filter(
        col("line_no") != col("header_line_no")
    )


def parse_records(
    records: DataFrame,
    positions: Mapping[str, Column] | None = None,
    field_count: Column | int = len(SALE_COLUMNS),
) -> DataFrame:
    """Parse ``line_text``, adding the seven typed sale columns and an error ``reason`` (null for valid records).

    ``positions`` maps each column to its 1-based field index, or to null if the column is missing.
    ``field_count`` is the required number of fields. Both default to the standard layout.
    """
    positions = positions or {
        name: lit(index) for index, name in enumerate(SALE_COLUMNS, start=1)
    }
    fields = col("fields")
    reason = (
        when(fields.isNull(), "bad_quoting")
        .when(size(fields) != field_count, "field_count")
        .when(has_invalid_number(), "bad_number")
    )
    return (
        records.withColumn("fields", evaluate_once(split_fields(col("line_text"))))
        .withColumns(
            {
                raw_column_name(name): unescape(try_element_at(fields, index))
                for name, index in positions.items()
            }
        )
        .select("*", *cast_sale_columns())
        .select(*records.columns, *SALE_COLUMNS, evaluate_once(reason).alias("reason"))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return every line that blocks ingestion of its file, with the first ``reason`` that applies.

    The reasons are ``bad_header`` (which skips all further checks on the file), ``bad_quoting``,
    ``field_count`` and ``bad_number``.
    """
    headers = materialize(extract_headers(lines))
    is_standard = col("header").eqNullSafe(STANDARD_HEADER)
    bad_headers = headers.filter(~is_standard).select(
        "file_id",
        col("header_line_no").alias("line_no"),
        lit("bad_header").alias("reason"),
        col("header").alias("line_text"),
    )
    lines_to_validate = lines.filter(~is_simple_record(col("line_text")))
    parsed_df = parse_records(
        extract_records(lines_to_validate, headers.filter(is_standard).drop("header"))
    )
    return bad_headers.unionByName(
        parsed_df.filter(col("reason").isNotNull()).select(*bad_headers.columns)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all its values, as a DataFrame library would.

    Integer columns containing nulls and all-null columns are inferred as ``double``. A file with no
    usable records gets ``string`` columns, and a file with no parsable header is omitted.
    """
    headers = materialize(extract_headers(lines)).filter(col("header") != "")
    headers = headers.withColumn("names", split_fields(col("header"))).filter(
        col("names").isNotNull()
    )
    columns = headers.select("file_id", posexplode("names").alias("position", "name"))

    field_counts = headers.select(
        "file_id", "header_line_no", size("names").alias("width")
    )
    records = extract_records(
        repartition_small_scan(lines, "file_id", "line_no"), field_counts
    )
    text = col("text")
    column_stats = (
        records.withColumn("fields", evaluate_once(split_fields(col("line_text"))))
        .filter(size("fields") == col("width"))
        .select("file_id", posexplode("fields").alias("position", "field"))
        .withColumn("text", unless_null_marker(col("field")))
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("fields"),
            count(text).alias("value_count"),
            count(to_integer(text)).alias("integers"),
            count_if(is_decimal_number(text)).alias("numbers"),
        )
    )
    inferred_type = (
        when(col("fields") == 0, "string")
        .when(col("integers") == col("fields"), "bigint")
        .when(col("numbers") == col("value_count"), "double")
        .otherwise("string")
    )
    return (
        columns.join(column_stats, ["file_id", "position"], "left")
        .fillna(0, ["fields", "value_count"])
        .select(
            "file_id",
            (col("position") + 1).cast("long").alias("column_no"),
            unescape(col("name")).alias("column_name"),
            inferred_type.alias("inferred_type"),
            "value_count",
            (col("fields") - col("value_count")).alias("null_count"),
        )
    )


def ingest_by_header(
    lines: DataFrame, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite Bronze with the valid records from files of any layout, quarantine the rest and return Bronze.

    Fields are matched by header name, ignoring case and surrounding spaces. If a name is duplicated,
    the leftmost field is used. Unknown fields are ignored and missing ones are null. All records in a
    file without an ``order_id`` field get the reason ``bad_header``.
    """
    records = extract_records(
        repartition_small_scan(lines, "file_id", "line_no"),
        materialize(_infer_file_layouts(lines)),
    )
    records_to_validate = records.filter(
        ~(col("is_standard") & is_simple_record(col("line_text")))
    )
    is_valid = col("reason").isNull()
    invalid_df = _parse_by_layout(records_to_validate).filter(~is_valid)
    write_dataset(
        invalid_df.select("file_id", "line_no", "reason", "line_text"), quarantine_path
    )
    return write_and_read_back(
        _parse_by_layout(records).filter(is_valid).select("file_id", *SALE_COLUMNS),
        bronze_path,
    )


def _infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's field count (``width``) and the field index of each sale column (``<column>_at``)."""
    names = transform(split_fields(col("header")), lambda field: lower(trim(field)))
    positions = (
        nullif(array_position("names", name), lit(0)).cast("int").alias(f"{name}_at")
        for name in SALE_COLUMNS
    )
    is_standard = col("header").eqNullSafe(STANDARD_HEADER).alias("is_standard")
    headers = extract_headers(lines).withColumn("names", names)
    return headers.select(
        "file_id",
        "header_line_no",
        is_standard,
        size("names").alias("width"),
        *positions,
    )


def _parse_by_layout(records: DataFrame) -> DataFrame:
    positions = {name: col(f"{name}_at") for name in SALE_COLUMNS}
    reason = when(positions["order_id"].isNull(), "bad_header").otherwise(col("reason"))
    return parse_records(records, positions, col("width")).withColumn("reason", reason)
