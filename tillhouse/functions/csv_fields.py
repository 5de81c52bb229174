"""Strict RFC 4180 parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quoting and does not report why a record is invalid.
These expressions detect malformed lines and split lines with any number of fields.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from tillhouse.schemas import SALE_SCHEMA, SALE_COLUMNS

STANDARD_HEADER = ",".join(SALE_COLUMNS)

# Strings that spreadsheets and DataFrame libraries write to CSV files for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_SIMPLE_FIELDS = {
    LongType(): "[0-9]{0,18}+",
    DoubleType(): r"(?:[0-9]++(?:\.[0-9]++)?+)?+",
    StringType(): _FIELD,
}
_SIMPLE_RECORD = (
    rf"\A{','.join(_SIMPLE_FIELDS[field.dataType] for field in SALE_SCHEMA)}\z"
)


def is_simple_record(line: Column) -> Column:
    """Fast-path check that matches most standard-layout records. A match guarantees the record is well-formed."""
    return line.rlike(_SIMPLE_RECORD)


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields and strip enclosing quotes. Return null if a quote is unclosed or misplaced."""
    unquoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), unquoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return replace(field, lit('""'), lit('"'))


def unless_null_marker(text: Column) -> Column:
    """Return ``text``, or null if it is one of the ``NULL_MARKERS``."""
    return when(~text.isin(*NULL_MARKERS), text)


def to_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer. Return null for anything else, including ``2.0``."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def is_decimal_number(text: Column) -> Column:
    """Return true if ``text`` consists of digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_NUMBER)


def to_decimal_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not a decimal number."""
    return when(is_decimal_number(text), text.try_cast("double"))


_PARSERS_BY_TYPE = {
    LongType(): to_integer,
    DoubleType(): to_decimal_number,
    StringType(): unless_null_marker,
}


def raw_column_name(column: str) -> str:
    """Return the name of the column that holds a sale column's unquoted string value before casting."""
    return f"{column}_text"


def cast_sale_columns() -> list[Column]:
    """Cast the seven raw sale columns to their schema types. Unparseable numbers become null."""
    return [
        _PARSERS_BY_TYPE[field.dataType](col(raw_column_name(field.name))).alias(
            field.name
        )
        for field in SALE_SCHEMA
    ]


def has_invalid_number() -> Column:
    """Return true if :func:`cast_sale_columns` failed to parse an ID, amount or quantity that was not a missing value."""
    numeric_columns = (
        field.name for field in SALE_SCHEMA if field.dataType != StringType()
    )
    return reduce(
        or_,
        (
            isnull(name) & unless_null_marker(col(raw_column_name(name))).isNotNull()
            for name in numeric_columns
        ),
    )
