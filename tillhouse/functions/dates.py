"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    get,
    lit,
    month,
    trunc,
    weekday,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# A plain cast also accepts "2024", "2024-1-5", trailing text and the year 0.
_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?!(?s:.))"


def try_parse_date_sql(column: str) -> str:
    """Build SQL that parses a string column as a date, yielding null unless it is a valid date in exact ``yyyy-MM-dd`` format."""
    return f"CASE WHEN `{column}` RLIKE '{_DATE_PATTERN}' THEN try_cast(`{column}` AS DATE) END"


def parse_date_strict_sql(column: str) -> str:
    """Like :func:`try_parse_date_sql`, but the SQL raises an error on invalid dates. Nulls are preserved."""
    raise_error_sql = (
        f"raise_error(concat('{column} is not a real yyyy-MM-dd date: ', `{column}`))"
    )
    return f"CASE WHEN `{column}` IS NOT NULL THEN coalesce({try_parse_date_sql(column)}, {raise_error_sql}) END"


def try_parse_date(column: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in exact ``yyyy-MM-dd`` format."""
    return expr(try_parse_date_sql(column))


def is_invalid_date(column: str) -> Column:
    """Return true where the column cannot be parsed as a date. Nulls do not count as invalid."""
    return col(column).isNotNull() & try_parse_date(column).isNull()


def midnight(date_str: str) -> Column:
    """Return midnight on a ``yyyy-MM-dd`` date, for comparison with ``timestamp_ntz`` values."""
    return lit(date_str).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that consecutive months differ by one across year boundaries."""
    return (year(date_col) * 12 + month(date_col)).cast("long")


def days_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of days from ``start_date`` to ``end_date``."""
    return datediff(end_date, start_date).cast("long")


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(DAY_NAMES)), weekday(date_col))
