"""Staging layer: clean sales with ``order_date`` parsed as a date, for use by downstream models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tillhouse.errors import InvalidDateError
from tillhouse.functions.dates import is_invalid_date, parse_date_strict_sql
from tillhouse.schemas import CLEAN_SALE_SCHEMA
from tillhouse.sources.catalog import Namespace
from tillhouse.warehouse.descriptions import get_relation_description
from tillhouse.warehouse.load import CLEAN_TABLE

STAGING_VIEW = "stg_sales"

_STAGING_SELECT_EXPRS = (
    *(name for name in CLEAN_SALE_SCHEMA.names if name != "order_date"),
    f"{parse_date_strict_sql('order_date')} AS order_date",
)


def stage_sales(clean_df: DataFrame) -> DataFrame:
    """Return clean sales with ``order_date`` parsed. An invalid date fails on read instead of becoming null."""
    return clean_df.selectExpr(*_STAGING_SELECT_EXPRS)


def require_parseable_dates(clean_df: DataFrame) -> int:
    """Raise :class:`InvalidDateError` if an invalid date would fail staging. Otherwise return the row count."""
    has_invalid_date = is_invalid_date("order_date")
    row_count, invalid_count = clean_df.agg(
        count("*"), count_if(has_invalid_date)
    ).first()
    if invalid_count:
        example = clean_df.filter(has_invalid_date).first().order_date
        raise InvalidDateError(
            f"{invalid_count} sale(s) have no real yyyy-MM-dd order date, such as {example!r}."
        )
    return row_count


def publish_staging(warehouse: Namespace, models: Namespace) -> int:
    """Publish the staging view over the warehouse's clean table and return its row count.

    Dates are validated first, so an invalid date fails the build before any model is overwritten.
    """
    row_count = require_parseable_dates(warehouse.table(CLEAN_TABLE))
    models.replace_view(
        STAGING_VIEW,
        _STAGING_SELECT_EXPRS,
        warehouse,
        CLEAN_TABLE,
        get_relation_description(STAGING_VIEW),
    )
    return row_count


def read_staged_sales(models: Namespace) -> DataFrame:
    """Read the published staging view."""
    return models.view(STAGING_VIEW)
