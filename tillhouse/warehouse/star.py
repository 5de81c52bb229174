"""Full refresh of the star schema: three dimensions and the sales fact table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import is_invalid_date
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import FACT_SCHEMA
from tillhouse.session import map_concurrently
from tillhouse.sources.catalog import Namespace
from tillhouse.warehouse.descriptions import get_relation_description
from tillhouse.warehouse.dimensions import STAR_DIMENSIONS, Dimension
from tillhouse.warehouse.staging import publish_staging, stage_sales, read_staged_sales

logger = logging.getLogger(__name__)

FACT_TABLE = "fact_sales"
REJECTS_TABLE = "rejected_sales"


def fact_rows(
    sales: DataFrame,
    read_dimension: Callable[[str], DataFrame],
    also: Sequence[str] = (),
) -> DataFrame:
    """One fact per sale, with surrogate keys in place of its city, product and date.

    A value that is not in its dimension gets a null key. So does a null, even though the dimension
    has a row for it: that is how the model tests notice missing values. ``also`` names columns to carry along.
    """
    for dimension in STAR_DIMENSIONS:
        keys_df = read_dimension(dimension.table).select(
            col(dimension.member).alias(dimension.source), dimension.key
        )
        sales = lookup_join(sales, keys_df, dimension.source)
    return sales.select(*FACT_SCHEMA.names, *also)


def join_dimensions(
    facts_df: DataFrame, read_dimension: Callable[[str], DataFrame]
) -> DataFrame:
    """Add ``city``, ``product`` and ``order_date`` by joining each dimension on its surrogate key."""
    for dimension in STAR_DIMENSIONS:
        members_df = read_dimension(dimension.table).select(
            dimension.key, col(dimension.member).alias(dimension.source)
        )
        facts_df = lookup_join(facts_df, members_df, dimension.key)
    return facts_df


def write_model(models: Namespace, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite a model table and return the stored result."""
    stored_df = models.replace_table(table, rows, get_relation_description(table))
    logger.info("Built %s", models.qualified(table))
    return stored_df


def write_dimension(
    sales: DataFrame, models: Namespace, dimension: Dimension
) -> DataFrame:
    """Overwrite a dimension with the members found in the staged ``sales``."""
    return write_model(models, dimension.table, dimension.build(sales))


def write_dimensions(sales: DataFrame, models: Namespace) -> None:
    """Overwrite all three dimensions concurrently."""
    map_concurrently(
        models.spark,
        lambda dimension: write_dimension(sales, models, dimension),
        STAR_DIMENSIONS,
    )


def store_facts(sales: DataFrame, models: Namespace) -> DataFrame:
    """Overwrite the fact table. Keys are looked up in the stored dimensions to guarantee referential integrity."""
    return write_model(models, FACT_TABLE, fact_rows(sales, models.table))


def write_star_schema(sales: DataFrame, models: Namespace) -> None:
    """Overwrite the three dimensions and then the fact table."""
    write_dimensions(sales, models)
    store_facts(sales, models)


def build_models(warehouse: Namespace, models: Namespace) -> None:
    """Rebuild the staging view and the star schema from the warehouse's clean table."""
    publish_staging(warehouse, models)
    write_star_schema(read_staged_sales(models), models)


def write_star_schema_with_rejects(clean_df: DataFrame, models: Namespace) -> None:
    """Build the star schema from unvalidated sales, quarantining rows with invalid dates in the rejects table."""
    has_invalid_date = is_invalid_date("order_date")
    write_model(models, REJECTS_TABLE, clean_df.filter(has_invalid_date))
    write_star_schema(stage_sales(clean_df.filter(~has_invalid_date)), models)
