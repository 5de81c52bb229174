"""Data dictionary generation for a persisted warehouse."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tillhouse.sources.catalog import Namespace
from tillhouse.warehouse.dimensions import STAR_DIMENSIONS
from tillhouse.warehouse.load import CLEAN_TABLE, TOTALS_TABLE
from tillhouse.warehouse.staging import STAGING_VIEW
from tillhouse.warehouse.star import FACT_TABLE


def register_warehouse_relations(warehouse: Namespace, models: Namespace) -> list[str]:
    """Register the loaded tables, staging view and star schema in this session and return their qualified names."""
    tables = [(warehouse, CLEAN_TABLE), (warehouse, TOTALS_TABLE), (models, FACT_TABLE)]
    tables += [(models, dimension.table) for dimension in STAR_DIMENSIONS]
    for namespace, table in tables:
        namespace.table(table)
    models.view(STAGING_VIEW)
    return [
        namespace.qualified(name)
        for namespace, name in (*tables, (models, STAGING_VIEW))
    ]


def build_data_dictionary(warehouse: Namespace, models: Namespace) -> DataFrame:
    """Return one row per column of each relation, with its data type, row and null counts, and catalog descriptions."""
    spark = models.spark

    def describe_relation(name: str) -> DataFrame:
        relation = spark.catalog.getTable(name)
        df = spark.table(name)
        column_structs = (
            struct(
                lit(relation.name).alias("relation_name"),
                lit(field.name).alias("column_name"),
                lit("view" if relation.tableType == "VIEW" else "table").alias(
                    "relation_type"
                ),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                (count("*") - count(field.name)).alias("null_count"),
                lit(relation.description).cast("string").alias("relation_description"),
                lit(field.metadata.get("comment"))
                .cast("string")
                .alias("column_description"),
            )
            for field in df.schema
        )
        return df.agg(array(*column_structs).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.unionByName,
        map(describe_relation, register_warehouse_relations(warehouse, models)),
    )
