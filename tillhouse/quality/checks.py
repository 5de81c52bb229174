"""The seven Bronze data quality checks, with helpers to flag and count failing rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions.money import or_zero
from tillhouse.functions.sales import with_finite_amount
from tillhouse.operators.skew import lookup_join, reduce_by_key
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table, create_local_dataframe

# Allowed cities and products used by the quality gate when no lists are provided.
DEFAULT_CITIES = ("Jakarta", "Bandung", "Surabaya", "Medan", "Makassar")
DEFAULT_PRODUCTS = ("Laptop", "Mouse", "Keyboard", "Monitor", "Headset", "Webcam")


@dataclass(frozen=True)
class Check:
    """An expectation on a column. ``failure`` is the name of the flag column that marks failing rows.

    Only ``not_null`` fails on nulls. ``unique`` fails every occurrence of a duplicate value, including the first.
    """

    failure: str
    expectation: str
    column: str


UNIQUE_ORDER_ID = Check("duplicate_order_id", "unique", "order_id")
CHECKS = (
    Check("null_order_id", "not_null", "order_id"),
    UNIQUE_ORDER_ID,
    Check("null_amount", "not_null", "amount"),
    Check("nonpositive_amount", "positive", "amount"),
    Check("nonpositive_quantity", "positive", "quantity"),
    Check("unknown_city", "in_set", "city"),
    Check("unknown_product", "in_set", "product"),
)
SINGLE_ROW_CHECKS = tuple(check for check in CHECKS if check is not UNIQUE_ORDER_ID)


@dataclass(frozen=True)
class KnownNames:
    """Reference tables of allowed values, with one row per ``city`` and one row per ``product`` respectively."""

    cities: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "KnownNames":
        """Read the reference tables from the source data directory."""
        return cls(
            read_table(spark, data_dir, "known_cities"),
            read_table(spark, data_dir, "known_products"),
        )

    @classmethod
    def listed(
        cls,
        spark: SparkSession,
        cities: Sequence[str] = DEFAULT_CITIES,
        products: Sequence[str] = DEFAULT_PRODUCTS,
    ) -> "KnownNames":
        """Build the reference tables from in-memory lists."""
        return cls(
            create_local_dataframe(spark, zip(set(cities)), "city string"),
            create_local_dataframe(spark, zip(set(products)), "product string"),
        )

    def of(self, column: str) -> DataFrame:
        """Return the allowed values for ``city`` or ``product``."""
        return {"city": self.cities, "product": self.products}[column].select(column)


def find_duplicate_values(
    df: DataFrame, column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of ``column`` that are duplicated within each group, with their ``count``."""
    keys = [*group_columns, column]
    non_null_df = df.filter(col(column).isNotNull())
    return reduce_by_key(
        non_null_df, keys, lambda subset_df: subset_df.groupBy(*keys).count()
    ).filter(col("count") > 1)


def flag_failures(
    bronze: DataFrame, known_names: KnownNames, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Add one boolean column per check, named after its failure. Non-finite amounts become null."""
    flagged_df = with_finite_amount(bronze)
    # The join on order ids may need a shuffle, so run it after the joins to the small reference tables.
    for check in sorted(checks, key=lambda check: check.expectation == "unique"):
        value = col(check.column)
        match_flag = col("_listed")
        match check.expectation:
            case "not_null":
                is_failure = value.isNull()
            case "positive":
                is_failure = value.isNotNull() & (value <= 0)
            case "in_set":
                flagged_df = _flag_matching_rows(
                    flagged_df, known_names.of(check.column)
                )
                is_failure = value.isNotNull() & match_flag.isNull()
            case "unique":
                flagged_df = _flag_matching_rows(
                    flagged_df,
                    materialize(
                        find_duplicate_values(bronze, check.column).drop("count")
                    ),
                )
                is_failure = match_flag.isNotNull()
            case other:
                raise ValueError(f"Unknown expectation {other!r}.")
        flagged_df = flagged_df.withColumn(check.failure, is_failure).drop("_listed")
    return flagged_df.select(*bronze.columns, *(check.failure for check in checks))


def fails_any(checks: Sequence[Check] = CHECKS) -> Column:
    """Return a predicate matching the rows from :func:`flag_failures` that fail at least one of ``checks``."""
    return reduce(or_, (col(check.failure) for check in checks))


def count_failures(
    bronze: DataFrame, known_names: KnownNames, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and the failure count of each check, per ``by`` group or for the whole table.

    The six row-level checks share one scan without shuffling rows; the uniqueness check shuffles only order ids.
    """
    row_level_counts = (
        flag_failures(bronze, known_names, SINGLE_ROW_CHECKS)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(check.failure).alias(check.failure)
                for check in SINGLE_ROW_CHECKS
            ),
        )
    )
    duplicate_counts = find_duplicate_values(bronze, UNIQUE_ORDER_ID.column, by)
    duplicate_counts = duplicate_counts.select(
        *by, col("count").alias(UNIQUE_ORDER_ID.failure)
    )
    count_columns = ["row_count", *(check.failure for check in CHECKS)]
    return (
        row_level_counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*(or_zero(F.sum(name)).alias(name) for name in count_columns))
    )


def _flag_matching_rows(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, lookup_df.withColumn("_listed", lit(True)), lookup_df.columns
    )
