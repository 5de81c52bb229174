"""Data tests for the materialized star schema."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.errors import ModelTestError
from tillhouse.quality.checks import find_duplicate_values
from tillhouse.sources.catalog import Namespace
from tillhouse.sources.datasets import write_and_read_back
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.warehouse.dimensions import STAR_DIMENSIONS

logger = logging.getLogger(__name__)

_TEST_METADATA_SCHEMA = (
    "test_no bigint, model_name string, column_name string, test_name string"
)


@dataclass(frozen=True)
class ModelTest:
    """A data test on one column of a model.

    ``unique`` counts duplicated values and ``not_null`` counts rows with a null. ``relationship``
    counts distinct non-null values missing from the same column of the ``parent`` model.
    """

    model: str
    column: str
    name: str
    parent: str | None = None

    def failures(self, read_model: Callable[[str], DataFrame]) -> DataFrame:
        """Return one row per failure."""
        model_df = read_model(self.model)
        match self.name:
            case "unique":
                return find_duplicate_values(model_df, self.column)
            case "not_null":
                return model_df.filter(col(self.column).isNull())
            case "relationship":
                foreign_keys_df = model_df.select(self.column).dropna().distinct()
                return foreign_keys_df.join(
                    read_model(self.parent), self.column, "anti"
                )
            case other:
                raise ValueError(f"Unknown model test {other!r}.")


MODEL_TESTS = (
    ModelTest("fact_sales", "order_id", "unique"),
    ModelTest("fact_sales", "order_id", "not_null"),
    ModelTest("fact_sales", "city_id", "not_null"),
    ModelTest("fact_sales", "product_id", "not_null"),
    ModelTest("dim_city", "city_id", "unique"),
    ModelTest("dim_city", "city_id", "not_null"),
    ModelTest("dim_product", "product_id", "unique"),
    ModelTest("dim_product", "product_id", "not_null"),
)

# Optional, stricter tests: joining the fact table to any dimension must not drop or duplicate rows.
INTEGRITY_TESTS = (
    ModelTest("fact_sales", "date_id", "not_null"),
    *(
        ModelTest("fact_sales", dim.key, "relationship", parent=dim.table)
        for dim in STAR_DIMENSIONS
    ),
    ModelTest("dim_date", "date_id", "unique"),
    ModelTest("dim_date", "date_id", "not_null"),
    *(ModelTest(dim.table, dim.member, "unique") for dim in STAR_DIMENSIONS),
)


def evaluate(
    spark: SparkSession,
    read_model: Callable[[str], DataFrame],
    tests: Sequence[ModelTest] = MODEL_TESTS,
) -> DataFrame:
    """Build a single query that returns one result row per test.

    Each test reads one column, and ``not_null`` tests skip row groups whose Parquet statistics show no nulls.
    """
    numbered_tests = list(enumerate(tests, start=1))
    metadata_df = create_local_dataframe(
        spark,
        (
            (test_no, test.model, test.column, test.name)
            for test_no, test in numbered_tests
        ),
        _TEST_METADATA_SCHEMA,
    )
    failure_dfs = (
        test.failures(read_model).select(lit(test_no).cast("long").alias("test_no"))
        for test_no, test in numbered_tests
    )
    counts_df = (
        reduce(DataFrame.unionByName, failure_dfs)
        .groupBy("test_no")
        .agg(count("*").alias("failures"))
    )
    return (
        metadata_df.coalesce(1)
        .join(counts_df, "test_no", "left")
        .fillna(0)
        .withColumn("passed", col("failures") == 0)
    )


def run_tests(
    models: Namespace, report_path: str, tests: Sequence[ModelTest] = MODEL_TESTS
) -> DataFrame:
    """Run all tests, log each outcome, and return the report written to ``report_path``."""
    report_df = write_and_read_back(
        evaluate(models.spark, models.table, tests), report_path
    )
    _log_outcomes(report_df)
    return report_df


def enforce_tests(
    models: Namespace, report_path: str, tests: Sequence[ModelTest] = MODEL_TESTS
) -> None:
    """Like :func:`run_tests`, but raise :class:`ModelTestError` on failure. The tables are kept for inspection."""
    require_passed(
        write_and_read_back(evaluate(models.spark, models.table, tests), report_path)
    )


def require_passed(report_df: DataFrame) -> None:
    """Log each outcome in a stored report, and raise :class:`ModelTestError` if any test failed."""
    if failed_tests := _log_outcomes(report_df):
        raise ModelTestError(
            f"{len(failed_tests)} of {report_df.count()} model tests fail: {', '.join(failed_tests)}."
        )


def _log_outcomes(report_df: DataFrame) -> list[str]:
    """Log each outcome and return the labels of the failed tests."""
    failed_tests = []
    for result in sorted(report_df.collect()):
        test_label = f"{result.test_name} {result.model_name}.{result.column_name}"
        if result.passed:
            logger.info("PASS %s", test_label)
        else:
            logger.warning("FAIL %s: %d failures", test_label, result.failures)
            failed_tests.append(test_label)
    return failed_tests
