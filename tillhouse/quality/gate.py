"""Quality gate enforcement modes: fail the pipeline, hold failing batches, or quarantine failing rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    split,
    struct,
    when,
)

from tillhouse.errors import QualityGateError
from tillhouse.operators.skew import lookup_join
from tillhouse.quality.checks import (
    CHECKS,
    KnownNames,
    count_failures,
    fails_any,
    flag_failures,
)
from tillhouse.sources.datasets import (
    read_dataset,
    write_and_read_back,
    without_partition_sort,
    write_dataset,
)

logger = logging.getLogger(__name__)


def gate_report(bronze: DataFrame, known_names: KnownNames) -> DataFrame:
    """Return one row per check with its unexpected row count. Any unexpected row fails the check."""
    result_structs = (
        struct(
            lit(check_no).cast("long").alias("check_no"),
            lit(check.expectation).alias("expectation"),
            lit(check.column).alias("column_name"),
            col("row_count").alias("element_count"),
            col(check.failure).alias("unexpected_count"),
        )
        for check_no, check in enumerate(CHECKS, start=1)
    )
    report = count_failures(bronze, known_names).select(inline(array(*result_structs)))
    return report.withColumn("success", col("unexpected_count") == 0)


def validate(bronze: DataFrame, known_names: KnownNames, report_path: str) -> DataFrame:
    """Run all checks, log each result, and return the report written to ``report_path``."""
    report = write_and_read_back(gate_report(bronze, known_names), report_path)
    for result in sorted(report.collect()):
        if result.success:
            logger.info("PASS %s %s", result.expectation, result.column_name)
        else:
            logger.warning(
                "FAIL %s %s: %d rows",
                result.expectation,
                result.column_name,
                result.unexpected_count,
            )
    return report


def enforce(bronze: DataFrame, known_names: KnownNames, report_path: str) -> int:
    """Run :func:`validate` and raise :class:`QualityGateError` on failure. Return the number of rows checked."""
    results = sorted(validate(bronze, known_names, report_path).collect())
    failed_checks = [
        f"{result.expectation} {result.column_name}"
        for result in results
        if not result.success
    ]
    if failed_checks:
        raise QualityGateError(
            f"Bronze fails {len(failed_checks)} of {len(results)} checks: {', '.join(failed_checks)}."
        )
    return results[0].element_count


def batch_report(bronze: DataFrame, known_names: KnownNames) -> DataFrame:
    """Return failure counts and a ``passed`` flag per batch. Order ids only need to be unique within a batch."""
    max_failure_count = greatest(*(check.failure for check in CHECKS))
    return count_failures(bronze, known_names, by=["batch_id"]).withColumn(
        "passed", max_failure_count == 0
    )


def publish_passing_batches(
    bronze: DataFrame, known_names: KnownNames, output_path: str, report_path: str
) -> DataFrame:
    """Write each batch to the ``outcome=published`` or ``outcome=held`` partition of ``output_path``; return the report."""
    report = write_and_read_back(batch_report(bronze, known_names), report_path)
    outcomes = report.select(
        "batch_id", when(col("passed"), "published").otherwise("held").alias("outcome")
    )
    with without_partition_sort(bronze.sparkSession):
        write_dataset(
            lookup_join(bronze, outcomes, "batch_id").select(
                *bronze.columns, "outcome"
            ),
            output_path,
            ["outcome"],
        )
    return report


def quarantine_failing_rows(
    bronze: DataFrame, known_names: KnownNames, output_path: str
) -> DataFrame:
    """Sort rows into ``outcome=accepted`` and ``outcome=quarantined`` below ``rows_path``, in one pass.

    Returns the quarantined rows as stored, each with the list of its ``failed_checks``.
    """
    failure_names = (when(col(check.failure), check.failure) for check in CHECKS)
    labeled_df = flag_failures(bronze, known_names).select(
        *bronze.columns,
        when(fails_any(), split(concat_ws(",", *failure_names), ",")).alias(
            "failed_checks"
        ),
        when(fails_any(), "quarantined").otherwise("accepted").alias("outcome"),
    )
    with without_partition_sort(bronze.sparkSession):
        write_dataset(labeled_df, output_path, ["outcome"])
    written_df = read_dataset(bronze.sparkSession, output_path, labeled_df.schema)
    return written_df.filter(col("outcome") == "quarantined").drop("outcome")
