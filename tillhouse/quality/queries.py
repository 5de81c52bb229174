"""Data quality jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layout import resolve_output_root
from tillhouse.quality import diagnosis, gate, learning, rekeyed, repair, rules
from tillhouse.quality.checks import KnownNames
from tillhouse.sources.datasets import write_and_read_back
from tillhouse.sources.tables import read_bronze, read_table


def bronze_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the seven checks on the full Bronze table and return the results without raising on failed checks."""
    report_path = f"{resolve_output_root(spark, output_dir)}/quality_gate"
    return gate.validate(
        read_bronze(spark, data_dir), KnownNames.read(spark, data_dir), report_path
    )


def quality_gate_by_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each batch independently, publishing passing batches and holding failing batches in full."""
    output_root = resolve_output_root(spark, output_dir)
    known_names = KnownNames.read(spark, data_dir)
    return gate.publish_passing_batches(
        read_bronze(spark, data_dir),
        known_names,
        f"{output_root}/sales",
        f"{output_root}/batch_report",
    )


def quality_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail any check and return them with their failure reasons."""
    output_path = f"{resolve_output_root(spark, output_dir)}/sales"
    known_names = KnownNames.read(spark, data_dir)
    return gate.quarantine_failing_rows(
        read_bronze(spark, data_dir), known_names, output_path
    ).drop("ingested_at")


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the ``quality_rules`` table against its own pass threshold."""
    return rules.evaluate_rules(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "quality_rules")
    )


def quality_rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest quality rules from historical passing batches and evaluate them on a holdout of the newest ones."""
    return learning.suggest_rules(
        read_bronze(spark, data_dir), KnownNames.read(spark, data_dir)
    )


def price_band_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's expected price range from passing batches, to populate or refresh the catalogue's bands."""
    return learning.suggest_price_bands(
        read_bronze(spark, data_dir), KnownNames.read(spark, data_dir)
    )


def gate_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and invalid dates that the quality gate misses and that cause problems downstream."""
    return diagnosis.find_coverage_gaps(
        read_bronze(spark, data_dir), KnownNames.read(spark, data_dir)
    )


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order ids that fail the uniqueness check, distinguishing exact duplicates from conflicts."""
    return diagnosis.find_duplicate_orders(read_bronze(spark, data_dir))


def duplicate_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster order ids that are duplicate entries of the same sale."""
    return rekeyed.cluster_duplicate_orders(read_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze sale column: exact null count, distinct count, top value frequency and range."""
    return diagnosis.profile_columns(read_bronze(spark, data_dir))


def unknown_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each city and product name that the quality gate rejects."""
    return diagnosis.suggest_name_corrections(
        read_bronze(spark, data_dir), KnownNames.read(spark, data_dir)
    ).drop("is_tied")


def quarantine_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct quarantined rows that fail only on unambiguous misspellings, and write them out for reloading."""
    repaired_df = repair.repair_misspelled_names(
        read_bronze(spark, data_dir), KnownNames.read(spark, data_dir)
    )
    return write_and_read_back(
        repaired_df, f"{resolve_output_root(spark, output_dir)}/released"
    )


def missing_city_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cities from each customer's majority city."""
    return repair.impute_missing_cities(read_bronze(spark, data_dir))


def order_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected date for each sale whose order date is missing or would fail staging."""
    return repair.impute_order_dates(read_bronze(spark, data_dir))
