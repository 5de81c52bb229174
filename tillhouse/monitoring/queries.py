"""Monitoring reports that run against a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.monitoring import anomalies, feeds, prices, reconciliation, timeliness
from tillhouse.sources.tables import read_bronze, read_table


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's row counts and revenue from Bronze through to the star schema."""
    return reconciliation.reconcile_layers(read_bronze(spark, data_dir))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that differ between Bronze and the order system's extract."""
    extract = read_table(spark, data_dir, "sales_extract")
    return reconciliation.reconcile_bronze_with_extract(
        read_bronze(spark, data_dir), extract
    )


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales priced outside their product's expected range, with the revenue impact."""
    return prices.find_price_violations(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "known_products")
    )


def price_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrected prices for sales whose decimal point appears to be off by one place."""
    return prices.find_decimal_shift_errors(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "known_products")
    )


def resend_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each city's monthly Silver revenue is overcounted because of resent orders."""
    return feeds.overcounted_revenue(read_bronze(spark, data_dir))


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's duplicate changes, no-op changes, and changes to unknown or deleted orders."""
    return feeds.audit_change_feed(
        read_table(spark, data_dir, "sales_changes"), read_bronze(spark, data_dir)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag by month, which determines the lookback window an incremental load needs."""
    return timeliness.compute_arrival_lags(read_bronze(spark, data_dir))


def delivery_volume_watch(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Flag missing or unusually sized nightly deliveries, which row-level checks cannot detect.

    Deliveries are expected through ``as_of``, which defaults to the date of the latest change in the
    order system's correction feed.
    """
    changes = read_table(spark, data_dir, "sales_changes")
    end_date = (
        date.fromisoformat(as_of)
        if as_of
        else changes.agg(F.max("changed_at").cast("date")).first()[0]
    )
    return timeliness.check_daily_volumes(read_bronze(spark, data_dir), end_date)


def correction_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the correction feed would change each city's monthly revenue."""
    return timeliness.corrected_revenue(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "sales_changes")
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue that arrived after month-end close, per city and month."""
    return timeliness.compute_restated_revenue(read_bronze(spark, data_dir))


def product_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each month's product mix differs from the month before."""
    return anomalies.compute_product_mix_drift(read_bronze(spark, data_dir))


def city_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of three or more consecutive days in which a known city reported no data."""
    return anomalies.find_reporting_gaps(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "known_cities")
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a city's revenue was far above or below its baseline for that weekday."""
    return anomalies.detect_revenue_anomalies(read_bronze(spark, data_dir))
