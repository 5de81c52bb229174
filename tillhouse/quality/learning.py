"""Infer additional data quality rules from batches that passed the quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    greatest,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from tillhouse.functions.money import safe_divide, sum_where
from tillhouse.operators.skew import lookup_join, filter_by_ids
from tillhouse.quality.checks import CHECKS, KnownNames
from tillhouse.quality.gate import batch_report
from tillhouse.quality.rules import compute_rule_counts
from tillhouse.reports.products import compute_price_quartiles
from tillhouse.schemas import SALE_COLUMNS, SOURCE_TABLES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

_MEASURE_COLUMNS = ("amount", "quantity")
_RANGE_QUANTILES = [0.001, 0.999]

# Allow some price variation even for products that have mostly sold at a single price.
_MIN_MARGIN = 1.25


def suggest_rules(
    bronze: DataFrame,
    known_names: KnownNames,
    false_positive_rate: float = 0.01,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Suggest per-batch rules in the format expected by :func:`~tillhouse.quality.rules.evaluate_rules`.

    Generate a ``not_null`` rule for each column the gate does not check for nulls, and a ``between``
    rule for the typical range of each measure. A rule's ``mostly`` is the strictest threshold met by all
    but ``false_positive_rate`` of the training batches. The newest ``holdout_fraction`` of passing batches
    is excluded from training; ``holdout_pass_rate`` is the fraction of those that would pass the rule.
    """
    passing_batch_ids = (
        batch_report(bronze, known_names).filter("passed").select("batch_id")
    )
    batch_arrivals = bronze.groupBy("batch_id").agg(
        F.max("ingested_at").alias("arrived_at")
    )
    passing_batches = materialize(batch_arrivals.join(passing_batch_ids, "batch_id"))
    arrival_day = unix_date(col("arrived_at").cast("date"))
    last_training_day = passing_batches.agg(
        percentile_approx(arrival_day, 1 - holdout_fraction)
    ).first()[0]
    split_df = lookup_join(
        bronze,
        passing_batches.select(
            "batch_id", (arrival_day <= lit(last_training_day)).alias("trains")
        ),
        "batch_id",
        "inner",
    )
    candidate_rules = _generate_candidate_rules(split_df.filter("trains"))

    is_training = col("trains")
    checked_count = col("checked_count")
    valid_count = checked_count - col("unexpected_count")
    pass_rates = materialize(
        compute_rule_counts(split_df, candidate_rules, by=["batch_id", "trains"])
        .filter(checked_count > 0)
        .withColumn("share", safe_divide(valid_count, checked_count))
    )
    threshold = (
        floor(
            percentile_approx(when(is_training, col("share")), false_positive_rate)
            * 1000
        )
        / 1000
    )
    rule_thresholds = (
        pass_rates.groupBy("rule_id").agg(threshold.alias("mostly")).dropna()
    )
    rule_metrics = (
        lookup_join(pass_rates, rule_thresholds, "rule_id", "inner")
        .groupBy("rule_id", "mostly")
        .agg(
            safe_divide(
                sum_where(is_training, valid_count),
                sum_where(is_training, checked_count),
            ).alias("observed_share"),
            count_if(is_training).alias("training_batches"),
            count_if(~is_training).alias("holdout_batches"),
            avg(when(~is_training, col("share") >= col("mostly")).cast("int")).alias(
                "holdout_pass_rate"
            ),
        )
    )
    return candidate_rules.drop("mostly").join(rule_metrics, "rule_id")


def suggest_price_bands(
    bronze: DataFrame,
    known_names: KnownNames,
    iqr_multiplier: float = 3.0,
    min_sales: int = 30,
) -> DataFrame:
    """Suggest a ``price_floor`` and ``price_ceiling`` for each product with at least ``min_sales`` in passing batches.

    A global amount range cannot distinguish an expensive product from a cheap one entered at ten times its price.
    Each band extends ``iqr_multiplier`` times the interquartile range (IQR) beyond the quartiles on a log
    scale, so mistyped prices that passed the gate do not widen it.
    """
    passing_batch_ids = materialize(
        batch_report(bronze, known_names).filter("passed").select("batch_id")
    )
    q1, q3 = col("q1_price"), col("q3_price")
    margin = greatest(F.pow(q3 / q1, iqr_multiplier), lit(_MIN_MARGIN))
    return (
        compute_price_quartiles(
            filter_by_ids(bronze, passing_batch_ids).dropna(subset="product")
        )
        .filter(col("sale_count") >= min_sales)
        .select(
            "product",
            (q1 / margin).alias("price_floor"),
            (q3 * margin).alias("price_ceiling"),
            "sale_count",
        )
    )


def _generate_candidate_rules(training_df: DataFrame) -> DataFrame:
    not_null_columns = {
        check.column for check in CHECKS if check.expectation == "not_null"
    }
    ranges = training_df.agg(
        *(
            percentile_approx(column, _RANGE_QUANTILES).alias(column)
            for column in _MEASURE_COLUMNS
        )
    ).first()
    rules = [
        ("not_null", column, None, None, None)
        for column in SALE_COLUMNS
        if column not in not_null_columns
    ]
    rules += [
        ("between", column, *map(float, ranges[column]), False)
        for column in _MEASURE_COLUMNS
        if ranges[column]
    ]
    rule_rows = (
        (rule_id, *rule, None, None) for rule_id, rule in enumerate(rules, start=1)
    )
    return create_local_dataframe(
        training_df.sparkSession, rule_rows, SOURCE_TABLES["quality_rules"]
    )
