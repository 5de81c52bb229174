"""Repeat purchase prediction using logistic regression.

The model is trained on a customer snapshot taken one horizon before the cutoff, so its labels are fully
observed by the cutoff. It then scores the snapshot taken at the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.functions.money import sum_where
from tillhouse.silver.cleaning import customer_sales
from tillhouse.sources.scratch import materialize

_RECENT_PERIODS_DAYS = (30, 90, 180)


def predict_repeat_purchases(
    bronze: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the ``probability`` that each customer who bought before ``cutoff`` buys again within the horizon.

    ``bought_again`` is the actual outcome, and the only column affected by sales on or after the cutoff.
    """
    visits = customer_sales(bronze).groupBy("customer_id", "order_date").count()
    snapshots = materialize(
        visits.groupBy("customer_id").agg(
            _build_snapshot(cutoff - timedelta(days=horizon_days), horizon_days).alias(
                "earlier"
            ),
            _build_snapshot(cutoff, horizon_days).alias("current"),
        )
    )
    training_df, scoring_df = (
        _build_features(snapshots.select("customer_id", f"{name}.*"))
        for name in ("earlier", "current")
    )

    num_examples, num_positives = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        labelled = training_df.select(
            array_to_vector(col("features")).alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)
        terms = (
            col("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # The regression needs both classes; fall back to the Laplace-smoothed base rate.
        probability = lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "customer_id", "prior_sales", probability.alias("probability"), "bought_again"
    )


def evaluate_predictions(predictions: DataFrame) -> Row:
    """Return ``area_under_roc`` (None unless both classes occur) and the ``predicted`` and ``actual`` purchase rates."""
    labelled = predictions.withColumn("label", col("bought_again").cast("double"))
    predicted, actual = labelled.agg(avg("probability"), avg("label")).first()
    has_both_classes = actual is not None and 0 < actual < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return Row(area_under_roc=auc, predicted=predicted, actual=actual)


def _build_snapshot(as_of_date: date, horizon_days: int) -> Column:
    """Aggregate a customer's visits before ``as_of_date`` and label whether they bought within the horizon."""
    age = datediff(lit(as_of_date), "order_date")
    is_past = age > 0
    return struct(
        sum_where(is_past, col("count")).alias("prior_sales"),
        count_if(is_past).alias("visits"),
        F.min(when(is_past, age)).alias("recency"),
        F.max(age).alias("tenure"),
        *(
            count_if(age.between(1, period)).alias(f"visits_{period}d")
            for period in _RECENT_PERIODS_DAYS
        ),
        bool_or(age.between(1 - horizon_days, 0)).alias("bought_again"),
    )


def _build_features(snapshots: DataFrame) -> DataFrame:
    """Build the model ``features`` for customers with at least one visit before the snapshot date."""
    customers = snapshots.filter(col("visits") > 0)
    visits_missed = col("recency") * col("visits") / col("tenure")
    raw_features = [
        "visits",
        "recency",
        "tenure",
        visits_missed,
        *(f"visits_{period}d" for period in _RECENT_PERIODS_DAYS),
    ]
    features = array(*map(log1p, raw_features)).alias("features")
    return customers.select("customer_id", "prior_sales", "bought_again", features)
