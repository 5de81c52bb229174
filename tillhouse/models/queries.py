"""Entry points that run the models on a directory of source tables. Predictive models log their holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import demand, elasticity, journeys, repeat_purchase, segments
from tillhouse.models.recommendations import Recommender
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_bronze, read_table

logger = logging.getLogger(__name__)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-12-04"
) -> DataFrame:
    """Forecast each product's daily units for four weeks from the cutoff, alongside the actuals."""
    known_products = read_table(spark, data_dir, "known_products")
    forecast = demand.forecast_demand(
        read_bronze(spark, data_dir), known_products, date.fromisoformat(cutoff)
    )
    errors = demand.sum_squared_errors(forecast)
    logger.info(
        "Total squared error: forecast %.1f, four-week mean %.1f",
        errors.forecast,
        errors.baseline,
    )
    return forecast


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-10-03"
) -> DataFrame:
    """Predict each customer's purchase probability for the 90 days from the cutoff, alongside the actual outcome."""
    bronze = read_bronze(spark, data_dir)
    predictions = materialize(
        repeat_purchase.predict_repeat_purchases(bronze, date.fromisoformat(cutoff))
    )
    logger.info(
        "Quality on the held-out days: %s",
        repeat_purchase.evaluate_predictions(predictions).asDict(),
    )
    return predictions


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour, numbered by descending mean revenue."""
    return segments.segment_customers(read_bronze(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01"
) -> DataFrame:
    """Recommend five unpurchased products to each customer who bought before the cutoff."""
    known_products = read_table(spark, data_dir, "known_products")
    recommender = Recommender(
        read_bronze(spark, data_dir), known_products, date.fromisoformat(cutoff)
    )
    recommendations = materialize(recommender.recommend())
    metrics = recommender.hit_rate(recommendations)
    baseline = recommender.hit_rate(recommender.most_popular())
    logger.info(
        "Hits among %d later buyers: model %d, best sellers %d",
        metrics.customers,
        metrics.hits,
        baseline.hits,
    )
    return recommendations


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in each product's units per order for a 1% price increase."""
    return elasticity.estimate_price_elasticity(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "known_products")
    )


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product by PageRank over customers' consecutive purchases."""
    return journeys.compute_product_pagerank(read_bronze(spark, data_dir))
