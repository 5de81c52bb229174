"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.sales import sales_revenue
from tillhouse.reports.customers import with_recency
from tillhouse.silver.cleaning import customer_sales

_RFM_COLUMNS = ("recency_days", "sale_count", "revenue")


def segment_customers(
    bronze: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 by descending mean revenue.

    Features are log-transformed and standardised before clustering. Otherwise the few largest accounts would
    each get a segment and everyone else would share one.
    """
    customer_metrics = (
        customer_sales(bronze)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            count("*").alias("sale_count"),
            sales_revenue().double().alias("revenue"),
        )
    )
    customers = with_recency(customer_metrics, "recency_days").select(
        "customer_id", *_RFM_COLUMNS
    )
    features = _standardised_log_features(customers)
    if not features:
        return customers.withColumn("segment", lit(1).cast("long"))
    features_df = customers.withColumn("features", array_to_vector(array(*features)))
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
        .fit(features_df)
        .transform(features_df)
    )

    clusters = (
        clustered.groupBy("prediction")
        .agg(avg("revenue").alias("mean_revenue"))
        .collect()
    )
    ids_by_revenue = [
        cluster.prediction
        for cluster in sorted(clusters, key=lambda cluster: -cluster.mean_revenue)
    ]
    segment = array_position(lit(ids_by_revenue), col("prediction"))
    return clustered.select(*customers.columns, segment.alias("segment"))


def _standardised_log_features(customers: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed RFM column, skipping columns with zero variance."""
    log_columns = [log1p(name) for name in _RFM_COLUMNS]
    moments = customers.agg(
        *(struct(avg(column), stddev_pop(column)) for column in log_columns)
    ).first()
    return [
        (column - mean) / stddev
        for column, (mean, stddev) in zip(log_columns, moments, strict=True)
        if stddev
    ]
