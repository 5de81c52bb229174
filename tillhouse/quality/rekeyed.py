"""Detect duplicate sales re-entered under a new order id, which the uniqueness check cannot catch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tillhouse.functions.sales import with_finite_amount
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join, reduce_by_key
from tillhouse.schemas import ORDER_VALUE_COLUMNS, SALE_COLUMNS
from tillhouse.sources.scratch import materialize


def cluster_duplicate_orders(bronze: DataFrame) -> DataFrame:
    """Cluster order ids linked by identical order values into connected components, ignoring rows with nulls.

    Each id gets an edge only to the smallest id with the same values, so the edge count is linear in the
    row count. An amended order has multiple versions and can merge clusters transitively. A hash
    prefilter drops rows whose values match no other id; the remaining rows are compared exactly.
    """
    hashed_df = (
        with_finite_amount(bronze)
        .select(*SALE_COLUMNS)
        .dropna()
        .withColumn("hash", xxhash64(*ORDER_VALUE_COLUMNS))
    )
    candidates = materialize(
        lookup_join(
            hashed_df,
            _find_shared_values(hashed_df, ["hash"]).select("hash"),
            "hash",
            "semi",
        ).drop("hash")
    )
    shared_values = _find_shared_values(candidates, ORDER_VALUE_COLUMNS)
    edges = lookup_join(candidates, shared_values, ORDER_VALUE_COLUMNS, "inner").filter(
        col("order_id") != col("first_id")
    )

    components = connected_components(edges.select("order_id", "first_id")).toDF(
        "order_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return lookup_join(components, cluster_sizes, "cluster_id").select(
        "order_id", "cluster_id", "cluster_size"
    )


def _find_shared_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the values of ``columns`` shared by multiple order ids, with the smallest id as ``first_id``."""

    def compute_id_ranges(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*columns).agg(
            F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id")
        )

    id_ranges = reduce_by_key(df, columns, compute_id_ranges)
    return materialize(
        id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")
    )
