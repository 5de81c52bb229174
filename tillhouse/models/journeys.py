"""Product ranking by PageRank over the transitions between customers' consecutive purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from tillhouse.operators.ordering import OrderedGroups
from tillhouse.operators.pagerank import pagerank
from tillhouse.silver.cleaning import customer_sales
from tillhouse.sources.scratch import materialize


def count_product_transitions(bronze: DataFrame) -> DataFrame:
    """Count how often (``weight``) a customer bought ``source`` immediately followed by a different ``target``.

    A first purchase or a repeat of the same product produces a self-loop of weight 0, so that
    every product is in the graph.
    """
    journeys = OrderedGroups(["customer_id"], ["order_date", "order_id", "product"])
    purchases = journeys.split(
        customer_sales(bronze).select(*journeys.group_by, *journeys.order_by).dropna()
    )
    return (
        journeys.with_previous(purchases, "product", "previous")
        .groupBy(
            coalesce("previous", "product").alias("source"),
            col("product").alias("target"),
        )
        .agg(count_if(col("previous") != col("product")).alias("weight"))
    )


def compute_product_pagerank(bronze: DataFrame) -> DataFrame:
    """Return each product's weighted in-degree, weighted out-degree and PageRank ``score``."""
    edges = materialize(count_product_transitions(bronze))
    incoming = edges.groupBy(col("target").alias("product")).agg(
        F.sum("weight").alias("in_weight")
    )
    outgoing = edges.groupBy(col("source").alias("product")).agg(
        F.sum("weight").alias("out_weight")
    )
    scores = pagerank(edges).withColumnRenamed("node", "product")
    ranked = (
        scores.join(incoming, "product", "left")
        .join(outgoing, "product", "left")
        .fillna(0)
    )
    return ranked.select("product", "in_weight", "out_weight", "score")
