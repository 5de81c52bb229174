"""Product recommendations using item-to-item collaborative filtering.

Products are compared by the cosine similarity of their buyer sets. A product's score for a
customer is the sum of its similarities to the products they have purchased.
"""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from tillhouse.operators.itemsets import count_item_pairs
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.operators.tasks import Batches, map_cogroups, iter_sorted_groups
from tillhouse.silver.cleaning import customer_sales
from tillhouse.sources.scratch import materialize

_PURCHASES_PER_GROUP = 2**15


class Recommender:
    """Trains on sales of known products before ``cutoff`` and holds out the rest for evaluation.

    Internally, a product is identified by ``item``, its zero-based rank by number of buyers. Ties in score
    go to the more popular product.
    """

    def __init__(self, bronze: DataFrame, known_products: DataFrame, cutoff: date):
        sales = lookup_join(
            customer_sales(bronze), known_products.select("product"), "product", "semi"
        )
        is_before_cutoff = F.min("order_date") < cutoff
        purchases = materialize(
            sales.groupBy("customer_id", "product").agg(is_before_cutoff.alias("early"))
        )
        buyer_counts = (
            purchases.filter("early").groupBy("product").agg(count("*").alias("buyers"))
        )
        by_popularity = [desc("buyers"), "product"]
        ranked, totals = with_running_totals(
            buyer_counts, by_popularity, place=lit(1), sold=col("buyers")
        )
        self._products = materialize(
            ranked.select((col("place") - 1).alias("item"), "product", "buyers")
        )
        self._product_count = totals["place"]
        self._purchase_count = totals["sold"]
        self._later_purchases = purchases.filter(~col("early")).drop("early")
        # Purchases are deduplicated per customer and product, so these arrays are bounded by the catalogue size.
        self._owned = materialize(
            lookup_join(purchases.filter("early"), self._products, "product", "inner")
            .groupBy("customer_id")
            .agg(sort_array(collect_list("item")).alias("items"))
        )

    def recommend(self, top_k: int = 5, slice_items: int = 128) -> DataFrame:
        """Return each customer's ``top_k`` unpurchased products, with ``rec_rank`` and ``score``.

        Customers are hashed into buckets. Each bucket is joined to the similarities of only its purchased products
        and scored ``slice_items`` candidates at a time. Short lists are padded with best sellers at score 0.
        """
        bucket = pmod(
            xxhash64("customer_id"),
            lit(self._purchase_count // _PURCHASES_PER_GROUP + 1),
        )
        customers = self._owned.withColumn("group", bucket)
        slices = self._similarities().groupBy(
            "item", floor(col("candidate") / slice_items).alias("slice")
        )
        similarities = materialize(
            slices.agg(collect_list(struct("candidate", "similarity")).alias("similar"))
        )
        bucket_items = materialize(
            customers.select("group", explode("items").alias("item")).distinct()
        )

        def rank_items(
            customer_batch: pa.RecordBatch, similarity_batches: Batches
        ) -> Batches:
            yield _top_unpurchased_items(
                customer_batch, similarity_batches, top_k, slice_items
            )

        schema = "customer_id bigint, item bigint, score double"
        similar_items = map_cogroups(
            customers,
            salted_join(bucket_items, similarities, ["item"]),
            ["group"],
            rank_items,
            schema,
            order_by=["slice"],
        )
        candidates = similar_items.unionByName(
            self._best_sellers(top_k).drop("rec_rank")
        ).repartition("customer_id")
        scored = candidates.groupBy("customer_id", "item").agg(
            F.max("score").alias("score")
        )
        rec_rank = row_number().over(
            Window.partitionBy("customer_id").orderBy(desc("score"), "item")
        )
        return self._named(
            scored.withColumn("rec_rank", rec_rank).filter(col("rec_rank") <= top_k)
        )

    def most_popular(self, top_k: int = 5) -> DataFrame:
        """Return the popularity baseline: each customer's ``top_k`` unpurchased products by number of buyers."""
        return self._named(self._best_sellers(top_k))

    def hit_rate(self, recommendations: DataFrame) -> Row:
        """Count returning ``customers`` who bought a product new to them, and the ``hits`` who bought a recommended one."""
        outcomes = self._later_purchases.join(self._owned, "customer_id", "semi").join(
            recommendations, ["customer_id", "product"], "left"
        )
        customers = outcomes.groupBy("customer_id").agg(
            (count("rec_rank") > 0).alias("hit")
        )
        return customers.agg(
            count("*").alias("customers"), count_if("hit").alias("hits")
        ).first()

    def _similarities(self) -> DataFrame:
        """Compute the cosine ``similarity`` of each ``item`` to each ``candidate`` that it shares a buyer with."""
        pairs = count_item_pairs(
            self._owned.select(
                col("customer_id").alias("basket"), explode("items").alias("item")
            )
        )
        for side in ("a", "b"):
            buyer_counts = self._products.select("item", "buyers").toDF(
                f"item_{side}", f"buyers_{side}"
            )
            pairs = pairs.join(buyer_counts, f"item_{side}")
        cosine = col("baskets") / (sqrt("buyers_a") * sqrt("buyers_b"))
        symmetric_pairs = stack(lit(2), "item_a", "item_b", "item_b", "item_a")
        return pairs.select(symmetric_pairs, cosine).toDF(
            "item", "candidate", "similarity"
        )

    def _best_sellers(self, top_k: int) -> DataFrame:
        max_item = (
            least(size("items") + top_k, lit(self._product_count)).cast("long") - 1
        )
        unpurchased = F.slice(
            array_except(sequence(lit(0), max_item), "items"), 1, top_k
        )
        candidates = self._owned.select(
            "customer_id", posexplode(unpurchased).alias("place", "item")
        )
        return candidates.select(
            "customer_id",
            "item",
            (col("place") + 1).alias("rec_rank"),
            lit(0.0).alias("score"),
        )

    def _named(self, recommendations: DataFrame) -> DataFrame:
        with_products = lookup_join(
            recommendations, self._products.select("item", "product"), "item"
        )
        return with_products.select(
            "customer_id", col("rec_rank").cast("long"), "product", "score"
        )


def _top_unpurchased_items(
    customers: pa.RecordBatch, similarities: Batches, top_k: int, slice_items: int
) -> pa.RecordBatch:
    """Return each customer's ``top_k`` items with a positive score. Slices are sorted, so lower item IDs win ties."""
    purchased = customers["items"].flatten().to_numpy()
    sizes = pc.list_value_length(customers["items"]).to_numpy()
    customer_idx, (distinct_items, inverse) = np.repeat(
        np.arange(len(sizes)), sizes
    ), np.unique(purchased, return_inverse=True)
    best_scores = np.zeros((len(sizes), top_k))
    best_items = np.zeros((len(sizes), top_k), np.int64)
    for batches in iter_sorted_groups(similarities, ["slice"]):
        sparse = pa.concat_batches(list(batches))
        first_item = sparse["slice"][0].as_py() * slice_items
        matrix = np.zeros((len(distinct_items), slice_items))
        candidates, values = (
            column.to_numpy() for column in sparse["similar"].flatten().flatten()
        )
        row_idx = np.searchsorted(
            distinct_items,
            sparse["item"].take(pc.list_parent_indices(sparse["similar"])),
        )
        matrix[row_idx, candidates - first_item] = values

        scores = np.add.reduceat(matrix[inverse], np.cumsum(sizes) - sizes)
        in_slice = (purchased >= first_item) & (purchased < first_item + slice_items)
        scores[customer_idx[in_slice], purchased[in_slice] - first_item] = 0
        scores = np.hstack([best_scores, scores])
        items = np.hstack(
            [best_items, np.tile(first_item + np.arange(slice_items), (len(sizes), 1))]
        )
        best_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
        best_scores = np.take_along_axis(scores, best_idx, axis=1)
        best_items = np.take_along_axis(items, best_idx, axis=1)
    is_positive = best_scores > 0
    customer_ids = customers["customer_id"].take(is_positive.nonzero()[0])
    return pa.record_batch(
        {
            "customer_id": customer_ids,
            "item": best_items[is_positive],
            "score": best_scores[is_positive],
        }
    )
