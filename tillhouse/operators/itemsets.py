"""Exact co-occurrence counts and frequent itemset mining over baskets.

``entries`` is a materialized table with one row per (``basket``, ``item``) pair and no duplicates or nulls.
To handle skew, large baskets and very frequent items are both split across tasks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.ordering import with_dense_key
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.operators.tasks import Batches, map_cogroups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_CANDIDATES_PER_STEP = 1024


def count_item_pairs(entries: DataFrame, block_size: int = 512) -> DataFrame:
    """Return each co-occurring pair ``item_a`` < ``item_b`` and the number of ``baskets`` that contain both.

    Large baskets are split into blocks of about ``block_size`` items, with one row per pair of blocks.
    Pairs are counted as they are generated, so a task never holds all of a basket's pairs in memory.
    """
    block_counts = entries.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    large_baskets = materialize(block_counts.filter(col("blocks") > 1))
    blocks = (
        lookup_join(entries, large_baskets, "basket")
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    first_items = blocks.select("items", posexplode("items").alias("place", "item_a"))
    pairs = first_items.select(
        "item_a",
        explode(F.slice("items", col("place") + 2, F.size("items"))).alias("item_b"),
    )
    if not large_baskets.isEmpty():
        pairs = pairs.union(
            _pairs_across_blocks(materialize(blocks.filter(col("blocks").isNotNull())))
        )
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    def get_block_items(condition: Column) -> Column:
        """Return the matching block's items. An empty block gives null, which produces no pairs."""
        return first(when(condition, col("items")), ignorenulls=True)

    block = col("block")
    other_block = col("other")
    block_pairs = (
        blocks.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter(block != other_block)
        .withColumn(
            "meeting",
            struct("basket", least(block, other_block), greatest(block, other_block)),
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), "meeting")
        .groupBy("meeting")
        .agg(
            get_block_items(block < other_block).alias("left"),
            get_block_items(block > other_block).alias("right"),
        )
    )
    item_pairs = block_pairs.select(explode("left").alias("left"), "right").select(
        "left", explode("right").alias("right")
    )
    return item_pairs.select(least("left", "right"), greatest("left", "right"))


def find_frequent_itemsets(
    entries: DataFrame, min_baskets: int, max_size: int, baskets_per_bucket: int = 16384
) -> DataFrame:
    """Return the sorted ``items`` and support count (``baskets``) of frequent itemsets of size 2 to ``max_size``.

    Items in fewer than ``min_baskets`` baskets are pruned first. Itemsets then grow one item at a time, as in
    Apriori (Agrawal and Srikant, 1994); Spark's FP-Growth has no size limit and would enumerate every subset of
    the items shared by a few very large baskets. A candidate is counted only in the baskets that contain its
    first item, which are hashed into buckets of about ``baskets_per_bucket``.
    """
    is_frequent = col("baskets") >= min_baskets
    item_counts = entries.groupBy(col("item").alias("name")).agg(
        count("*").alias("baskets")
    )
    items = with_dense_key(item_counts.filter(is_frequent), ["name"], "item")
    encoded = lookup_join(
        entries.withColumnRenamed("item", "name"),
        items.drop("baskets"),
        "name",
        "inner",
    )
    encoded = materialize(encoded.drop("name"))

    pairs = (
        count_item_pairs(encoded)
        .filter(is_frequent)
        .select(array("item_a", "item_b").alias("items"), "baskets")
    )
    levels = [materialize(pairs)]
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], size))
        if candidates.isEmpty():
            break
        first_items = items.join(
            candidates.select(col("items")[0].alias("item")).distinct(), "item"
        )
        bucket_counts = materialize(
            first_items.select(
                "item", ceil(col("baskets") / baskets_per_bucket).alias("parts")
            )
        )
        levels.append(
            materialize(
                _count_support(encoded, candidates, bucket_counts, size).filter(
                    is_frequent
                )
            )
        )
    return reduce(
        DataFrame.unionByName,
        (_named(level, items, size) for size, level in enumerate(levels, start=2)),
    )


def _generate_candidates(previous_level: DataFrame, size: int) -> DataFrame:
    """Return the itemsets of ``size`` items whose subsets of ``size - 1`` items are all in ``previous_level``."""
    items = col("items")
    prefixes = previous_level.select(
        F.slice(items, 2, size - 2).alias("middle"), F.slice(items, 1, 1).alias("first")
    )
    suffixes = previous_level.select(F.slice(items, 1, size - 2).alias("middle"), items)
    candidates = salted_join(prefixes, suffixes, ["middle"]).select(
        concat("first", items).alias("items")
    )
    subsets = previous_level.select(items.alias("subset"))
    for omitted_index in range(1, size - 1):
        candidates = candidates.withColumn(
            "subset", array_remove(items, items[omitted_index])
        )
        candidates = candidates.join(subsets, "subset", "semi")
    return candidates.select(items)


def _count_support(
    entries: DataFrame, candidates: DataFrame, bucket_counts: DataFrame, size: int
) -> DataFrame:
    """Count the baskets that contain each candidate, by intersecting one bitmap of baskets per item."""
    baskets = entries.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    baskets = materialize(baskets.filter(F.size("items") >= size))
    exploded = baskets.select("*", posexplode("items").alias("place", "item"))
    suffixes = lookup_join(
        exploded.filter(F.size("items") - col("place") >= size),
        bucket_counts,
        "item",
        "inner",
    ).select(
        "item",
        pmod(xxhash64("basket"), "parts").alias("part"),
        F.slice("items", col("place") + 2, F.size("items")).alias("items"),
    )
    keyed_candidates = lookup_join(
        candidates.withColumn("item", col("items")[0]), bucket_counts, "item"
    )
    replicated = keyed_candidates.select(
        "item", explode(sequence(lit(0), col("parts") - 1)).alias("part"), "items"
    )

    def count_bucket_support(
        basket_batch: pa.RecordBatch, candidate_batches: Batches
    ) -> Batches:
        encoded_items = basket_batch["items"].flatten().dictionary_encode()
        basket_indices = pc.list_parent_indices(basket_batch["items"]).to_numpy()
        # The extra all-zero last row represents items that appear in none of these baskets.
        bitmaps = np.zeros(
            (len(encoded_items.dictionary) + 1, len(basket_batch) // 64 + 1), np.int64
        )
        np.bitwise_or.at(
            bitmaps,
            (encoded_items.indices.to_numpy(), basket_indices // 64),
            1 << basket_indices % 64,
        )
        for batch in candidate_batches:
            for start in range(0, len(batch), _CANDIDATES_PER_STEP):
                itemsets = batch["items"].slice(start, _CANDIDATES_PER_STEP)
                bitmap_rows = (
                    pc.index_in(itemsets.flatten(), encoded_items.dictionary)
                    .fill_null(-1)
                    .to_numpy()
                    .reshape(-1, size)
                )
                intersection = np.bitwise_and.reduce(
                    bitmaps[bitmap_rows[:, 1:]], axis=1
                ).view(np.uint64)
                support = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
                yield pa.record_batch({"items": itemsets, "baskets": support}).filter(
                    support > 0
                )

    partial_counts = map_cogroups(
        suffixes,
        replicated,
        ["item", "part"],
        count_bucket_support,
        "items array<bigint>, baskets bigint",
    )
    return partial_counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))


def _named(itemsets: DataFrame, items: DataFrame, size: int) -> DataFrame:
    name_cols = [f"name_{index}" for index in range(size)]
    for index, name_col in enumerate(name_cols):
        name_lookup = items.select("item", col("name").alias(name_col))
        itemsets = lookup_join(
            itemsets.withColumn("item", col("items")[index]), name_lookup, "item"
        )
    return itemsets.select(array(*name_cols).alias("items"), "baskets")
