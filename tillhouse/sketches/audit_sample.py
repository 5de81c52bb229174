"""Deterministic random sampling of sales, independent of input order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    count,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.scratch import materialize

_STRATUM_COLUMNS = ("city", "order_size")
_OUTPUT_COLUMNS = ("order_id", "product", "amount", "quantity")
_BITS_PER_PASS = 8


def stratified_sample(
    bronze: DataFrame, size: int = 20, seed: int = 0, cell_rows: int = 10_000
) -> DataFrame:
    """Uniformly sample ``size`` sales per city and order size, or all sales if the stratum has fewer.

    Each stratum is logically ordered by a content hash and sampled by position, so duplicate sales each have
    an equal chance. No full sort is needed: row counts per hash prefix locate the bucket (``cell``) holding
    each position, longer prefixes narrow it to about ``cell_rows`` rows, and only the sales in those buckets
    are shuffled.
    """
    sale = struct(*_OUTPUT_COLUMNS)
    sales_df = clean_sales(bronze).select(
        struct(*_STRATUM_COLUMNS).alias("stratum"), sale.alias("sale")
    )
    sale_hash = xxhash64(lit(seed), "sale")

    def hash_prefix(prefix_bits: int) -> Column:
        return (
            shiftright(sale_hash, 64 - prefix_bits)
            if prefix_bits
            else lit(0).cast("long")
        )

    def count_by(sub_bucket: Column, df: DataFrame) -> DataFrame:
        return df.groupBy("stratum", "cell", sub_bucket.alias("part")).agg(
            count("*").alias("rows"),
            (F.min(sale_hash) != F.max(sale_hash)).alias("is_mixed"),
        )

    sub_buckets_df = materialize(
        count_by(
            hash_prefix(_BITS_PER_PASS), sales_df.withColumn("cell", hash_prefix(0))
        )
    )
    strata_df = sub_buckets_df.groupBy("stratum", "cell").agg(
        F.sum("rows").alias("stratum_rows")
    )
    draws_df = strata_df.select(
        "*", posexplode(_sample_distinct_positions(size, seed)).alias("draw", "place")
    )
    for prefix_bits in range(_BITS_PER_PASS, 65, _BITS_PER_PASS):
        draws_df = materialize(_refine_draw_buckets(draws_df, sub_buckets_df))
        buckets_df = draws_df.select("stratum", "cell").distinct()
        candidates_df = lookup_join(
            sales_df.withColumn("cell", hash_prefix(prefix_bits)),
            buckets_df,
            buckets_df.columns,
            "semi",
        )
        if draws_df.filter(col("is_mixed") & (col("rows") > cell_rows)).isEmpty():
            break
        sub_buckets_df = count_by(
            hash_prefix(prefix_bits + _BITS_PER_PASS), candidates_df
        )
    sampled_df = _refine_draw_buckets(
        draws_df, count_by(struct(sale_hash.alias("ticket"), "sale"), candidates_df)
    )
    return sampled_df.select(
        "stratum.*",
        (col("draw") + 1).cast("long").alias("draw_no"),
        "stratum_rows",
        "cell.sale.*",
    )


def _sample_distinct_positions(size: int, seed: int) -> Column:
    """Uniformly sample up to ``size`` positions below ``stratum_rows`` without replacement (Floyd's algorithm)."""

    def draw_position(acc: Column, max_position: Column) -> Column:
        position = pmod(xxhash64(lit(seed), "stratum", max_position), max_position + 1)
        return array_append(
            acc, when(array_contains(acc, position), max_position).otherwise(position)
        )

    row_count = col("stratum_rows")
    return aggregate(
        sequence(greatest(row_count - size, lit(0)), row_count - 1),
        array().cast("array<bigint>"),
        draw_position,
    )


def _refine_draw_buckets(draws_df: DataFrame, parts: DataFrame) -> DataFrame:
    """Assign each draw to the sub-bucket that contains it, and make its position relative to that sub-bucket."""
    start_offset = F.sum("rows").over(
        Window.partitionBy("stratum", "cell").orderBy("part")
    ) - col("rows")
    position = col("place") - col("start")
    joined_df = draws_df.drop("rows", "is_mixed").join(
        parts.withColumn("start", start_offset), ["stratum", "cell"]
    )
    return joined_df.filter((position >= 0) & (position < col("rows"))).select(
        "stratum",
        col("part").alias("cell"),
        "stratum_rows",
        "draw",
        position.alias("place"),
        "rows",
        "is_mixed",
    )
