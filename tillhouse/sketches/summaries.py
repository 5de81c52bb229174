"""Single-pass estimates with bounded memory use and shuffle size per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from tillhouse.silver.cleaning import clean_sales
from tillhouse.sources.scratch import materialize

_PERCENTILES = (50, 90, 99)


def compute_value_percentiles(
    bronze: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate sale value percentiles per city and order size. Each is an observed value within ``rank_error``."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    estimates = percentile_approx(
        "total_value", quantiles, round(1 / rank_error)
    ).alias("estimates")
    aggregated_df = (
        clean_sales(bronze)
        .groupBy("city", "order_size")
        .agg(count("*").alias("sale_count"), estimates)
    )
    percentile_columns = {
        f"p{percentile}_value": col("estimates")[index]
        for index, percentile in enumerate(_PERCENTILES)
    }
    return aggregated_df.withColumns(percentile_columns).drop("estimates")


def find_frequent_customers(
    bronze: DataFrame, inverse_support: int = 10_000
) -> DataFrame:
    """Return all customers with at least ``1 / inverse_support`` of customer sales, and none below half that share.

    Each task keeps a Misra-Gries summary with ``2 * inverse_support`` counters. The summaries are mergeable
    (Agarwal et al., "Mergeable Summaries", 2012), and the total undercount is less than half the threshold.
    """
    max_counters = 2 * inverse_support

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, then a null-id row holding the total decremented from them."""
        ids = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            ids, inverse_indices = np.unique(
                np.concatenate([ids, batch["customer_id"].to_numpy()]),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse_indices, np.concatenate([counts, np.ones(batch.num_rows)])
            ).astype(np.int64)
            if len(ids) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                ids, counts = ids[counts > 0], counts[counts > 0]
        yield pa.record_batch({"customer_id": ids, "sales": counts})
        yield pa.record_batch(
            {
                "customer_id": pa.nulls(1, pa.int64()),
                "sales": [row_count - counts.sum()],
            }
        )

    customer_ids_df = (
        clean_sales(bronze).select("customer_id").filter(col("customer_id").isNotNull())
    )
    summaries_df = customer_ids_df.mapInArrow(
        summarise_partition, "customer_id bigint, sales bigint"
    )
    estimates_df = materialize(
        summaries_df.groupBy("customer_id").agg(F.sum("sales").alias("approx_sales"))
    )
    total_sales = lit(estimates_df.agg(F.sum("approx_sales")).first()[0]).cast("long")
    is_frequent = col("customer_id").isNotNull() & (
        col("approx_sales") * max_counters >= total_sales
    )
    return estimates_df.filter(is_frequent).withColumn("total_sales", total_sales)
