"""Surrogate key mapping between two full rebuilds.

A rebuild reassigns all surrogate keys, so one new city shifts the key of every city after it. Data
saved with the old keys, such as an exported fact table, needs this mapping to resolve to the right members.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.sources.catalog import Namespace
from tillhouse.warehouse.dimensions import STAR_DIMENSIONS, Dimension


def compare_surrogate_keys(old_models: Namespace, new_models: Namespace) -> DataFrame:
    """Return each member's old key, new key and status: ``kept``, ``moved``, ``added`` or ``dropped``."""

    def select_members(
        dimension: Dimension, models: Namespace, is_new: bool
    ) -> DataFrame:
        return models.table(dimension.table).select(
            lit(dimension.table).alias("dimension"),
            col(dimension.member).cast("string").alias("member"),
            col(dimension.key).alias("key"),
            lit(is_new).alias("is_new"),
        )

    builds = {False: old_models, True: new_models}
    member_dfs = (
        select_members(dimension, models, is_new)
        for dimension in STAR_DIMENSIONS
        for is_new, models in builds.items()
    )
    is_new, key, old_key, new_key = map(col, ("is_new", "key", "old_key", "new_key"))
    status = (
        when(old_key.isNull(), "added")
        .when(new_key.isNull(), "dropped")
        .when(old_key == new_key, "kept")
        .otherwise("moved")
    )
    return (
        reduce(DataFrame.unionByName, member_dfs)
        .groupBy("dimension", "member")
        .agg(
            F.max(when(~is_new, key)).alias("old_key"),
            F.max(when(is_new, key)).alias("new_key"),
        )
        .withColumn("status", status)
    )
