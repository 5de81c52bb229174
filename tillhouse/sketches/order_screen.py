"""A Bloom filter of loaded order ids, stored as a table so that its size is not limited by memory.

All bits for an id fall in a single 64-bit word (a blocked Bloom filter; Putze et al., 2007). Building it is
therefore a group-by on the word and probing it is an equi-join, so no task has to hold the whole filter.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.functions.bits import single_bit
from tillhouse.functions.money import or_zero
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import VersionedStore

# Two bytes per id, for a false positive rate of about 0.4%.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6


def write_bloom_filter(bronze: DataFrame, root: str) -> None:
    """Build a Bloom filter of the order ids in ``bronze`` and overwrite the filter at ``root``."""
    ids_df = bronze.select("order_id").filter(col("order_id").isNotNull())
    word_count = max(
        1,
        math.ceil(
            ids_df.agg(approx_count_distinct("order_id")).first()[0] / _IDS_PER_WORD
        ),
    )
    words_df = ids_df.groupBy(_word_no(word_count).alias("word_no")).agg(
        bit_or(_bit_mask()).alias("word")
    )

    store = VersionedStore(bronze.sparkSession, root)
    store.write("words", words_df)
    store.write(
        "size",
        create_local_dataframe(
            bronze.sparkSession, [(word_count,)], "word_count bigint"
        ),
    )
    store.commit()


def flag_possibly_loaded_orders(orders_df: DataFrame, root: str) -> DataFrame:
    """Add a ``maybe_loaded`` flag to ``orders_df``. False guarantees that the order id is new."""
    store = VersionedStore(orders_df.sparkSession, root)
    probes_df = orders_df.withColumn(
        "word_no", _word_no(store.read("size").first().word_count)
    )
    maybe_loaded = or_zero(col("word")).bitwiseAND(_bit_mask()) == _bit_mask()
    return lookup_join(probes_df, store.read("words"), "word_no").select(
        *orders_df.columns, maybe_loaded.alias("maybe_loaded")
    )


def _word_no(word_count: int) -> Column:
    return pmod(xxhash64("order_id", lit("word")), lit(word_count))


def _bit_mask() -> Column:
    """Return an id's bit mask within its word. Each bit position comes from a separate 6-bit slice of its hash."""
    bit_positions = (
        shiftright(xxhash64("order_id"), 6 * n) for n in range(_BITS_PER_ID)
    )
    return reduce(Column.bitwiseOR, map(single_bit, bit_positions))
