"""Test operators against brute-force references, using synthetic data with a third of the rows on one key."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, repeat, spark_partition_id, when

from tests import brute_force
from tests.compare import sort_rows, collect_sorted_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets, count_item_pairs
from tillhouse.operators.ordering import (
    OrderedGroups,
    with_dense_key,
    with_running_totals,
)
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.quantiles import interpolated_quantile, with_positions
from tillhouse.operators.skew import (
    BROADCAST_BYTES_SETTING,
    hot_key_condition,
    is_broadcastable,
    lookup_join,
    salted_join,
)
from tillhouse.operators.spelling import join_by_edit_distance
from tillhouse.session import temporary_settings
from tillhouse.sources.tables import create_local_dataframe

HOT_KEY = 7
SKEWED_ROWS = [
    (HOT_KEY if i % 3 == 0 else None if i % 5 == 0 else i % 40, i) for i in range(300)
]


def test_is_broadcastable_uses_uncompressed_size(spark):
    compressible_df = spark.range(100).select(repeat(lit("x"), 10_000).alias("text"))
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "500000"}):
        assert is_broadcastable(compressible_df.limit(10))
        assert not is_broadcastable(compressible_df)


def test_hot_key_condition_matches_only_frequent_keys(large_spark):
    df = create_local_dataframe(large_spark, SKEWED_ROWS, "key bigint, number bigint")
    assert collect_sorted_rows(
        df.filter(hot_key_condition(df, ["key"])).select("key").distinct()
    ) == [(None,), (HOT_KEY,)]
    assert hot_key_condition(df, ["number"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(any_spark, how):
    df = create_local_dataframe(any_spark, SKEWED_ROWS, "key bigint, number bigint")
    lookup_df = create_local_dataframe(
        any_spark,
        [(key, f"no. {key}") for key in [None, *range(5, 25)]],
        "key bigint, name string",
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_keeps_hot_key_distributed_across_partitions(large_spark):
    key = when(col("id") % 3 == 0, HOT_KEY).otherwise(col("id"))
    df = large_spark.range(3000, numPartitions=6).select(key.alias("key"))
    joined = lookup_join(
        df, large_spark.range(3000).select(col("id").alias("key"), "id"), "key"
    )
    hot_rows_per_partition = joined.groupBy(spark_partition_id()).agg(
        count_if(col("id") == HOT_KEY).alias("rows")
    )
    assert hot_rows_per_partition.agg(F.max("rows")).first()[0] < 200


def test_salted_join_matches_plain_join_and_distributes_hot_key(large_spark):
    left_df = create_local_dataframe(
        large_spark, SKEWED_ROWS, "key bigint, number bigint"
    )
    right_df = create_local_dataframe(
        large_spark, zip([None, 1, 1, 2, HOT_KEY, HOT_KEY, 99]), "key bigint"
    )
    joined = salted_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    key_partitions = joined.select("key", spark_partition_id().alias("task")).collect()
    assert len({row.task for row in key_partitions if row.key == HOT_KEY}) > 2


def test_dense_key_sorts_nulls_first_then_by_code_point(any_spark):
    names = [
        None,
        "",
        " a",
        "B",
        "a",
        "É",
        "ｚ",
        "\U0001f3d9",
        *(f"\U0001f3da{number:03}" for number in range(200)),
    ]
    shuffled = create_local_dataframe(
        any_spark, zip(random.Random(0).sample(names, len(names))), "name string"
    ).repartition(3)
    assert collect_sorted_rows(with_dense_key(shuffled, ["name"], "key")) == list(
        enumerate(names, start=1)
    )


def test_running_totals_are_exact(large_spark):
    amounts = [Decimal(f"{10**20 + number}.01") for number in range(50)]
    df = create_local_dataframe(large_spark, zip(amounts), "amount decimal(38,2)")
    running_totals_df, totals = with_running_totals(
        df, ["amount"], so_far=col("amount")
    )
    assert collect_sorted_rows(running_totals_df) == list(
        zip(amounts, accumulate(amounts), strict=True)
    )
    assert totals == {"so_far": sum(amounts)}


def test_ordered_groups_match_window_functions(any_spark):
    groups = OrderedGroups(["key"], ["number"])
    df = groups.split(
        create_local_dataframe(any_spark, SKEWED_ROWS, "key bigint, number bigint")
    )
    df = groups.with_next(
        groups.with_previous(df, "number", "before"), "number", "after"
    )
    df = groups.with_group_total(
        groups.with_running_total(df, "number", "so_far"), "number", "total"
    )

    expected = []
    for key, group_rows in groupby(sort_rows(SKEWED_ROWS), key=lambda row: row[0]):
        numbers = [number for _, number in group_rows]
        window_values = zip(
            numbers, [None, *numbers], [*numbers[1:], None], accumulate(numbers)
        )
        expected += [(key, *row, sum(numbers)) for row in window_values]
    assert (
        collect_sorted_rows(
            df.select("key", "number", "before", "after", "so_far", "total")
        )
        == expected
    )


def test_ordered_groups_preserve_duplicates_for_hot_and_cold_keys(any_spark):
    groups = OrderedGroups(["key"], ["number"])
    df = groups.split(
        create_local_dataframe(
            any_spark, [(HOT_KEY, 1)] * 200 + [(8, 1)] * 2, "key bigint, number bigint"
        )
    )
    actual = collect_sorted_rows(
        groups.with_running_total(df, "number", "so_far").select("key", "so_far")
    )
    assert actual == [*((HOT_KEY, total) for total in range(1, 201)), (8, 1), (8, 2)]


def test_quantiles_are_exact(large_spark):
    rng = random.Random(0)
    histogram = [(key, float(number), rng.randint(1, 9)) for key, number in SKEWED_ROWS]
    histogram_df = create_local_dataframe(
        large_spark, histogram, "key bigint, value double, occurrences bigint"
    )
    positions_df = with_positions(histogram_df, ["key"])
    for key, quantile in (
        positions_df.groupBy("key").agg(interpolated_quantile(0.3)).collect()
    ):
        values = [
            value
            for row_key, value, count in histogram
            if row_key == key
            for _ in range(count)
        ]
        assert quantile == pytest.approx(np.quantile(values, 0.3))


def test_connected_components_on_chain_star_and_random_edges(any_spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(-100, 0)),
        (5000, 5000),
        (1, 2),
        (2, 1),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(80)]
    edges_df = create_local_dataframe(any_spark, edges, "one bigint, other bigint")
    with temporary_settings(
        any_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        actual = collect_sorted_rows(
            connected_components(edges_df).select("node", "component")
        )
    assert actual == sorted(brute_force.components(edges).items())


def generate_baskets(spark) -> tuple[list[list[str]], DataFrame]:
    rng = random.Random(0)
    items = [*"abcdefghij", "É"]
    baskets = [
        sorted(rng.sample(items, rng.choice([0, 1, 2, 3, 5]))) for _ in range(150)
    ]
    baskets += [items, [*items, "Ω"]]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return baskets, create_local_dataframe(
        spark, basket_items, "basket int, item string"
    )


@pytest.mark.parametrize(
    "session, part_baskets", [("spark", 10_000), ("large_spark", 7)]
)
def test_frequent_itemsets_are_independent_of_partitioning(
    request, session, part_baskets
):
    baskets, basket_items_df = generate_baskets(request.getfixturevalue(session))
    actual = find_frequent_itemsets(basket_items_df, 3, 4, part_baskets).collect()
    expected = sorted(brute_force.itemsets(baskets, 3, 4).items())
    assert sorted((tuple(row["items"]), row.baskets) for row in actual) == expected


@pytest.mark.parametrize("block_items", [1, 4, 100])
def test_item_pair_counts_are_independent_of_block_size(spark, block_items):
    baskets, basket_items_df = generate_baskets(spark)
    expected = sorted(
        (*pair, count) for pair, count in brute_force.itemsets(baskets, 1, 2).items()
    )
    assert (
        collect_sorted_rows(count_item_pairs(basket_items_df, block_items)) == expected
    )


def test_pagerank_with_cycles_dangling_nodes_and_isolated_node(spark):
    rng = random.Random(0)
    cycle_edges = [
        (f"ring {number}", f"ring {(number + 1) % 5}", 1) for number in range(5)
    ]
    random_edges = {
        (str(rng.randrange(20)), str(rng.randrange(25))): rng.randint(1, 50)
        for _ in range(60)
    }
    edges = [
        *cycle_edges,
        ("0", "ring 0", 3),
        ("alone", "alone", 0),
        *((*pair, weight) for pair, weight in random_edges.items()),
    ]
    scores = pagerank(
        create_local_dataframe(
            spark, edges, "source string, target string, weight bigint"
        )
    )
    assert dict(scores.collect()) == pytest.approx(
        brute_force.exact_pagerank(edges), abs=1e-11
    )


def test_pagerank_with_too_many_nodes_to_broadcast(large_spark):
    edges = [
        *(("hub", str(leaf), leaf) for leaf in range(1, 30)),
        ("1", "2", 1),
        ("2", "3", 1),
        ("alone", "alone", 0),
    ]
    scores = pagerank(
        create_local_dataframe(
            large_spark, edges, "source string, target string, weight bigint"
        ),
        tolerance=1e-7,
    )
    assert dict(scores.collect()) == pytest.approx(
        brute_force.exact_pagerank(edges), abs=1e-6
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    inputs, references = (
        {"".join(rng.choices("ab\U0001f3d9", k=rng.randrange(8))) for _ in range(90)}
        for _ in "ab"
    )
    join_sides = create_local_dataframe(
        spark, zip(inputs), "typed string"
    ), create_local_dataframe(spark, zip(references), "listed string")
    distances = (
        (left, right, brute_force.edit_distance(left, right))
        for left in inputs
        for right in references
    )
    expected = sort_rows(row for row in distances if row[2] <= max_edits)
    assert (
        collect_sorted_rows(
            join_by_edit_distance(*join_sides, "typed", "listed", max_edits).distinct()
        )
        == expected
    )
