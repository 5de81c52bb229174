"""Test that sharding balances shard sizes, assigns contiguous slots and co-locates linked documents."""

import zlib
from collections import Counter, defaultdict
from random import Random

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import made_up
from tillhouse.llm import queries
from tillhouse.llm.label_propagation import assign_balanced_shards
from tillhouse.llm.sharding import shard_documents, write_shards
from tillhouse.sources.tables import create_local_dataframe

QUERY = queries.document_shards


def shard_sizes(rows: list) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return list(sizes.values())


def test_assigns_one_slot_per_row(corpus, result):
    texts = [
        (doc.doc_id, (doc.text or "").encode())
        for doc in made_up.load_documents(corpus)
    ]
    rows = result.collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert all(
        (row.law, row.grown_shard) == ("bytes", None) and 0 <= row.shard < 16
        for row in rows
    )
    counts = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_duplicates_are_colocated_and_shards_are_balanced(spark, scales):
    data_dir = str(scales / "sf0.01")
    rows = queries.document_shards(spark, data_dir).collect()
    assert len(shard_sizes(rows)) == 16 and max(shard_sizes(rows)) < 1.005 * min(
        shard_sizes(rows)
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    shards_by_text = defaultdict(set)
    for doc in made_up.load_documents(data_dir):
        shards_by_text[doc.text].add(shard_by_doc_id[doc.doc_id])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_oversized_group_fills_one_shard_and_preserves_balance(large_spark):
    texts = ["copy" if i % 3 == 0 else f"{i:04}" for i in range(1200)]
    rows = shard_documents(
        made_up.documents(large_spark, texts), 6, keep=["text"]
    ).collect()
    assert 990 <= min(shard_sizes(rows)) <= max(shard_sizes(rows)) <= 1010
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) >= 195


def test_label_propagation_yields_low_edge_cut_on_clustered_graph(spark):
    rng = Random(0)
    edges = [
        (node, node - node % 12 + rng.randrange(12))
        for node in range(600)
        for _ in range(4)
    ]
    nodes_df = create_local_dataframe(
        spark, ((node, 10) for node in range(600)), "node bigint, size bigint"
    )
    shard_by_node = dict(
        collect_sorted_rows(
            assign_balanced_shards(
                nodes_df,
                create_local_dataframe(spark, edges, "a bigint, b bigint"),
                4,
                tolerance=0.04,
            )
        )
    )
    assert all(
        144 <= count <= 156 for count in Counter(shard_by_node.values()).values()
    )
    assert sum(
        shard_by_node[left] != shard_by_node[right] for left, right in edges
    ) < 0.15 * len(edges)


def test_respects_explicit_edges_and_writes_shards_in_slot_order(spark, tmp_path):
    docs_df = made_up.documents(spark, (f"text {i:03}" for i in range(200)))
    pairs = [(i, i + 100) for i in range(20)]
    edges_df = create_local_dataframe(
        spark, [*pairs, (5, 999), (None, 1), (7, 7)], "source int, target int"
    )
    write_shards(
        shard_documents(docs_df, 4, edges_df, keep=["text"]), str(tmp_path / "shards")
    )
    shard_by_doc_id = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
        )
    )
    assert all(shard_by_doc_id[left] == shard_by_doc_id[right] for left, right in pairs)
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(50))
