"""Test SimHash fingerprints, the Gray-order index and near-duplicate removal against brute-force results."""

from random import Random

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import Doc
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.gray_index import GrayTree, gray_ranks, find_hamming_edges
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.tables import create_local_dataframe

QUERY = queries.simhash_groups


def generate_clustered_codes(count: int) -> np.ndarray:
    """Generate distinct codes, most within a few bits of an earlier code and a third clustered around the first."""
    rng, codes = Random(count), [0, 2**63, 2**64 - 1]
    while len(codes) < count:
        base_code = rng.choice(
            [
                codes[0],
                rng.choice(codes),
                rng.choice([rng.choice(codes), rng.getrandbits(64)]),
            ]
        )
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(codes, np.uint64))


def expected_fingerprint_groups(docs: list[Doc]) -> list[tuple[int, frozenset]]:
    """Return each document's fingerprint and its connected component in the near-duplicate graph."""
    fingerprints = [brute_force.simhash(doc.text) for doc in docs]
    components = brute_force.connected_components(
        brute_force.near_duplicate_pairs(fingerprints, 2)
    )
    return [
        (fingerprint, components.get(fingerprint, frozenset([fingerprint])))
        for fingerprint in fingerprints
    ]


def test_groups_match_brute_force(corpus, result):
    docs = made_up.load_documents(corpus)
    doc_groups = list(zip(docs, expected_fingerprint_groups(docs)))
    expected = []
    for doc, (fingerprint, group) in doc_groups:
        ids = [
            other.doc_id
            for other, (_, other_group) in doc_groups
            if other_group == group and other.doc_id is not None
        ]
        expected.append((doc.doc_id, f"{fingerprint:016x}", min(ids, default=None)))
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_gray_ranks_invert_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_ranks(ranks ^ ranks >> np.uint64(1)), ranks)


@pytest.mark.parametrize("max_distance", [0, 2, 5, 64])
def test_tree_search_returns_each_pair_within_max_distance_once(max_distance):
    codes = generate_clustered_codes(500)
    matched_codes, entries = map(
        np.concatenate, zip(*GrayTree.build(codes).search(codes, max_distance))
    )
    expected = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)
    assert sorted(
        zip(np.searchsorted(codes, matched_codes).tolist(), entries.tolist())
    ) == list(zip(*expected))


@pytest.mark.parametrize("max_distance, cell_size", [(2, 8), (3, 100)])
def test_hamming_edges_preserve_connectivity_across_cells(
    large_spark, max_distance, cell_size
):
    codes = generate_clustered_codes(1500).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        large_spark, zip(codes), "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_hamming_edges(fingerprints_df, max_distance, cell_size)
    )
    assert brute_force.connected_components(edges) == brute_force.connected_components(
        brute_force.near_duplicate_pairs(codes, max_distance)
    )


def test_deduplication_keeps_only_lowest_doc_id_per_group(any_spark, odd_corpus):
    docs = made_up.load_documents(odd_corpus)
    docs_df = read_documents(any_spark, odd_corpus)
    ids_by_group = {}
    for doc, (_, group) in zip(docs, expected_fingerprint_groups(docs)):
        ids_by_group.setdefault(group, set()).add(doc.doc_id)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = (min(ids - {None}, default=None) for ids in ids_by_group.values())
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == sort_rows(
        zip(expected_ids)
    )
