"""Test that packing assigns each piece once, respects sequence capacity, and uses a near-minimal sequence count."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tillhouse.llm import queries
from tillhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillhouse.llm.packing_plan import plan_sequences

QUERY = queries.packed_sequences


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_pieces_match_brute_force_and_are_densely_packed(
    corpus, result, word_tokenizer
):
    expected = []
    for doc in made_up.load_documents(corpus):
        ids = [*brute_force.token_ids(word_tokenizer, doc.text), 0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(brute_force.id_bytes(piece)),
                )
            )
    rows = collect_sorted_rows(result)
    assert [row[:5] for row in rows] == sort_rows(expected)
    lengths = sequence_lengths([(*row[5:], row[3]) for row in rows])
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= ceil(sum(lengths) / 2048) + 1


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    # Best-fit packing would combine 5 and 4, requiring a third sequence.
    patterns = plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, capacity=10)
    assert [(sorted(pieces.elements()), repeats) for pieces, repeats in patterns] == [
        ([2, 3, 5], 1),
        ([3, 3, 4], 1),
    ]


def test_pattern_repeats_are_limited_by_available_pieces():
    patterns = plan_sequences({11: 5, 3: 7}, capacity=20)
    assert patterns[0] == (Counter({11: 1, 3: 3}), 2)
    assert sum(repeats for _, repeats in patterns) == 5


@pytest.mark.parametrize("most_copies", [1, 4, 10**12])
def test_random_histograms_are_covered_exactly_with_bounded_pattern_count(most_copies):
    rng = Random(most_copies)
    for capacity in [1, 2, 7, 64, 300] * 10:
        lengths = rng.sample(range(1, capacity + 1), rng.randint(0, capacity))
        histogram = {length: rng.randint(1, most_copies) for length in lengths}
        patterns, used = plan_sequences(histogram, capacity), Counter()
        for pieces, repeats in patterns:
            assert repeats > 0 and 0 < sum(pieces.elements()) <= capacity
            used += Counter(
                {length: count * repeats for length, count in pieces.items()}
            )
        assert used == Counter(histogram)
        assert len(patterns) <= 4 * len(histogram)
        assert (
            sum(
                repeats
                for pieces, repeats in patterns
                if 2 * sum(pieces.elements()) <= capacity
            )
            <= 1
        )


def test_assembled_sequences_contain_every_document(spark, word_tokenizer):
    texts = [made_up.generate_text(seed, seed) for seed in range(20)]
    packed_df = pack_pieces(
        tokenize_and_split(
            made_up.documents(spark, texts), word_tokenizer, 100, end_id=7
        ),
        100,
    )
    actual = {}
    for _, ids, doc_ids, offsets in collect_sorted_rows(assemble_sequences(packed_df)):
        actual |= {
            doc_id: ids[4 * start : 4 * end]
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 100])
        }
    expected_ids = ([*brute_force.token_ids(word_tokenizer, text), 7] for text in texts)
    assert actual == dict(enumerate(map(brute_force.id_bytes, expected_ids)))


def test_splits_only_documents_exceeding_sequence_length(spark, word_tokenizer):
    pieces_df = tokenize_and_split(
        made_up.documents(spark, ["a b c", "a b c d"]), word_tokenizer, 4, end_id=0
    )
    assert collect_sorted_rows(pieces_df.drop("ids")) == [
        (0, 0, 0, 4),
        (1, 0, 0, 4),
        (1, 1, 4, 1),
    ]


def test_packing_is_independent_of_partitioning(large_spark):
    pieces_df = large_spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 5, id % 17 + 1) AS length", "'clash' AS offset"
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.coalesce(1), 20)
    ) == collect_sorted_rows(pack_pieces(pieces_df.repartition(7), 20))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (length,)], "length int"), 10)
