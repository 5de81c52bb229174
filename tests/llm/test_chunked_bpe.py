"""Tests that chunked BPE encoding and decoding exactly match the tokenizers library."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tillhouse.llm import queries
from tillhouse.llm.arrays import to_binary_array
from tillhouse.llm.chunked_bpe import decode_documents, encode_documents
from tillhouse.llm.chunks import Chunks
from tillhouse.llm.tokenizer import BpeTokenizer

QUERY = queries.bpe_round_trip


def assert_chunked_encoding_matches(tokenizer: BpeTokenizer, texts: list[str]) -> None:
    chunks = Chunks.cut(pa.array(texts), mean_bytes=40)
    encoded_chunks = to_binary_array(*tokenizer.encode(chunks.texts())).to_pylist()
    expected = [
        brute_force.id_bytes(brute_force.token_ids(tokenizer, text)) for text in texts
    ]
    assert b"".join(encoded_chunks) != b"".join(expected)
    assert chunks.join(encoded_chunks, tokenizer) == expected


def test_digests_match_tokenizers_library(corpus, result, word_tokenizer):
    expected = []
    for doc in made_up.load_documents(corpus):
        ids = brute_force.token_ids(word_tokenizer, doc.text)
        decoded = word_tokenizer.library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(content).hexdigest()
            for content in (brute_force.id_bytes(ids), decoded)
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert collect_sorted_rows(result.drop("n_chunks", "n_reused")) == sort_rows(
        expected
    )


def test_repairs_chunk_boundaries_inside_words_marks_and_special_tokens(any_tokenizer):
    assert_chunked_encoding_matches(
        any_tokenizer,
        [*made_up.generate_edge_case_texts(1500, 300), made_up.generate_text(0, 3000)],
    )


def test_repair_window_expands_when_merges_cross_whitespace():
    # This hand-written vocabulary merges word pairs left to right, so a chunk boundary can shift every later pair.
    merges = [("a", " "), ("a ", "a "), ("b", " "), ("b ", "a "), ("a a ", "a a ")]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", " ", *map("".join, merges)])
    }
    rng = Random(0)
    texts = [" ".join(rng.choices("ab", [6, 1], k=400)) for _ in range(60)]
    assert_chunked_encoding_matches(
        BpeTokenizer(Tokenizer(BPE(vocabulary, merges)).to_str()), texts
    )


def test_chunk_boundaries_are_shift_resistant():
    passage = made_up.generate_text(1, 2000)
    standalone, embedded = (
        set(Chunks.cut(pa.array([text]), 256).keys())
        for text in (passage, f"Foreword: {passage} End")
    )
    assert len(standalone) > 20 and len(standalone - embedded) <= 3


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_reuses_shared_chunks_and_round_trips_text(
    spark, byte_tokenizer, monkeypatch, filter_words
):
    monkeypatch.setattr("tillhouse.llm.chunked_bpe._MOST_FILTER_WORDS", filter_words)
    passage = made_up.generate_text(2, 1500)
    texts = [
        f"{made_up.generate_text(3, 200)} {passage}",
        f"{passage}\n{made_up.generate_text(4, 200)}",
        made_up.generate_text(5, 500),
        "",
    ]
    encoded = encode_documents(
        made_up.documents(spark, texts), byte_tokenizer, chunk_bytes=256
    )
    first, second, unique, empty = (
        row[1:]
        for row in collect_sorted_rows(encoded.select("doc_id", "n_reused", "n_chunks"))
    )
    assert first[0] == second[0] > 0.6 * first[1]
    assert (unique[0], empty) == (0, (0, 0))
    assert collect_sorted_rows(decode_documents(encoded, byte_tokenizer)) == list(
        enumerate(texts)
    )


def test_null_and_empty_ids_decode_to_empty_string(spark, any_tokenizer):
    encoded = spark.createDataFrame([(1, None), (2, b"")], "doc_id bigint, ids binary")
    assert collect_sorted_rows(decode_documents(encoded, any_tokenizer)) == [
        (1, ""),
        (2, ""),
    ]
