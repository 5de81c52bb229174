"""Test token counts and span-based encoding against the tokenizers library."""

import json

import pyarrow as pa
from pyspark.sql.functions import col, lit, unhex

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tillhouse.llm import queries
from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.spans import SpanCache, split_into_spans
from tillhouse.llm.token_counts import count_merges, count_tokens
from tillhouse.llm.tokenizer import BpeTokenizer

QUERY = queries.token_counts


def test_counts_match_tokenizers_library(corpus, result, byte_tokenizer):
    expected = []
    for doc in made_up.load_documents(corpus):
        token_count = len(brute_force.token_ids(byte_tokenizer, doc.text))
        expected.append(
            (
                doc.doc_id,
                len((doc.text or "").encode()),
                token_count,
                token_count > 1024,
            )
        )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_counts_are_exact_for_edge_case_texts(spark, any_tokenizer):
    texts = made_up.generate_edge_case_texts(3000, 14)
    counts_df = count_tokens(made_up.documents(spark, texts), any_tokenizer).select(
        "doc_id", "n_tokens"
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(brute_force.token_ids(any_tokenizer, text)))
        for doc_id, text in enumerate(texts)
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, byte_tokenizer):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF")).cast("string").alias("text")
    )
    assert collect_sorted_rows(count_tokens(docs_df, byte_tokenizer)) == [
        (0, 4, len(brute_force.token_ids(byte_tokenizer, "a�")))
    ]


def test_merges_apply_by_lowest_rank_then_leftmost_position():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges([], {}) == 0


def test_span_encoding_matches_full_text_encoding(any_tokenizer):
    texts = made_up.generate_edge_case_texts(5000, 12)
    assert any_tokenizer.splits_into_spans
    encoded = to_list_array(*any_tokenizer.encode(pa.array(texts))).to_pylist()
    assert encoded == [brute_force.token_ids(any_tokenizer, text) for text in texts]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(byte_tokenizer.definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = BpeTokenizer(json.dumps(config))
    texts = ["two\nlines", "", " and more"]
    assert not tokenizer.splits_into_spans
    encoded = to_list_array(*tokenizer.encode(pa.array(texts))).to_pylist()
    assert encoded == [brute_force.token_ids(tokenizer, text) for text in texts]


def test_full_cache_evicts_newest_spans_and_returns_correct_results():
    computed_spans = []

    def compute_lengths(spans: pa.Array) -> pa.Array:
        computed_spans.extend(spans.to_pylist())
        return pa.array(map(len, spans.to_pylist()), pa.int32())

    cache = SpanCache(compute_lengths, max_bytes=400)
    spans, _ = split_into_spans(pa.array([" ".join(f"word{i}" for i in range(100))]))
    for _ in range(2):
        assert cache(spans).to_pylist() == list(map(len, spans.to_pylist()))
    assert (computed_spans.count("word0"), computed_spans.count(" word99")) == (1, 2)
