"""Tests that the pipeline stages apply in order and retain clean documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import Doc
from tillhouse.llm.corpus import read_documents
from tillhouse.sources.scratch import materialize

QUERY = corpus_pipeline.run


def test_each_filter_drops_only_expected_documents(spark, tmp_path):
    clean = [
        Doc(seed, made_up.generate_text(seed, 3000, lang), lang)
        for seed, lang in enumerate(list(made_up.SYLLABLES) * 6)
    ]
    dropped_by_stage = [
        [Doc(100, None), Doc(101, " ".join(map(str, range(1000, 1100))))],
        [
            Doc(200, "Kamo ruki shito."),
            Doc(201, made_up.generate_text(50, 200).upper()),
        ],
        [Doc(300, clean[0].text), Doc(301, f"{clean[1].text} jälä")],
    ]
    data_dir = made_up.write_corpus(tmp_path, sum(dropped_by_stage, clean))
    docs = source_docs = read_documents(spark, data_dir)
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source_docs.dtypes
        assert collect_sorted_rows(docs.select(*Doc._fields)) == sum(
            dropped_by_stage[stage_number:], clean
        )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        doc.doc_id for doc in clean
    }


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_each_filter_accepts_raw_input_and_leaves_retained_rows_unchanged(
    request, spark, name, tables
):
    data_dir = request.getfixturevalue(tables)
    docs = read_documents(spark, data_dir)
    filtered_docs = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    input_rows = docs.collect()
    output_rows = filtered_docs.collect()
    assert filtered_docs.dtypes == docs.dtypes
    assert Counter(output_rows) <= Counter(input_rows) and bool(output_rows) == bool(
        input_rows
    )
    blank_count = sum(not brute_force.words(row.text) for row in output_rows)
    assert blank_count == (1 if input_rows and name == "simhash_near_dedup" else 0)


def test_retains_clean_documents_in_unlabelled_corpus(spark, tmp_path):
    clean = [Doc(seed, made_up.generate_text(seed, 200)) for seed in range(5)]
    manifest = corpus_pipeline.run(
        spark,
        made_up.write_corpus(tmp_path, [*clean, Doc(5, None), Doc(6, clean[0].text)]),
    )
    assert {row.doc_id for row in manifest.collect()} == set(range(5))


def test_packed_documents_meet_min_length_and_are_deduplicated(corpus, result):
    docs = made_up.load_documents(corpus)
    packed_ids = [row.doc_id for row in result.filter("piece = 0").collect()]
    eligible_docs = [doc for doc in docs if len(brute_force.words(doc.text)) >= 20]
    assert set(packed_ids) <= {doc.doc_id for doc in eligible_docs}
    fingerprints = {
        brute_force.simhash(doc.text)
        for doc in eligible_docs
        if doc.doc_id in packed_ids
    }
    assert (
        0.6 * len({doc.text for doc in eligible_docs})
        <= len(packed_ids)
        <= len(fingerprints)
    )
