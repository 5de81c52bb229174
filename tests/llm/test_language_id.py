"""Tests for language identification: held-out accuracy, calibration, rejection and training data selection."""

import numpy as np
import pytest
import regex

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import Doc
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.language_id import LanguageIdentifier, train_language_identifier

QUERY = queries.language_predictions
LABELLED_DOCS = [
    Doc(seed, made_up.generate_text(seed, 80, lang), lang)
    for seed, lang in enumerate(list(made_up.SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return train_language_identifier(made_up.documents(spark, LABELLED_DOCS))


def test_predicts_every_row_and_meets_held_out_accuracy(corpus, result):
    docs = made_up.load_documents(corpus)
    rows = result.collect()
    expected = [
        (
            doc_id,
            brute_force.in_fold(doc_id, 1, 3),
            not regex.search(r"\pL", text or ""),
        )
        for doc_id, text, _ in docs
    ]
    assert sort_rows(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == sort_rows(expected)
    assert all(
        0 <= row.score <= 1 and (row.rejected or row.lang_pred != "und") for row in rows
    )
    accepted = {(row.doc_id, row.lang_pred) for row in rows if not row.rejected}
    eval_docs = [
        doc
        for doc in docs
        if doc.lang
        and brute_force.in_fold(doc.doc_id, 1, 3)
        and len(doc.text or "") > 100
    ]
    assert sum((doc.doc_id, doc.lang) in accepted for doc in eval_docs) >= 0.97 * len(
        eval_docs
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        doc._replace(lang="leak") if brute_force.in_fold(doc.doc_id, 1, 3) else doc
        for doc in LABELLED_DOCS
    ]
    predictions = queries.language_predictions(
        spark, made_up.write_corpus(tmp_path, docs)
    )
    assert collect_sorted_rows(predictions.select("doc_id", "lang_pred")) == [
        (doc.doc_id, doc.lang) for doc in LABELLED_DOCS
    ]


def test_single_word_scores_are_calibrated(spark, identifier):
    languages = list(made_up.SYLLABLES) * 400
    docs = [
        Doc(seed, made_up.generate_text(seed + 500, 1, lang), lang)
        for seed, lang in enumerate(languages)
    ]
    _, predicted, scores, rejected = map(
        np.array,
        zip(*collect_sorted_rows(identifier.identify(made_up.documents(spark, docs)))),
    )
    is_correct = predicted == [doc.lang for doc in docs]
    assert is_correct.mean() < 0.99 and abs(scores.mean() - is_correct.mean()) < 0.04
    assert is_correct[~rejected].mean() > 0.97 > is_correct[rejected].mean()


def test_rejects_unknown_scripts_and_texts_without_letters(spark, identifier):
    texts = [
        "Совсем другой язык, которого модель не видела.",
        "まったく別の言語です。",
        "12 + 34",
        "",
        None,
        LABELLED_DOCS[0].text,
    ]
    assert collect_sorted_rows(
        identifier.keep_accepted(made_up.documents(spark, texts)).select("doc_id")
    ) == [(5,)]


def test_prediction_uses_full_text(spark, identifier):
    text = f"{made_up.generate_text(0, 5000, 'ka')} {made_up.generate_text(1, 50_000, 'zb')}"
    assert (
        identifier.identify(made_up.documents(spark, [text])).first().lang_pred == "zb"
    )


def test_training_does_not_depend_on_partitioning(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus)
    first, second = (
        train_language_identifier(df, sample_rows=30)
        for df in (docs, docs.repartition(5))
    )
    assert first.languages == tuple(made_up.SYLLABLES)
    assert np.array_equal(first.classifier.embeddings, second.classifier.embeddings)


def test_duplicates_do_not_affect_training_sample(spark):
    unique_docs, duplicated_docs = (
        made_up.documents(spark, LABELLED_DOCS * copies) for copies in (1, 200)
    )
    first, second = (
        train_language_identifier(docs, sample_rows=30)
        for docs in (unique_docs, duplicated_docs)
    )
    assert second.languages == tuple(made_up.SYLLABLES)
    assert np.array_equal(first.classifier.embeddings, second.classifier.embeddings)


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0, False)), ("ka", ("ka", 1.0, False))]
)
def test_handles_zero_or_one_training_example(spark, lang, expected):
    docs = made_up.documents(
        spark, [Doc(1, "kamo", lang), Doc(2, "12 + 34", lang), Doc(3, None, lang)]
    )
    rejected_rows = [(2, "und", 0.0, True), (3, "und", 0.0, True)]
    assert collect_sorted_rows(train_language_identifier(docs).identify(docs)) == [
        (1, *expected),
        *rejected_rows,
    ]


@pytest.mark.parametrize("languages", [["ka"], ["ka", "su", "zb"]])
def test_minor_label_noise_does_not_cause_language_rejection(spark, languages):
    mislabelled = [
        Doc(900 + i, made_up.generate_text(900 + i, 2000, "ka"), "KA") for i in range(2)
    ]
    train_docs = [
        *(doc for doc in LABELLED_DOCS if doc.lang in languages),
        *mislabelled,
    ]
    eval_docs = made_up.documents(
        spark, (made_up.generate_text(seed, 80, "ka") for seed in range(1000, 1100))
    )
    predictions = train_language_identifier(
        made_up.documents(spark, train_docs)
    ).identify(eval_docs)
    assert predictions.filter("lang_pred = 'ka' AND NOT rejected").count() >= 97


def test_detects_minority_language_and_rejects_unknown_script_under_class_imbalance(
    spark,
):
    languages = ["ka"] * 2000 + ["zb"] * 10
    train_docs = [
        Doc(seed, made_up.generate_text(seed, 80, lang), lang)
        for seed, lang in enumerate(languages)
    ]
    eval_docs = made_up.documents(
        spark,
        [
            made_up.generate_text(5000, 80, "zb"),
            "Совсем другой язык, которого модель не видела.",
        ],
    )
    predictions = train_language_identifier(
        made_up.documents(spark, train_docs)
    ).identify(eval_docs)
    assert collect_sorted_rows(
        predictions.filter("NOT rejected").select("doc_id", "lang_pred")
    ) == [(0, "zb")]
