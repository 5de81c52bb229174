"""Tests for the class-based language model: exact counts, normalized probabilities and word clustering quality."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tillhouse.llm import queries
from tillhouse.llm.class_lm import ClassBigramModel, train_class_bigrams
from tillhouse.llm.word_classes import (
    END,
    RARE,
    NUM_RESERVED,
    BigramCounts,
    log_likelihood,
    compute_move_gains,
    pack_bigrams,
)

QUERY = queries.class_lm_scores
PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "owl", "bee"],
    ["runs", "sleeps", "eats", "waits"],
]


def generate_sentences(count: int) -> list[str]:
    """Generate determiner-noun-verb sentences, some followed by a rare word that occurs only once or twice."""
    rng = Random(count)
    return [
        " ".join([*map(rng.choice, PARTS_OF_SPEECH), f"rare{i // 15}" * (i % 10 == 0)])
        for i in range(count)
    ]


def count_transitions(classes: np.ndarray, size: int) -> np.ndarray:
    return (
        np.bincount(np.roll(classes, 1) * size + classes, minlength=size * size)
        .reshape(size, size)
        .astype(float)
    )


def class_of(model: ClassBigramModel, word: str) -> int:
    clustered = model.common.words.to_pylist()[1 : 1 + model.common.clustered]
    return (
        END
        if word == ""
        else (
            model.classes[NUM_RESERVED + clustered.index(word)]
            if word in clustered
            else RARE
        )
    )


@pytest.fixture(scope="module")
def model(spark) -> ClassBigramModel:
    return train_class_bigrams(
        made_up.documents(spark, generate_sentences(600)), class_count=3, common_bytes=0
    )


def test_counts_and_unigram_scores_match_brute_force(corpus, result):
    docs = [
        (doc.doc_id, [*brute_force.lowercase_words(doc.text), None])
        for doc in made_up.load_documents(corpus)
    ]
    counts = Counter(
        token
        for doc_id, tokens in docs
        if not brute_force.in_fold(doc_id, 2, 7)
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in docs:
        unigram_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                brute_force.in_fold(doc_id, 2, 7),
                len(tokens),
                num_known,
                total,
                unigram_score,
            )
        )
    rows, expected = collect_sorted_rows(result), sort_rows(expected)
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(
        -np.inf < row[6] < 0 and row[7] == pytest.approx(10 ** (-row[6] / row[2]))
        for row in rows
    )
    assert sum(row[6] for row in rows if row[1]) >= sum(
        row[5] for row in rows if row[1]
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    assigned_classes = [
        {class_of(model, word) for word in words} for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(tuple, assigned_classes)) == [(2,), (3,), (4,)]


def test_scores_match_brute_force_with_normalized_emissions(spark, model):
    train_tokens = [
        token for text in generate_sentences(600) for token in [*text.split(), ""]
    ]
    counts = Counter(train_tokens)
    classes = np.array([class_of(model, token) for token in train_tokens])
    assert np.array_equal(model.transitions, count_transitions(classes, 5))
    rare = [word for word in counts if class_of(model, word) == RARE]
    weights = {
        **counts,
        **{word: counts[word] - 0.7 for word in rare},
        "": counts[""] + 1,
        "?": 1 + 0.7 * len(rare),
    }
    class_totals = np.bincount(
        [class_of(model, word) for word in weights], list(weights.values())
    )
    smoothed = model.transitions + 5 * class_totals / class_totals.sum()

    def compute_expected_score(text: str) -> float:
        log_prob, previous_class = 0.0, END
        for word in [*text.lower().split(), ""]:
            word_class = class_of(model, word)
            log_prob += log10(
                smoothed[previous_class, word_class] / smoothed[previous_class].sum()
            )
            log_prob += log10(
                weights.get(word, weights["?"]) / class_totals[word_class]
            )
            previous_class = word_class
        return log_prob

    texts = ["The cat runs", "runs cat the", "a fox eats rare0 rare1 unheard", ""]
    scores = [
        row[1]
        for row in collect_sorted_rows(
            model.score(made_up.documents(spark, texts)).select("doc_id", "score")
        )
    ]
    assert scores == pytest.approx(list(map(compute_expected_score, texts)))
    assert scores[0] > scores[1] + 5


def test_scores_do_not_depend_on_broadcast_vocabulary_size(spark, model):
    docs = made_up.documents(spark, generate_sentences(600))
    broadcast_model = train_class_bigrams(docs.repartition(3), class_count=3)
    assert (
        len(model.common.words)
        < len(broadcast_model.common.words)
        == broadcast_model.types
    )
    np.testing.assert_allclose(
        collect_sorted_rows(broadcast_model.score(docs)),
        collect_sorted_rows(model.score(docs)),
    )


def test_clusters_word_with_frequency_below_one_per_million(spark):
    filler = spark.range(90).selectExpr("repeat('a b ', 50000) AS text")
    model = train_class_bigrams(
        filler.union(spark.sql("SELECT repeat('a seldom ', 8)")),
        class_count=2,
        sweeps=0,
    )
    assert model.tokens > 9_000_000 and class_of(model, "seldom") >= NUM_RESERVED
    assert not model.transitions[RARE].any()


def test_join_and_broadcast_lookups_give_same_classes_and_scores(spark, large_spark):
    rng, long_word = Random(0), "long" * 20
    words = ["first", long_word, *(f"word{rank}" for rank in range(200))]
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 203)], k=i % 40))
        for i in range(200)
    ]
    counts = Counter(" ".join(texts).split())
    broadcast_model = train_class_bigrams(made_up.documents(spark, texts), 3, sweeps=2)
    join_model = train_class_bigrams(
        made_up.documents(large_spark, texts),
        3,
        sweeps=2,
        held_words=10,
        common_bytes=0,
    )
    assert 0 < join_model.common.clustered <= 10 < broadcast_model.common.clustered

    def collect_word_classes(model: ClassBigramModel) -> dict[str, int]:
        return {
            row.word: row["class"] or class_of(model, row.word)
            for row in model.vocabulary.collect()
        }

    classes = collect_word_classes(join_model)
    assert (
        classes == collect_word_classes(broadcast_model)
        and classes[long_word] >= NUM_RESERVED
    )
    assert all(
        (classes[word] >= NUM_RESERVED) == (count >= 8)
        for word, count in counts.items()
    )
    train_classes = np.array(
        [classes[token] for text in texts for token in [*text.split(), ""]]
    )
    assert np.array_equal(join_model.transitions, count_transitions(train_classes, 5))
    texts += ["word30 unheard word31 word31 word199 first word32"]
    scores = collect_sorted_rows(
        join_model.score(made_up.documents(large_spark, texts))
    )
    np.testing.assert_allclose(
        scores,
        collect_sorted_rows(broadcast_model.score(made_up.documents(spark, texts))),
    )


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 9, 300)
    classes = rng.integers(0, 4, 9)
    transitions = count_transitions(classes[tokens], 5)
    counts = BigramCounts.unpack(
        pack_bigrams(tokens, lanes=np.array([0, 1]))["counts"][0].as_py()
    )
    for word, context, repeats in zip(*counts.contexts(classes, 5)):
        assignments = (
            np.where(np.arange(9) == word, target, classes) for target in range(5)
        )
        expected = [
            log_likelihood(count_transitions(assignment[tokens], 5))
            - log_likelihood(transitions)
            for assignment in assignments
        ]
        np.testing.assert_allclose(
            compute_move_gains(transitions, classes[word], *context, repeats),
            expected,
            atol=1e-8,
        )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_bigrams(made_up.documents(spark, []))
    [row] = model.score(made_up.documents(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score, row.perplexity) == (
        3,
        0,
        0,
        pytest.approx(2),
    )
