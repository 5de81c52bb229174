"""Test quality ledger metrics, rules, policies and ablations."""

from pyspark.sql.functions import lit

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    compute_ablations,
    apply_policy,
    build_quality_ledger,
    filter_by_policy,
)

QUERY = queries.quality_verdicts
CLEAN_TEXT = made_up.generate_text(0, 120)
WORDS = CLEAN_TEXT.split()

# Synthetic low-quality texts that each violate exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS * 2),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "many_symbols": "| ".join(WORDS),
    "repeated_lines": "\nread more\n".join(
        " ".join(WORDS[start : start + 20]) for start in range(0, 120, 20)
    ),
    "few_letters": " ".join(f"{word}{i:06}" for i, word in enumerate(WORDS)),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "mostly_bullets": "\n".join(
        "• " + " ".join(WORDS[start : start + 6]) for start in range(0, 120, 6)
    ),
    "cut_off_lines": "\n".join(
        " ".join(WORDS[start : start + 12]) + "..." for start in range(0, 120, 12)
    ),
}


def test_metrics_match_brute_force(corpus, result):
    expected = []
    for doc in made_up.load_documents(corpus):
        metrics = brute_force.quality_metrics(doc.text)
        expected.append(
            (
                doc.doc_id,
                *metrics,
                metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0],
            )
        )
    rows = collect_sorted_rows(result)
    assert [row[:7] for row in rows] == sort_rows(expected)
    assert not any(
        base_failed and kept for base_failed, kept in (row[6:8] for row in rows)
    )


def test_each_rule_flags_only_its_own_violations(spark):
    ledger_df = build_quality_ledger(
        made_up.documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT, None, ""])
    )
    failed_rules = [
        rules
        for _, rules in collect_sorted_rows(
            apply_policy(ledger_df, STANDARD_POLICY).select("doc_id", "failed_rules")
        )
    ]
    assert failed_rules == [
        *([name] for name in FAILING_TEXT_BY_RULE),
        [],
        ["too_few_words"],
        ["too_few_words"],
    ]


def test_ellipsis_detection_ignores_trailing_whitespace(spark):
    # Synthetic truncated lines padded with whitespace. In the last text, a word follows the padding.
    endings = ["..." + " " * 6, "…" + " \t" * 50 + "\r", "..." + " " * 20 + "more"]
    docs_df = made_up.documents(
        spark,
        [
            FAILING_TEXT_BY_RULE["cut_off_lines"].replace("...", ending)
            for ending in endings
        ],
    )
    assert collect_sorted_rows(
        build_quality_ledger(docs_df).select("doc_id", "n_ellipsis_lines")
    ) == [(0, 10), (1, 10), (2, 0)]
    assert collect_sorted_rows(filter_by_policy(docs_df).select("doc_id")) == [(2,)]


def test_ratio_equal_to_threshold_passes(spark):
    unique_words = [f"word{i}" for i in range(100)]
    texts = [
        " ".join(words)
        for words in (
            unique_words[:20],
            unique_words[:85] + unique_words[:15],
            unique_words[:84] + unique_words[:15],
        )
    ]
    evaluated_df = apply_policy(
        build_quality_ledger(made_up.documents(spark, texts)), BASE_POLICY
    )
    assert collect_sorted_rows(
        evaluated_df.select("doc_id", "n_repeat_words", "kept")
    ) == [(0, 0, True), (1, 30, True), (2, 30, False)]


def test_policies_and_ablations_require_only_the_persisted_ledger(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT,
        FAILING_TEXT_BY_RULE["shouting"],
        FAILING_TEXT_BY_RULE["too_few_words"],
        FAILING_TEXT_BY_RULE["too_few_words"].upper(),
    ]
    build_quality_ledger(made_up.documents(spark, texts), str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert [
        apply_policy(ledger_df, policy).filter("kept").count()
        for policy in (BASE_POLICY, STANDARD_POLICY)
    ] == [3, 2]
    ablations = {
        rule: tuple(counts)
        for rule, *counts in collect_sorted_rows(
            compute_ablations(ledger_df, STANDARD_POLICY)
        )
    }
    assert ablations == dict.fromkeys(FAILING_TEXT_BY_RULE, (0, 0, 2)) | {
        "shouting": (2, 1, 3),
        "too_few_words": (2, 1, 3),
    }
    assert (
        collect_sorted_rows(
            compute_ablations(ledger_df.filter(lit(False)), BASE_POLICY).drop("rule")
        )
        == [(0, 0, 0)] * 2
    )


def test_filter_matches_ledger_without_python_udfs_or_shuffles(spark, odd_corpus):
    docs_df = read_documents(spark, odd_corpus)
    filtered_df = filter_by_policy(docs_df)
    assert filtered_df.schema == docs_df.schema
    expected_df = apply_policy(build_quality_ledger(docs_df), STANDARD_POLICY).filter(
        "kept"
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        expected_df.select("doc_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
