"""Quality filtering based on a ledger of rule failures, using only Spark SQL functions.

The texts are scanned once to compute a few metrics and set one bit per failed rule. Everything else runs
on that small ledger: a policy is a bitmask of the rules it enforces, so evaluating another policy or
running a rule ablation never rescans the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.planning import evaluate_once, let
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    select_id_and_text,
    sanitized_text,
    split_words,
)
from tillhouse.sources.datasets import write_and_read_back
from tillhouse.sources.scratch import materialize

REPEAT_WINDOW_WORDS = 8


class Rule(NamedTuple):
    """A named quality rule. ``fails`` is a predicate on the metrics struct."""

    name: str
    fails: Callable[[Column], Column]


# A rule's bit position is its index in this list. Stored ledgers stay valid as long as rules are only appended.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule(
        "odd_word_length",
        lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    ),
    Rule("many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule(
        "repeated_lines",
        lambda m: (m.n_dup_lines > 1) & (100 * m.n_dup_lines > 30 * m.n_lines),
    ),
    Rule("few_letters", lambda m: 100 * m.n_letters < 50 * m.word_chars),
    Rule("shouting", lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    Rule("stuttering", lambda m: 100 * m.n_echo_words > 30 * m.n_words),
    Rule("mostly_bullets", lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines),
    Rule("cut_off_lines", lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines),
)
RULE_MASKS = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_MASKS[name] for name in set(self.rules))

    def violations(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask)

    def keeps(self, failure_bits: Column) -> Column:
        return self.violations(failure_bits) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "stuttering",
        "mostly_bullets",
        "cut_off_lines",
    ),
)


def build_quality_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Persist each row's ``doc_id``, quality metrics and ``failure_bits`` to ``path`` or to scratch storage.

    Null and empty texts have all-zero metrics and fail only ``too_few_words``. A ratio exactly at its
    threshold passes. Texts are never truncated, null ids and duplicate rows are preserved,
    and other columns are ignored.
    """
    metrics_df = select_id_and_text(docs).select(
        "doc_id", evaluate_once(_quality_metrics(col("text"))).alias("measured")
    )
    ledger = metrics_df.select(
        "doc_id", "measured.*", _failure_bits(col("measured")).alias("failure_bits")
    )
    return write_and_read_back(ledger, path) if path else materialize(ledger)


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Add ``policy_version``, ``kept`` and ``failed_rules``, the names of the policy's rules that each row fails."""
    violations = policy.violations(col("failure_bits"))
    rule_names = array(
        *(
            when(violations.bitwiseAND(mask) != 0, name)
            for name, mask in RULE_MASKS.items()
        )
    )
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": violations == 0,
            "failed_rules": array_compact(rule_names),
        }
    )


def compute_ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each ``rule`` in the policy, count the documents that fail it, fail only it, and would be kept without it.

    The ledger is pre-aggregated to one row per combination of failures. An empty ledger yields zero counts.
    """
    violations = col("violations")
    violation_counts = ledger.groupBy(
        policy.violations(col("failure_bits")).alias("violations")
    ).count()

    def count_documents(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def ablate_rule(name: str) -> Column:
        return struct(
            lit(name).alias("rule"),
            count_documents(violations.bitwiseAND(RULE_MASKS[name]) != 0).alias(
                "failing"
            ),
            count_documents(violations == RULE_MASKS[name]).alias("failing_alone"),
            count_documents(violations.bitwiseAND(~RULE_MASKS[name]) == 0).alias(
                "kept_without"
            ),
        )

    return violation_counts.agg(
        array(*map(ablate_rule, policy.rules)).alias("rules")
    ).select(inline("rules"))


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns. The filter runs in the scan, so no text is shuffled."""
    return docs.filter(
        policy.keeps(let(_quality_metrics(sanitized_text()), _failure_bits))
    )


def _failure_bits(measured: Column) -> Column:
    bits = (
        when(rule.fails(measured), RULE_MASKS[rule.name]).otherwise(0).cast("long")
        for rule in RULES
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        return let(
            array_join(words, ""),
            lambda characters: _text_counts(words, lines, characters),
        )

    def split_text(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(split_words(full_text).alias("words"), lines.alias("lines"))

    return let(let(text, split_text), compute_metrics)


def _text_counts(words: Column, lines: Column, characters: Column) -> Column:
    """Build the metrics struct from a text's words, its lines that contain a word, and its concatenated words."""

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(lines, predicate))

    counts = {
        "n_words": size(words),
        "word_chars": length(characters),
        "n_symbols": regexp_count(characters, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_letters": length(characters)
        - regexp_count(characters, lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count(characters, lit(r"\p{Lu}")),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_bullet_lines": count_lines(lambda line: line.rlike(r"^\s*[-*•‣◦]")),
        "n_ellipsis_lines": count_lines(lambda line: line.rlike(r"(\.\.\.|…)\s*$")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a sliding window (word n-gram) that occurs more than once.

    Most texts short-circuit because their window hashes are all distinct. The rest fall back to exact comparison.
    """
    window_count = size(words) - REPEAT_WINDOW_WORDS + 1
    starts = sequence(lit(1), window_count)

    def slice_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW_WORDS)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.words == get(sorted_windows, i - 1).words) | (
                window.words == get(sorted_windows, i + 1).words
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        deltas = transform(
            repeated_starts, lambda start, i: start - get(repeated_starts, i - 1)
        )
        return aggregate(
            deltas,
            lit(0),
            lambda acc, delta: acc + least(delta, lit(REPEAT_WINDOW_WORDS)),
        )

    hashes = transform(starts, lambda start: xxhash64(slice_window(start)))
    windows = transform(
        starts,
        lambda start: struct(
            array_join(slice_window(start), " ").alias("words"), start.alias("start")
        ),
    )
    return (
        when(window_count < 2, 0)
        .when(size(array_distinct(hashes)) == window_count, 0)
        .otherwise(
            let(let(sort_array(windows), find_repeated_starts), count_covered_words)
        )
    )
