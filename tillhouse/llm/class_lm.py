"""Score documents with a class-based bigram language model trained on the full corpus.

A token's probability is P(class | previous class) * P(token | class). Tokens are the ASCII-lowercased words of
a text plus one end token, which is represented by the empty string and also serves as the context for the
first word.

The vocabulary stores an exact count for every distinct word and stays distributed. All words that meet the
minimum count are clustered, however many there are; the rest share one class with the unknown token. The most
frequent words are broadcast, and the IDs and classes of the remaining (tail) words are looked up with a join.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lookup_indices,
    row_sums,
    slice_text_batches,
)
from tillhouse.llm.corpus import select_id_and_text, sanitized_text
from tillhouse.llm.word_classes import (
    END,
    MAX_VOCAB_SIZE,
    PACKED_BIGRAMS_SCHEMA,
    RARE,
    NUM_RESERVED,
    run_exchange_clustering,
    aggregate_bigrams,
    pack_bigrams,
    pack_word_pairs,
    plan_block_salts,
)
from tillhouse.operators.ordering import with_dense_key
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.tasks import Batches, map_batches
from tillhouse.sources.scratch import ScratchTables, materialize

_OTHER_WORDS_TYPE = (
    "array<struct<word: string, before: int, after: int, follows_other: boolean>>"
)
_MAX_COMMON_WORD_BYTES = 64
_BYTES_PER_ENTRY = 16
_BATCHES_PER_PACK = 32
_TRANSITION_PRIOR = 1.0
_RARE_DISCOUNT = 0.7


@dataclass(frozen=True)
class CommonWords:
    """Broadcast vocabulary of the end token and the most frequent words. The top ``clustered`` words get classes."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in ``words``, or -1 if it is missing."""
        encoded = tokens.dictionary_encode()
        return lookup_indices(self.words, encoded.dictionary)[
            encoded.indices.to_numpy()
        ]

    def numbers(self, indices: np.ndarray) -> np.ndarray:
        """Map indices in ``words`` to the word IDs used for clustering."""
        return np.select(
            [indices == 0, (indices > 0) & (indices <= self.clustered)],
            [END, indices - 1 + NUM_RESERVED],
            RARE,
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class-based bigram model.

    ``vocabulary`` has ``types`` rows of ``word`` and ``count``, with counts summing to ``tokens``. Of the
    ``clustered`` words, common words have their class in ``classes`` and tail words in the vocabulary's ``class``
    column, which is null for all other words.
    """

    vocabulary: DataFrame
    tokens: int
    types: int
    clustered: int
    common: CommonWords
    classes: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``unigram_score`` for each row.

        Scores are log10 probabilities of the full text; ``unigram_score`` is a baseline with add-one smoothing.
        Both map all unknown words to a single token. Null and empty texts consist of only the end token. Null IDs
        and duplicate rows are preserved, and other columns are ignored.

        Common words are scored map-side. Only the remaining words are joined with the vocabulary.
        """
        log_probs = _Probabilities.of(self)
        partial_scores = materialize(
            self._score_common_words(docs, log_probs).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        tail_words = partial_scores.select(
            "row", posexplode("others").alias("place", "other")
        ).select("row", "place", "other.*")
        known_words = lookup_join(tail_words, self.vocabulary, "word", "inner")
        # The first pass scored all tail words as unknown. Correct the scores of those found in the vocabulary.
        clustered_word = when(
            col("class").isNotNull(),
            struct("place", "class", "before", "after", "follows_other"),
        )
        transition_correction = log_probs.more_transitions(col("clustered"))
        tail_totals = known_words.groupBy("row").agg(
            F.count("*").alias("more_known"),
            F.sum(log10(col("count") + 1)).alias("more_unigram"),
            F.sum(log_probs.more_emission(col("count"), col("class"))).alias(
                "more_score"
            ),
            sort_array(collect_list(clustered_word)).alias("clustered"),
        )
        corrections = tail_totals.withColumn(
            "more_score", col("more_score") + transition_correction
        ).drop("clustered")
        scored = partial_scores.join(corrections, "row", "left").fillna(
            0, corrections.columns[1:]
        )
        score = col("score") + col("more_score")
        return scored.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("more_known")).alias("n_known"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            (col("unigram_score") + col("more_unigram")).alias("unigram_score"),
        )

    def _score_common_words(
        self, docs: DataFrame, log_probs: "_Probabilities"
    ) -> DataFrame:
        model_bc = docs.sparkSession.sparkContext.broadcast((self.common, log_probs))

        def score_batches(batches: Batches) -> Batches:
            common, tables = model_bc.value
            for batch in slice_text_batches(batches):
                tokens, offsets = _tokens(batch["text"])
                indices = common.places(tokens)
                classes = tables.classes[indices]
                transitions = tables.transition[np.roll(classes, 1), classes]
                tail_pos = np.flatnonzero(indices < 0)
                tail_words = pa.StructArray.from_arrays(
                    [
                        tokens.take(tail_pos),
                        classes[tail_pos - 1],
                        classes[tail_pos + 1],
                        indices[tail_pos - 1] < 0,
                    ],
                    ["word", "before", "after", "follows_other"],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": row_sums(tables.known[indices], offsets, np.int64),
                        "score": row_sums(
                            transitions + tables.emission[indices], offsets
                        ),
                        "unigram_score": row_sums(tables.unigram[indices], offsets),
                        "others": to_list_array(
                            tail_words, lengths_to_offsets(indices < 0)[offsets]
                        ),
                    }
                )

        score_fields = (
            "n_tokens bigint, n_known bigint, score double, unigram_score double"
        )
        return map_batches(
            select_id_and_text(docs),
            score_batches,
            f"doc_id bigint, {score_fields}, others {_OTHER_WORDS_TYPE}",
        )


def train_class_bigrams(
    docs: DataFrame,
    class_count: int = 32,
    sweeps: int = 8,
    min_count: int = 8,
    held_words: int = 1_000_000,
    common_bytes: int = 16 * 1024 * 1024,
) -> ClassBigramModel:
    """Count all tokens and bigrams in ``docs`` and cluster the words into ``class_count`` classes.

    Every word with at least ``min_count`` occurrences is clustered. The most frequent words of at most 64 bytes are
    broadcast: up to ``held_words`` clustered words, plus more while the total fits in ``common_bytes``. This reduces
    shuffling without affecting scores. Duplicate rows are counted each time. If ``docs`` is empty, the model treats
    all tokens as unknown.
    """
    texts = docs.select(sanitized_text().alias("text"))
    vocabulary = materialize(_count_words(texts))
    is_clustered = (col("count") >= min_count) & (col("word") != "")
    agg_exprs = coalesce(F.sum("count"), lit(0)), F.count("*"), count_if(is_clustered)
    num_tokens, vocab_size, num_clustered = vocabulary.agg(*agg_exprs).first()
    if NUM_RESERVED + num_clustered > MAX_VOCAB_SIZE:
        raise ValueError(
            f"{num_clustered} words reach min_count, but only {MAX_VOCAB_SIZE - NUM_RESERVED} can be numbered."
        )
    common = _collect_common_words(vocabulary, min_count, held_words, common_bytes)
    head_counts = common.counts[: 1 + common.clustered]
    word_counts = np.insert(head_counts, RARE, num_tokens - head_counts.sum())
    salts = plan_block_salts(
        word_counts, docs.sparkSession.sparkContext.defaultParallelism
    )

    tail_ids = (
        _index_tail_words(vocabulary.filter(is_clustered), common)
        if num_clustered > common.clustered
        else None
    )
    bigrams = _count_bigrams(texts, common, tail_ids, salts)
    classes, transitions = run_exchange_clustering(
        bigrams, NUM_RESERVED + num_clustered, len(word_counts), class_count, sweeps
    )
    if tail_ids is None:
        vocabulary = vocabulary.withColumn("class", lit(None).cast("int"))
    else:
        vocabulary = materialize(
            vocabulary.join(
                tail_ids.join(classes.joined, "number").drop("number"), "word", "left"
            )
        )
    return ClassBigramModel(
        vocabulary,
        num_tokens,
        vocab_size,
        num_clustered,
        common,
        classes.held,
        transitions,
    )


@dataclass(frozen=True)
class _Probabilities:
    """Log10 probability tables, indexed by common word or by class. The last word index is the unknown token."""

    classes: np.ndarray
    known: np.ndarray
    unigram: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    sizes: np.ndarray
    unknown_count: float

    @classmethod
    def of(cls, model: ClassBigramModel) -> "_Probabilities":
        """Build the probability tables for ``model``.

        Transitions are smoothed towards the class frequencies. Rare word counts are discounted, and the
        discounted mass is assigned to the unknown token.
        """
        common = model.common
        counts = np.append(common.counts, 0)
        classes = model.classes[
            common.numbers(np.append(np.arange(len(common.words)), -1))
        ]
        num_rare_words = model.types - model.clustered - (counts[0] > 0)
        unknown_count = float(1 + _RARE_DISCOUNT * num_rare_words)

        weights = np.where(classes == RARE, counts - _RARE_DISCOUNT, counts)
        class_totals = model.transitions.sum(axis=1)
        class_totals[[END, RARE]] += 1
        weights[0], weights[-1] = class_totals[END], unknown_count
        smoothed = (
            model.transitions
            + _TRANSITION_PRIOR * len(class_totals) * class_totals / class_totals.sum()
        )
        with np.errstate(divide="ignore"):
            transition = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))
        unigram = np.log10((counts + 1) / (model.tokens + model.types + 1))
        return cls(
            classes,
            counts > 0,
            unigram,
            np.log10(weights / class_totals[classes]),
            transition,
            class_totals,
            unknown_count,
        )

    def more_emission(self, count: Column, word_class: Column) -> Column:
        """Return a known word's log emission minus the unknown token's. ``word_class`` is null for rare words."""
        weight = when(word_class.isNull(), count - _RARE_DISCOUNT)
        weight = weight.otherwise(
            count
            * float(self.sizes[RARE])
            / _double_array_literal(self.sizes)[word_class]
        )
        return log10(weight / self.unknown_count)

    def more_transitions(self, words: Column) -> Column:
        """Return the transition score correction for clustered ``words`` that were initially scored as rare.

        ``words`` must be in text order. Corrections are applied left to right, so each one uses the corrected class
        of the previous word and the uncorrected class of the next.
        """
        transition_table = _double_array_literal(self.transition)

        def score_transitions(
            prev_class: Column, word_class: Column | int, next_class: Column
        ) -> Column:
            return (
                transition_table[prev_class * len(self.sizes) + word_class]
                + transition_table[word_class * len(self.sizes) + next_class]
            )

        def compute_correction(word: Column, index: Column) -> Column:
            prev_word = get(words, index - 1)
            prev_class = when(
                word.follows_other & (prev_word.place == word.place - 1),
                prev_word["class"],
            ).otherwise(word.before)
            return score_transitions(
                prev_class, word["class"], word.after
            ) - score_transitions(prev_class, RARE, word.after)

        return aggregate(
            transform(words, compute_correction), lit(0.0), lambda acc, x: acc + x
        )


def _double_array_literal(values: np.ndarray) -> Column:
    """Build a flat ``array<double>`` column from one string literal, avoiding a JVM call per value."""
    return split(lit(",".join(map(str, values.ravel().tolist()))), ",").cast(
        "array<double>"
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. Appending a space makes the split emit the empty end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return token_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(token_lists).to_numpy()
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                _tokens(batch["text"])[0].value_counts().flatten(), ["word", "count"]
            )

    return (
        map_batches(texts, count_per_batch, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _collect_common_words(
    vocabulary: DataFrame, min_count: int, held_words: int, max_bytes: int
) -> CommonWords:
    """Collect the most frequent short words to the driver, selected by log2 frequency bucket.

    A whole bucket is included while the cumulative size fits in ``max_bytes``. Its clustered words are also
    included while their cumulative number is at most ``held_words``.
    """
    short_words = vocabulary.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    buckets = short_words.groupBy(length(F.bin("count")) - 1).agg(
        count_if((col("count") >= min_count) & (col("word") != "")),
        F.sum(octet_length("word") + _BYTES_PER_ENTRY),
    )
    count_threshold = np.inf
    num_clustered = 0
    total_bytes = 0
    for bucket, bucket_clustered, bucket_bytes in sorted(
        buckets.collect(), reverse=True
    ):
        if (num_clustered := num_clustered + bucket_clustered) <= held_words:
            count_threshold = min(count_threshold, max(min_count, 2**bucket))
        if (total_bytes := total_bytes + bucket_bytes) <= max_bytes:
            count_threshold = min(count_threshold, 2**bucket)
    collected = short_words.filter(
        (col("count") >= count_threshold) | (col("word") == "")
    ).toArrow()
    is_end = pc.equal(collected["word"], "")
    ranked = collected.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([""]), ranked["word"].combine_chunks().cast(pa.string())]
    )
    counts = np.append(
        collected.filter(is_end)["count"].to_numpy().sum(), ranked["count"].to_numpy()
    )
    return CommonWords(words, counts, int((counts[1:] >= min_count).sum()))


def _index_tail_words(clustered_words: DataFrame, common: CommonWords) -> DataFrame:
    """Assign an ID (``number``) to each clustered tail ``word``, continuing from the common words' IDs."""
    is_long = octet_length("word") > _MAX_COMMON_WORD_BYTES
    tail_words = (
        clustered_words.filter(is_long | (col("count") < int(common.counts[-1])))
        if common.clustered
        else clustered_words
    )
    ranked = with_dense_key(tail_words, [is_long, desc("count"), "word"], "rank")
    word_id = col("rank") + (NUM_RESERVED + common.clustered - 1)
    return materialize(ranked.select("word", word_id.cast("int").alias("number")))


def _count_bigrams(
    texts: DataFrame, common: CommonWords, tail_ids: DataFrame | None, salts: np.ndarray
) -> DataFrame:
    """Count bigrams of common words map-side, and the remaining bigrams after joining with ``tail_ids``."""
    common_bc = texts.sparkSession.sparkContext.broadcast(common)

    def count_all_bigrams(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pack_bigrams(
                common_bc.value.numbers(
                    common_bc.value.places(_tokens(batch["text"])[0])
                ),
                salts,
            )

    def count_common_bigrams(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            indices = common_bc.value.places(_tokens(batch["text"])[0])
            word_ids = common_bc.value.numbers(indices)
            positions = np.flatnonzero((indices >= 0) & (np.roll(indices, 1) >= 0))
            if len(positions):
                yield pack_word_pairs(
                    word_ids[positions - 1], word_ids[positions], salts
                )

    def extract_tail_bigrams(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = _tokens(batch["text"])[0]
            indices = common_bc.value.places(tokens)
            word_ids, positions = common_bc.value.numbers(indices), np.flatnonzero(
                (indices < 0) | (np.roll(indices, 1) < 0)
            )
            sides = {"first": (positions - 1) % len(indices), "second": positions}
            words = {
                f"{side}_word": tokens.take(pa.array(pos, mask=indices[pos] >= 0))
                for side, pos in sides.items()
            }
            yield pa.record_batch(
                {side: word_ids[pos] for side, pos in sides.items()} | words
            )

    def count_tail_bigrams(batches: Batches) -> Batches:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_PACK)):
            yield pack_word_pairs(
                batch["first"].to_numpy(), batch["second"].to_numpy(), salts
            )

    if tail_ids is None:
        return aggregate_bigrams(
            map_batches(texts, count_all_bigrams, PACKED_BIGRAMS_SCHEMA), salts
        )
    with ScratchTables() as scratch:
        pairs = map_batches(
            texts,
            extract_tail_bigrams,
            "first bigint, second bigint, first_word string, second_word string",
        )
        for side in ("first", "second"):
            materialized = scratch.materialize(
                pairs.withColumnRenamed(f"{side}_word", "word")
            )
            scratch.keep_only(materialized)
            joined = lookup_join(
                materialized.filter(col("word").isNotNull()), tail_ids, "word"
            )
            resolved = joined.withColumn(side, coalesce("number", side)).drop("number")
            pairs = (
                materialized.filter(col("word").isNull())
                .unionByName(resolved)
                .drop("word")
            )
        tail_bigrams = map_batches(pairs, count_tail_bigrams, PACKED_BIGRAMS_SCHEMA)
        return aggregate_bigrams(
            map_batches(texts, count_common_bigrams, PACKED_BIGRAMS_SCHEMA).union(
                tail_bigrams
            ),
            salts,
        )
