"""A linear softmax text classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Embeddings are
initialised to zero, so unseen subwords favour no class. The softmax includes an implicit "unknown" class with a
fixed logit of zero, so text in an unseen script gets no confident prediction regardless of the class priors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    to_list_array,
    flatten_strings,
    lengths_to_offsets,
    row_sums,
    slice_bounds,
)
from tillhouse.llm.spans import SpanCache, split_into_spans

BUCKET_BITS = 18
DIMENSIONS = 16
SUBWORD_BYTES = range(2, 6)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_EXCERPT_WORDS = 256
_EMBEDDING_RATE, _WEIGHT_RATE = 0.5, 0.02
_MAX_SHARE = 1 / 24
_CALIBRATION_SHARE = 5
_CALIBRATION_EXCERPTS = 2000
_SCORE_SCALE_GRID = np.geomspace(0.1, 30, 30)
_HALF_SATURATION_GRID = (1, 8, 32, 128, 512)
_CACHE_BYTES = 24 * 1024 * 1024
_HASH_CHUNK_BYTES = 64 * 1024
_SUBWORDS_PER_BATCH = 2**18


def hash_subwords(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each span's byte n-grams, along with per-span offsets.

    N-grams are taken over the lowercased letters, with a space at each word boundary.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(spans).cast(pa.string()), " ", ""
    )
    data, offsets = flatten_strings(
        pc.replace_substring_regex(padded, r"[^\pL\pM]+", " ")
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    hashes, buckets = data * _HASH_MULTIPLIER, []
    for size in SUBWORD_BYTES:
        hashes = (hashes ^ np.roll(data, 1 - size)) * _HASH_MULTIPLIER
        buckets.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    in_bounds = remaining_bytes[:, None] >= SUBWORD_BYTES
    return (
        np.stack(buckets, axis=1)[in_bounds],
        lengths_to_offsets(in_bounds.sum(axis=1))[offsets],
    )


@dataclass(frozen=True)
class SubwordClassifier:
    """A subword text classifier with length-dependent calibration.

    Logits are scaled by a factor that approaches ``sharpness`` for long texts and is half of that for a text
    with ``half_evidence`` subwords.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    log_priors: np.ndarray | float = 0.0

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int
    ) -> "SubwordClassifier":
        """Train a model, holding out every fifth text of each class for calibration. Labels are zero-based."""
        rng = np.random.default_rng(seed)
        sampler = _ExcerptSampler(texts, labels, rng)
        is_holdout = np.zeros(len(labels), bool)
        for label in np.unique(labels):
            is_holdout[
                np.flatnonzero(labels == label)[
                    _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
                ]
            ] = True
        weights = rng.standard_normal((DIMENSIONS, labels.max() + 1), np.float32)
        model = cls(np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32), weights)
        for step, (buckets, label) in enumerate(sampler.draw(~is_holdout, steps)):
            model._descend(buckets, label, rate=1 - step / steps)
        return (
            model._calibrated(sampler.draw(is_holdout, _CALIBRATION_EXCERPTS))
            if is_holdout.any()
            else model
        )

    def with_priors(self, priors: np.ndarray) -> "SubwordClassifier":
        """Return a copy of the model with the given class priors. Training assumes uniform priors."""
        return replace(self, log_priors=np.log(priors / priors.max()))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of calibrated class probabilities per text, without truncating the text.

        A row may sum to less than 1; the remainder is the probability of the "unknown" class.
        """
        spans, offsets = split_into_spans(texts)
        totals = (
            self._totals_of_spans(spans)
            .flatten()
            .to_numpy()
            .reshape(-1, DIMENSIONS + 1)
        )
        sums, counts = np.hsplit(row_sums(totals, offsets), [DIMENSIONS])
        return self._probabilities(
            sums.astype(float) / np.maximum(counts, 1) @ self.weights, counts
        )

    @cached_property
    def _totals_of_spans(self) -> SpanCache:
        """Cache of each span's summed subword embeddings, followed by its subword count."""
        embeddings = self.embeddings

        def sum_embeddings(spans: pa.Array) -> pa.Array:
            buckets, offsets = hash_subwords(spans)
            totals = np.zeros((len(spans), DIMENSIONS + 1), np.float32)
            totals[:, -1] = np.diff(offsets)
            # Process in chunks to bound memory: a text without spaces is a single span of arbitrary length.
            for start in range(0, len(buckets), _SUBWORDS_PER_BATCH):
                chunk = embeddings[buckets[start : start + _SUBWORDS_PER_BATCH]]
                totals[:, :-1] += row_sums(
                    chunk, np.clip(offsets - start, 0, len(chunk))
                )
            return pa.FixedSizeListArray.from_arrays(totals.ravel(), DIMENSIONS + 1)

        return SpanCache(sum_embeddings, _CACHE_BYTES)

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * counts / (counts + self.half_evidence)
            + self.log_priors
        )

    def _descend(self, buckets: np.ndarray, label: int, rate: float) -> None:
        """Take one stochastic gradient descent step on the cross-entropy loss of a single example."""
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = (counts / len(buckets)).astype(np.float32)
        embeddings = self.embeddings[unique_buckets]
        mean = frequencies @ embeddings
        logit_grad = _softmax(mean @ self.weights)
        logit_grad[label] -= 1
        # Clip the step size so that a one-letter word cannot overwrite the learned embeddings of its few subwords.
        step_sizes = rate * _EMBEDDING_RATE * np.minimum(frequencies, _MAX_SHARE)
        self.embeddings[unique_buckets] = embeddings - np.outer(
            step_sizes, self.weights @ logit_grad
        )
        self.weights[:] -= rate * _WEIGHT_RATE * np.outer(mean, logit_grad)

    def _calibrated(
        self, examples: Iterator[tuple[np.ndarray, int]]
    ) -> "SubwordClassifier":
        """Return the model with length-dependent temperature scaling fitted by grid search.

        Targets are smoothed as in Platt scaling, to avoid overconfidence when there are few errors.
        """
        samples = [
            (self.embeddings[buckets].mean(axis=0), [len(buckets)], label)
            for buckets, label in examples
        ]
        if not samples:
            return self
        means, counts, labels = map(np.array, zip(*samples))
        logits = means @ self.weights
        num_classes = self.weights.shape[1]
        targets = (np.eye(num_classes + 1)[labels] * len(labels) + 1) / (
            len(labels) + num_classes + 1
        )

        def log_likelihood(model: SubwordClassifier) -> float:
            probs = model._probabilities(logits.astype(float), counts)
            return (
                targets
                * np.log(
                    np.maximum(np.column_stack([probs, 1 - probs.sum(axis=1)]), 1e-300)
                )
            ).sum()

        candidates = (
            replace(self, sharpness=score_scale, half_evidence=half_saturation)
            for score_scale, half_saturation in product(
                _SCORE_SCALE_GRID, _HALF_SATURATION_GRID
            )
        )
        return max(candidates, key=log_likelihood)


class _ExcerptSampler:
    """Samples random word sequences from labelled texts, favouring short ones because they are harder to classify."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator):
        spans, self._offsets = split_into_spans(texts)
        encoded = spans.dictionary_encode()
        bounds = slice_bounds(
            pc.binary_length(encoded.dictionary).to_numpy(), _HASH_CHUNK_BYTES
        )
        self._buckets = pa.concat_arrays(
            [
                to_list_array(*hash_subwords(encoded.dictionary[start:end]))
                for start, end in bounds
            ]
        )
        self._words = encoded.indices
        self._labels = labels
        self._random = rng

    def draw(self, mask: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(buckets, label)`` for up to ``count`` excerpts of the texts selected by ``mask``.

        Classes are sampled with equal probability.
        """
        weights = mask / np.maximum(np.bincount(self._labels, mask), 1)[self._labels]
        text_indices = self._random.choice(len(mask), count, p=weights / weights.sum())
        word_counts = np.diff(self._offsets)[text_indices]
        lengths = np.minimum(
            word_counts,
            (_MAX_EXCERPT_WORDS ** self._random.beta(1, 3, count)).astype(int),
        )
        starts = self._offsets[text_indices] + self._random.integers(
            word_counts - lengths + 1
        )
        for start, length, label in zip(
            starts.tolist(), lengths.tolist(), self._labels[text_indices].tolist()
        ):
            buckets = self._buckets.take(
                self._words.slice(start, length)
            ).values.to_numpy()
            if len(buckets):
                yield buckets, label


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Return class probabilities, normalised together with an implicit extra class whose logit is zero."""
    max_logit = logits.max(axis=-1, keepdims=True, initial=0)
    exp_logits = np.exp(logits - max_logit)
    return exp_logits / (exp_logits.sum(axis=-1, keepdims=True) + np.exp(-max_logit))
