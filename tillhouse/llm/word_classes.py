"""Word clustering for a class-based bigram model, using the exchange algorithm on Spark.

The objective is the likelihood from Brown et al., "Class-Based n-gram Models of Natural Language" (1992). As in
Uszkoreit and Brants, "Distributed Word Clustering" (2008), each iteration reassigns a sample of the words in
parallel. The bigram counts are shuffled once to co-locate each word's counts; after that an iteration is a scan
that returns only class transition counts and updated assignments.

Class assignments for the lowest word IDs are broadcast. Any remaining assignments stay in a table, and each row
of counts is joined with only the ones it needs.

Words are integer IDs. ``END`` and ``RARE`` are reserved words, each in a dedicated class with the same ID.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets, slice_bounds
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.tasks import Batches, map_batches, iter_sorted_groups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import ScratchTables, materialize

END, RARE = 0, 1
NUM_RESERVED = 2
PACKED_BIGRAMS_SCHEMA = "block int, lane int, counts binary"

_NEIGHBOUR_BITS = 31
_TOKENS_PER_BLOCK = 2**20
_ENTRIES_PER_MERGE = 2**20
_ENTRIES_PER_ROW = 2**17
_WORDS_PER_BATCH = 2**11

MAX_VOCAB_SIZE = 2**_NEIGHBOUR_BITS


@dataclass(frozen=True)
class _ClassLookup:
    """Word-to-class lookup: ``held`` is indexed by word ID; ``joined`` aligns with the sorted higher IDs in ``words``."""

    held: np.ndarray
    words: np.ndarray
    joined: np.ndarray

    def __getitem__(self, words: np.ndarray) -> np.ndarray:
        classes = self.held.take(words, mode="clip")
        is_joined = words >= len(self.held)
        classes[is_joined] = self.joined[np.searchsorted(self.words, words[is_joined])]
        return classes


@dataclass(frozen=True)
class BigramCounts:
    """Bigram counts sorted by key. Each key packs a word ID, one bit for the neighbour's side, and the neighbour ID."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def merge(cls, parts: list["BigramCounts"]) -> "BigramCounts":
        keys = np.concatenate([part.keys for part in parts])
        counts = np.concatenate([part.counts for part in parts])
        order = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[order])[:-1]
        return cls(keys[order[run_starts]], np.add.reduceat(counts[order], run_starts))

    @classmethod
    def unpack(cls, packed: bytes) -> "BigramCounts":
        raw = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
        deltas, counts = np.frombuffer(raw, np.int64).reshape(2, -1)
        return cls(np.cumsum(deltas), counts)

    def pack(self) -> bytes:
        """Delta-encode and compress. Sorted keys have small deltas, so a bigram takes two or three bytes."""
        raw = np.concatenate([np.diff(self.keys, prepend=0), self.counts])
        return raw.nbytes.to_bytes(8) + pa.compress(raw, "zstd", asbytes=True)

    def __getitem__(self, part: slice | np.ndarray) -> "BigramCounts":
        return BigramCounts(self.keys[part], self.counts[part])

    @property
    def words(self) -> np.ndarray:
        return self.keys >> _NEIGHBOUR_BITS + 1

    @property
    def neighbours(self) -> np.ndarray:
        return self.keys & 2**_NEIGHBOUR_BITS - 1

    def contexts(
        self, classes: np.ndarray | _ClassLookup, num_classes: int
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct words, their successor and predecessor counts by class, and their self-bigram counts."""
        word_sides = self.keys >> _NEIGHBOUR_BITS
        neighbours = self.neighbours
        # Every occurrence has a neighbour on both sides, so each word has exactly two runs of keys.
        offsets = run_offsets(word_sides)
        words = word_sides[offsets[:-1:2]] >> 1
        cells = (
            np.repeat(np.arange(2 * len(words)) * num_classes, np.diff(offsets))
            + classes[neighbours]
        )
        totals = np.bincount(cells, self.counts, 2 * len(words) * num_classes).reshape(
            -1, 2, num_classes
        )
        self_keys = _pack_keys(words, 0, words)
        indices = np.searchsorted(self.keys, self_keys)
        return (
            words,
            totals,
            np.where(self.keys[indices] == self_keys, self.counts[indices], 0),
        )


@dataclass(frozen=True)
class WordClasses:
    """Class assignments: ``held`` for the lowest word IDs, and an optional (``number``, ``class``) table for the rest."""

    held: np.ndarray
    joined: DataFrame | None


def plan_block_salts(word_counts: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign words to blocks round-robin and return the offsets of each block's salts (lanes) for pre-aggregation.

    A block skewed by a very frequent word gets several salts, so that no task has to read all of its counts.
    """
    total = max(1, word_counts.sum())
    num_blocks = min(len(word_counts), max(num_partitions, total // _TOKENS_PER_BLOCK))
    shares = np.bincount(np.arange(len(word_counts)) % num_blocks, word_counts) / total
    return lengths_to_offsets(np.maximum(1, shares * num_blocks).astype(np.int64))


def pack_bigrams(tokens: np.ndarray, lanes: np.ndarray) -> pa.RecordBatch:
    """Count the bigrams of complete, ``END``-terminated texts, keyed by each of their words and packed by block."""
    return pack_word_pairs(np.roll(tokens, 1), tokens, lanes)


def pack_word_pairs(
    prev_tokens: np.ndarray, tokens: np.ndarray, lanes: np.ndarray
) -> pa.RecordBatch:
    """Like :func:`pack_bigrams`, but for arbitrary bigrams given as arrays of first and second words."""
    num_blocks = len(lanes) - 1
    keys = np.concatenate(
        [_pack_keys(prev_tokens, 0, tokens), _pack_keys(tokens, 1, prev_tokens)]
    )
    counts = BigramCounts(*np.unique(keys, return_counts=True))
    block_ids = (counts.words % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    counts, offsets = counts[order], run_offsets(block_ids[order])
    packed = [counts[start:end].pack() for start, end in pairwise(offsets)]
    distinct_blocks = block_ids[order[offsets[:-1]]]
    salts = lanes[distinct_blocks] + tokens.sum() % np.diff(lanes)[distinct_blocks]
    return pa.record_batch({"block": distinct_blocks, "lane": salts, "counts": packed})


def aggregate_bigrams(packed: DataFrame, lanes: np.ndarray) -> DataFrame:
    """Aggregate and materialize the output of :func:`pack_bigrams`, keeping all of a word's counts in one row."""
    pre_aggregated = materialize(_merge_counts(packed, "lane"))
    is_salted = col("block").isin(np.flatnonzero(np.diff(lanes) > 1).tolist())
    return pre_aggregated.filter(~is_salted).union(
        materialize(_merge_counts(pre_aggregated.filter(is_salted), "block"))
    )


def run_exchange_clustering(
    bigrams: DataFrame,
    vocab_size: int,
    broadcast_size: int,
    num_classes: int,
    num_iterations: int,
) -> tuple[WordClasses, np.ndarray]:
    """Return the class assignments and class transition counts, including the two reserved classes.

    Classes are initialized round-robin. Moves that help individually may hurt in combination, so an iteration
    that lowers the likelihood is rolled back and the sampling fraction is halved. Assignments for the first
    ``broadcast_size`` words are broadcast and the rest are joined; this does not affect the result.
    """
    broadcast_classes = np.append(
        np.arange(NUM_RESERVED),
        NUM_RESERVED + np.arange(broadcast_size - NUM_RESERVED) % num_classes,
    )
    class_table = lookup_words = None
    if vocab_size > broadcast_size:
        word_ids = bigrams.sparkSession.range(broadcast_size, vocab_size).select(
            col("id").cast("int").alias("number")
        )
        class_table = word_ids.withColumn(
            "class", NUM_RESERVED + (col("number") - NUM_RESERVED) % num_classes
        )
        lookup_words = materialize(_get_lookup_words(bigrams, broadcast_size))

    with ScratchTables() as tables:
        classes = WordClasses(broadcast_classes, class_table)
        counts_df = _join_classes(bigrams, lookup_words, classes, tables)
        transitions = _count_transitions(
            counts_df, classes.held, NUM_RESERVED + num_classes
        )
        fraction = 0.6
        for iteration in range(num_iterations if vocab_size > NUM_RESERVED else 0):
            new_classes = _reassign_words(
                counts_df,
                classes,
                transitions,
                _make_word_sampler(iteration * vocab_size, fraction),
                tables,
            )
            new_counts_df = _join_classes(bigrams, lookup_words, new_classes, tables)
            new_transitions = _count_transitions(
                new_counts_df, new_classes.held, len(transitions)
            )
            if log_likelihood(new_transitions) >= log_likelihood(transitions):
                classes, counts_df, transitions = (
                    new_classes,
                    new_counts_df,
                    new_transitions,
                )
            else:
                fraction /= 2
            tables.keep_only(classes.joined, counts_df)
        return (
            classes
            if lookup_words is None
            else WordClasses(classes.held, materialize(classes.joined))
        ), transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def compute_move_gains(
    transitions: np.ndarray,
    source: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the gain in :func:`log_likelihood` from moving a word from its ``source`` class to each class.

    Given one row per word, each move is evaluated with all other assignments fixed.
    """
    shape, source, self_counts = (
        outgoing.shape,
        np.atleast_1d(source),
        np.atleast_1d(self_counts),
    )
    outgoing = np.array(outgoing, ndmin=2)
    incoming = np.array(incoming, ndmin=2)
    source_idx = (np.arange(len(source)), source)
    word_counts = outgoing.sum(axis=1)
    source_row = transitions[source] - outgoing
    source_column = transitions.T[source] - incoming
    outgoing[source_idx] -= self_counts
    incoming[source_idx] -= self_counts
    source_row[source_idx] -= incoming[source_idx]
    diagonal, class_totals = (
        np.tile(x, (len(source), 1))
        for x in (transitions.diagonal(), transitions.sum(axis=1))
    )
    diagonal[source_idx] = source_column[source_idx] = source_row[source_idx]
    class_totals[source_idx] -= word_counts

    gains = (
        _compute_row_gains(transitions, source, source_row, source_column, outgoing)
        + _compute_row_gains(transitions.T, source, source_column, source_row, incoming)
        + _x_log_x_delta(diagonal + outgoing, incoming + self_counts[:, None])
        - _x_log_x_delta(diagonal, incoming)
        - 2 * _x_log_x_delta(class_totals, word_counts[:, None])
    )
    return (gains - gains[source_idx][:, None]).reshape(shape)


def _compute_row_gains(
    transitions: np.ndarray,
    source: np.ndarray,
    source_row: np.ndarray,
    source_column: np.ndarray,
    added: np.ndarray,
) -> np.ndarray:
    """Return each row's gain from each word's ``added`` counts, after removing the word from its ``source`` class.

    Removal changes only that class's row and column. In the other cells, equal counts give equal gains.
    """
    source_idx = np.arange(len(source)), source
    gains = _x_log_x_delta(source_column, added[source_idx][:, None])
    for class_id, column in enumerate(transitions.T):
        words = np.flatnonzero((added[:, class_id] > 0) & (source != class_id))
        distinct_counts, inverse = np.unique(
            added[words, class_id], return_inverse=True
        )
        gains[words] += _x_log_x_delta(column, distinct_counts[:, None])[inverse]
    gains[source_idx] = _x_log_x_delta(source_row, added).sum(axis=1)
    return gains


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _pack_keys(words: np.ndarray, side: int, neighbours: np.ndarray) -> np.ndarray:
    return (words << 1 | side) << _NEIGHBOUR_BITS | neighbours


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _merge_counts(packed: DataFrame, key: str) -> DataFrame:
    def merge_partition(batches: Batches) -> Batches:
        for group in iter_sorted_groups(batches, [key]):
            first_batch = next(group)
            counts = _merged(_unpack_counts(chain([first_batch], group)))
            offsets = run_offsets(counts.words)
            for start, end in slice_bounds(np.diff(offsets), _ENTRIES_PER_ROW):
                chunk = counts[offsets[start] : offsets[end]]
                yield pa.record_batch(
                    {
                        "block": first_batch["block"][:1],
                        "first": chunk[:1].words,
                        "counts": [chunk.pack()],
                    }
                )

    partitioned = packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), key
    ).sortWithinPartitions(key)
    return map_batches(
        partitioned, merge_partition, "block int, first int, counts binary"
    )


def _merged(parts: Iterator[BigramCounts]) -> BigramCounts:
    """Merge incrementally, so memory scales with the number of distinct bigrams rather than the number of parts."""
    buffer, pending_entries = [], 0
    for part in parts:
        buffer.append(part)
        pending_entries += len(part.keys)
        if pending_entries > _ENTRIES_PER_MERGE:
            buffer = [BigramCounts.merge(buffer)]
            pending_entries = 0
    return BigramCounts.merge(buffer)


def _unpack_counts(batches: Batches) -> Iterator[BigramCounts]:
    return (
        BigramCounts.unpack(row.as_py()) for batch in batches for row in batch["counts"]
    )


def _get_lookup_words(bigrams: DataFrame, broadcast_size: int) -> DataFrame:
    """Return the non-broadcast word IDs (``number``) in each row of counts, keyed by the row's ``first`` word."""

    def extract_word_ids(batches: Batches) -> Batches:
        for counts in _unpack_counts(batches):
            words = np.concatenate([counts.words, counts.neighbours])
            word_ids = np.unique(words[words >= broadcast_size])
            yield pa.record_batch(
                {"first": np.full(len(word_ids), words[0]), "number": word_ids}
            )

    return map_batches(bigrams, extract_word_ids, "first int, number int")


def _join_classes(
    bigrams: DataFrame,
    lookup_words: DataFrame | None,
    classes: WordClasses,
    tables: ScratchTables,
) -> DataFrame:
    """Return each row's ``counts`` with the non-broadcast assignments it needs in ``joined``, sorted by word ID."""
    if lookup_words is None:
        return bigrams.select(
            "counts",
            lit(None).cast("array<struct<number: int, class: int>>").alias("joined"),
        )
    num_partitions = get_shuffle_partitions(bigrams.sparkSession)
    matched = lookup_join(lookup_words, classes.joined, "number", "inner").repartition(
        num_partitions, "first"
    )
    assignments = matched.groupBy("first").agg(
        sort_array(collect_list(struct("number", "class"))).alias("joined")
    )
    # Force a sort-merge join: each row holds many words, so a low row count does not make either side safe to broadcast.
    counts_df = bigrams.repartition(num_partitions, "first").join(
        assignments.hint("merge"), "first", "left"
    )
    return tables.materialize(counts_df.select("counts", "joined"))


def _iter_counts_with_classes(
    batches: Batches, broadcast_classes: np.ndarray
) -> Iterator[tuple[BigramCounts, np.ndarray | _ClassLookup]]:
    for batch in batches:
        for packed, joined in zip(batch["counts"], batch["joined"]):
            columns = (
                [column.to_numpy() for column in joined.values.flatten()]
                if joined.is_valid
                else None
            )
            yield BigramCounts.unpack(packed.as_py()), (
                _ClassLookup(broadcast_classes, *columns)
                if columns
                else broadcast_classes
            )


def _count_transitions(
    counts_df: DataFrame, broadcast_classes: np.ndarray, num_classes: int
) -> np.ndarray:
    broadcast = counts_df.sparkSession.sparkContext.broadcast(broadcast_classes)

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros((num_classes, num_classes))
        for counts, classes in _iter_counts_with_classes(batches, broadcast.value):
            words, contexts, _ = counts.contexts(classes, num_classes)
            np.add.at(totals, classes[words], contexts[:, 0])
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals.flat[cells]})

    cells, counts = (
        map_batches(counts_df, count_partition, "cell int, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    broadcast.destroy()
    return np.bincount(
        cells.to_numpy(), counts.to_numpy(), num_classes * num_classes
    ).reshape(num_classes, num_classes)


def _make_word_sampler(
    stream_offset: int, fraction: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a sampler for sorted word IDs. Each has a fixed RNG offset, so the sample is independent of partitioning."""

    def sample_mask(words: np.ndarray) -> np.ndarray:
        bit_generator = np.random.PCG64(0).advance(stream_offset)
        rng = np.random.Generator(bit_generator)
        draws = np.empty(len(words))
        for i, gap in enumerate((np.diff(words, prepend=-1) - 1).tolist()):
            bit_generator.advance(gap)
            draws[i] = rng.random()
        return (draws < fraction) & (words >= NUM_RESERVED)

    return sample_mask


def _reassign_words(
    counts_df: DataFrame,
    classes: WordClasses,
    transitions: np.ndarray,
    sampler: Callable[[np.ndarray], np.ndarray],
    tables: ScratchTables,
) -> WordClasses:
    """Reassign each sampled word to its best class, evaluated with all other assignments fixed."""
    broadcast = counts_df.sparkSession.sparkContext.broadcast(
        (classes.held, transitions)
    )

    def propose_moves(batches: Batches) -> Batches:
        broadcast_classes, totals = broadcast.value
        for counts, current_classes in _iter_counts_with_classes(
            batches, broadcast_classes
        ):
            words, contexts, self_counts = counts.contexts(current_classes, len(totals))
            best_classes = current_classes[words]
            sampled = np.flatnonzero(sampler(words))
            for start in range(0, len(sampled), _WORDS_PER_BATCH):
                idx = sampled[start : start + _WORDS_PER_BATCH]
                gains = compute_move_gains(
                    totals,
                    best_classes[idx],
                    contexts[idx, 0],
                    contexts[idx, 1],
                    self_counts[idx],
                )
                best_classes[idx] = NUM_RESERVED + gains[:, NUM_RESERVED:].argmax(
                    axis=1
                )
            yield pa.record_batch({"number": words, "class": best_classes})

    proposed = map_batches(counts_df, propose_moves, "number int, class int")
    class_table = None
    if classes.joined is not None:
        proposed = tables.materialize(proposed)
        class_table = tables.materialize(
            proposed.filter(col("number") >= len(classes.held))
        )
    words, best_classes = (
        proposed.filter(col("number") < len(classes.held)).toArrow().columns
    )
    broadcast.destroy()
    new_classes = classes.held.copy()
    new_classes[words.to_numpy()] = best_classes.to_numpy()
    return WordClasses(new_classes, class_table)
