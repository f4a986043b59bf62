"""Distributed exchange clustering of words into classes (Martin, Liermann and Ney, 1998).

The objective is the likelihood of a class bigram model. Words are partitioned into blocks along with all their
bigram counts. In each iteration, every block starts from the same class bigram counts and greedily reassigns its
words, one at a time, to the class with the highest gain; the counts are then recomputed (Uszkoreit and Brants, 2008).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import Batches, list_array_to_matrix
from ledgerlens.llm.ragged import Ragged, sizes_to_offsets
from ledgerlens.workspace import checkpoint, choose_partition_count

MIN_BLOCKS = 64
WORDS_PER_BLOCK = 512

# One bigram context of a word. `side` is the context ID: 2 * the neighbour's word ID, plus 1 for a left neighbour.
_CONTEXT_DTYPES = {"word": np.int32, "side": np.int32, "n": np.int64}
_BIGRAMS_PER_SHUFFLE_BATCH = 1 << 18
_BLOCKS_PER_TASK = (3, 12)
_MIN_GAIN_PER_TOKEN = 1e-3
_INITIAL_MOVE_FRACTION = 0.75

# The most frequent words dominate their classes, so they share a block where each sees the others' reassignments.
_NUM_TOP_WORDS = 32


def fit_word_classes(
    bigrams: DataFrame, n_words: int, n_classes: int, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the words in `bigrams` (`first`, `second`, `n`) and return their classes and the class bigram counts.

    Word IDs start at 0, most frequent first. Word 0 is the text boundary token and the only member of class 0.
    Blocks are updated independently, so only a fraction of the words may move in each iteration. If an iteration
    still lowers the likelihood, it is discarded and the fraction is halved.
    """
    blocks = _build_blocks(bigrams, n_words)
    rng = np.random.default_rng(0)
    move_fraction = _INITIAL_MOVE_FRACTION
    assignments = np.concatenate([[0], 1 + np.arange(n_words - 1) % (n_classes - 1)])
    counts = _count_class_bigrams(blocks, assignments, n_classes)
    for _ in range(max_iter):
        may_move = rng.random(n_words) < move_fraction
        may_move[:_NUM_TOP_WORDS], may_move[0] = True, False
        exchange_step = partial(
            _run_exchange_step,
            _compute_context_slots(assignments, n_classes),
            counts,
            may_move,
        )
        moves = blocks.mapInArrow(exchange_step, "word int, to long").toArrow()
        new_assignments = assignments.copy()
        new_assignments[moves["word"].to_numpy()] = moves["to"].to_numpy()
        new_counts = _count_class_bigrams(blocks, new_assignments, n_classes)
        gain = log_likelihood(new_counts) - log_likelihood(counts)
        if gain > 0:
            assignments, counts = new_assignments, new_counts
        else:
            move_fraction /= 2
        if abs(gain) <= _MIN_GAIN_PER_TOKEN * counts.sum():
            break
    return assignments, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=1)).sum()


def _build_blocks(bigrams: DataFrame, n_words: int) -> DataFrame:
    """Group the bigrams into one row per block, using `MIN_BLOCKS` blocks or enough for about `WORDS_PER_BLOCK` words each."""

    def pack_block(chunks: pa.Table) -> pa.Table:
        word_ids, context_ids, n = (
            np.frombuffer(b"".join(chunks[name].to_pylist()), dtype)
            for name, dtype in _CONTEXT_DTYPES.items()
        )
        order, (words, sizes) = np.argsort(word_ids), np.unique(
            word_ids, return_counts=True
        )
        counts = n.astype(np.min_scalar_type(n.max()))[order].tobytes()
        return pa.table(
            {
                "words": [words],
                "sizes": [sizes],
                "sides": [context_ids[order].tobytes()],
                "counts": [counts],
            }
        )

    n_blocks = max(MIN_BLOCKS, n_words // WORDS_PER_BLOCK)
    packed_df = bigrams.mapInArrow(
        partial(_pack_bigrams_by_block, n_blocks),
        "block int, word binary, side binary, n binary",
    )
    n_partitions = choose_partition_count(
        bigrams.sparkSession, n_blocks, *_BLOCKS_PER_TASK
    )
    grouped = packed_df.repartitionById(n_partitions, "block").groupBy("block")
    return checkpoint(
        grouped.applyInArrow(
            pack_block,
            "words array<int>, sizes array<long>, sides binary, counts binary",
        )
    )


def _pack_bigrams_by_block(n_blocks: int, batches: Batches) -> Batches:
    """Route each bigram to the blocks of both its words, packing many into a row because shuffle cost is per row."""
    for bigrams in _coalesce_batches(batches, _BIGRAMS_PER_SHUFFLE_BATCH):
        first, second, n = (
            bigrams[name].to_numpy() for name in ("first", "second", "n")
        )
        contexts = {
            "word": np.r_[first, second],
            "side": np.r_[2 * second, 2 * first + 1],
            "n": np.r_[n, n],
        }
        block_ids = np.where(
            contexts["word"] < _NUM_TOP_WORDS, 0, 1 + contexts["word"] % (n_blocks - 1)
        )
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(n_blocks)), kind="stable"
        )
        sizes = np.bincount(block_ids)
        columns = {"block": np.flatnonzero(sizes).astype(np.int32)}
        offsets = sizes_to_offsets(sizes[sizes > 0])
        for name, dtype in _CONTEXT_DTYPES.items():
            columns[name] = Ragged(
                contexts[name].astype(dtype)[order], offsets
            ).as_binaries()
        yield pa.record_batch(columns)


def _coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly `target_rows` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _unpack_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, Ragged, Ragged]]:
    """Yield each block's word IDs with their context IDs and bigram counts."""
    for batch in batches:
        for words, sizes, packed_contexts, packed_counts in zip(
            *batch.columns, strict=True
        ):
            contexts = Ragged(
                np.frombuffer(packed_contexts.as_buffer(), np.int32),
                sizes_to_offsets(sizes.values),
            )
            counts = np.frombuffer(
                packed_counts.as_buffer(),
                f"u{len(packed_counts.as_buffer()) // len(contexts.values)}",
            )
            yield words.values.to_numpy(), contexts, contexts.with_values(counts)


def _compute_context_slots(assignments: np.ndarray, n_classes: int) -> np.ndarray:
    """Map each context ID to its slot: the neighbour's class, plus `n_classes` for a left neighbour."""
    return (
        np.column_stack([assignments, assignments + n_classes])
        .astype(np.min_scalar_type(2 * n_classes))
        .ravel()
    )


def _count_class_bigrams(
    blocks: DataFrame, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    slots = _compute_context_slots(assignments, n_classes)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(2 * n_classes**2)
        for words, contexts, bigram_counts in _unpack_blocks(batches):
            flat_indices = np.repeat(
                slots[2 * words].astype(np.int64) * 2 * n_classes, contexts.sizes
            )
            flat_indices += slots.take(contexts.values)
            counts += np.bincount(flat_indices, bigram_counts.values, len(counts))
        yield pa.record_batch(
            {"counts": [counts.reshape(n_classes, -1)[:, :n_classes].ravel()]}
        )

    partial_counts = blocks.mapInArrow(
        count_partition, "counts array<double>"
    ).toArrow()["counts"]
    return (
        list_array_to_matrix(partial_counts, n_classes**2)
        .sum(axis=0)
        .reshape(n_classes, n_classes)
    )


def _run_exchange_step(
    shared_slots: np.ndarray,
    shared_counts: np.ndarray,
    may_move: np.ndarray,
    batches: Batches,
) -> Batches:
    n_classes = len(shared_counts)
    for words, contexts, bigram_counts in _unpack_blocks(batches):
        slots = shared_slots.copy()
        counts = _ClassCounts(shared_counts)
        loop_indices = np.flatnonzero(
            contexts.values == np.repeat(2 * words, contexts.sizes)
        )
        loop_counts = np.bincount(
            np.searchsorted(contexts.offsets, loop_indices, "right") - 1,
            bigram_counts.values[loop_indices],
            len(words),
        )
        for i in np.flatnonzero(may_move[words]).tolist():
            context_id = 2 * int(words[i])
            self_loops = float(loop_counts[i])
            slot_counts = np.bincount(
                slots.take(contexts.row(i)), bigram_counts.row(i), 2 * n_classes
            )
            current_class = int(slots[context_id])
            if self_loops:
                slot_counts[current_class::n_classes] -= self_loops
            n_tokens = slot_counts[:n_classes].sum() + self_loops
            counts.add(current_class, -slot_counts, -self_loops, -n_tokens)
            best_class = 1 + int(
                counts.gains(slot_counts, self_loops, n_tokens)[1:].argmax()
            )
            counts.add(best_class, slot_counts, self_loops, n_tokens)
            slots[context_id], slots[context_id + 1] = (
                best_class,
                best_class + n_classes,
            )
        yield pa.record_batch({"word": words, "to": slots[2 * words].astype(np.int64)})


class _ClassCounts:
    """A block's local copy of the class bigram counts: `by_slot[s, c]` is how often class c occurs with context slot s.

    Methods describe a word by its counts per slot (`slot_counts`), its count of bigrams with itself (`self_loops`)
    and its frequency (`n_tokens`).
    """

    def __init__(self, counts: np.ndarray):
        self.classes = len(counts)
        self.totals = counts.sum(axis=1)
        self.by_slot = np.ascontiguousarray(np.vstack([counts.T, counts]))

    def add(
        self, class_id: int, slot_counts: np.ndarray, self_loops: float, n_tokens: float
    ) -> None:
        self.by_slot[:, class_id] += slot_counts
        self.by_slot[class_id] += slot_counts[self.classes :]
        self.by_slot[class_id + self.classes] += slot_counts[: self.classes]
        self.totals += slot_counts[self.classes :]
        self.totals[class_id] += n_tokens
        if self_loops:
            self.by_slot[class_id :: self.classes, class_id] += self_loops

    def gains(
        self, slot_counts: np.ndarray, self_loops: float, n_tokens: float
    ) -> np.ndarray:
        """Return the change in `log_likelihood` from adding an unassigned word to each class.

        Only the word's non-zero slots contribute. Summing over them treats a class's diagonal cell as two separate
        cells, so a correction is applied afterwards.
        """
        (nonzero_slots,), diagonal = slot_counts.nonzero(), self.by_slot.diagonal()
        cells = self.by_slot.take(nonzero_slots, axis=0)
        deltas = _n_log_n(cells + slot_counts.take(nonzero_slots)[:, None])
        deltas -= _n_log_n(cells)
        diag_with_row, diag_with_col = diagonal + slot_counts.reshape(2, -1)
        diag_with_both = diag_with_row + slot_counts[self.classes :] + self_loops
        terms = _n_log_n(
            np.array(
                [
                    [diag_with_both, diagonal, self.totals],
                    [diag_with_row, diag_with_col, self.totals + n_tokens],
                ]
            )
        )
        row_correction, col_correction, unigram_delta = terms[0] - terms[1]
        return (
            deltas.sum(axis=0) + (row_correction + col_correction) + 2 * unigram_delta
        )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(terms, out=terms), out=terms)
