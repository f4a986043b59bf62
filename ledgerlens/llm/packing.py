"""Pack tokenised documents into few training sequences, splitting only documents that exceed the capacity.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it assigns a
position to the n-th piece of each length, so a piece is placed using only its rank within that length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    struct,
)

from ledgerlens.functions.arrays import Batches
from ledgerlens.llm.corpus import (
    byte_lengths,
    slice_by_size,
    limit_arrow_batch_bytes,
    text_or_empty,
)
from ledgerlens.llm.packing_plan import PackingPattern, plan_sequences
from ledgerlens.llm.ragged import Ragged, sizes_to_offsets, ranges
from ledgerlens.llm.tokenizer import TextEncoder
from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import checkpoint, create_local_df, stage_as_parquet

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, part int, rank_in_part long"
_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    num_groups: int = 512,
    large_fraction: float = 0.3,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.

    Each document is encoded as its token ids followed by `end_id`; `ids` stores them as little-endian 32-bit
    integers. A document longer than `capacity` is split into a first piece holding the remainder, followed
    by full-length pieces. Pieces longer than `large_fraction` of the capacity are bucketed into `num_groups`
    groups, rounded up and packed optimally; the others fill the remaining space by best fit.

    A null or empty text yields one piece containing `end_id`. Rows with a null or duplicate id are packed
    like any other, and extra columns are ignored. Pieces of equal length are placed in input order.
    """
    spark = docs.sparkSession
    limit_arrow_batch_bytes(spark)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    pieces = stage_as_parquet(
        texts.mapInArrow(
            partial(_cut, TextEncoder(spark, tokenizer_path), capacity, end_id),
            _PIECES_SCHEMA,
        )
    )

    counts = checkpoint(pieces.groupBy("length", "part").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    placements = create_local_df(
        spark,
        _iter_placements(
            plan_sequences(histogram, capacity, num_groups, large_fraction)
        ),
        _PLACEMENTS_SCHEMA,
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    ranked = join_lookup(
        pieces,
        counts.select("length", "part", rank_offset.alias("earlier")),
        ["length", "part"],
    )
    ranked = ranked.withColumn("rank", expr("earlier + rank_in_part"))
    return join_lookup(
        ranked,
        placements,
        ["length"],
        where=expr("rank >= first_rank AND rank < end_rank"),
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids`, `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces).withColumn("ids", ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _cut(encoder: TextEncoder, capacity: int, end_id: int, batches: Batches) -> Batches:
    """Tokenise one partition's documents, split them into pieces and rank the pieces within each length."""
    running_counts = np.zeros(capacity + 1, np.int64)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(byte_lengths(batch["text"]))
    ):
        encoded = encoder.encode(docs["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        doc_lengths = encoded.sizes + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(docs)), n_pieces)
        piece = ranges(np.zeros_like(doc_lengths), n_pieces)
        first_length = (doc_lengths - (n_pieces - 1) * capacity)[doc_index]
        length = np.where(piece == 0, first_length, capacity)
        length_counts = np.bincount(length, minlength=capacity + 1)
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = ranges(running_counts, length_counts)
        running_counts += length_counts
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "piece": piece.astype(np.int32),
                "start": first_length + piece * capacity - length,
                "length": length,
                "ids": Ragged(ids, sizes_to_offsets(length)).as_binaries(),
                "part": np.full(len(piece), TaskContext.get().partitionId(), np.int32),
                "rank_in_part": rank,
            }
        )


def _iter_placements(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position assigned to each distinct piece length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, group in groupby(sorted(pattern.lengths, reverse=True)):
            per_sequence = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * pattern.sequences, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        first_sequence += pattern.sequences
