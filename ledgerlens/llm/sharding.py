"""Range partitioning of an ordered table into contiguous shards, minimising the size of the largest shard.

Rows with the same key form a group that is never split. The minimum feasible capacity is found by binary search
with a greedy feasibility check. The search runs on aggregated key ranges ("blocks") rather than on individual
groups. Allowing a boundary anywhere inside a multi-group block gives a lower bound; Spark then refines only the
blocks that contain a boundary. Once every boundary falls between blocks, the bound is met and the partitioning
is optimal.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from ledgerlens.functions.numeric import integers
from ledgerlens.llm.corpus import flatten_doc_struct, text_or_empty
from ledgerlens.llm.ragged import sizes_to_offsets
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.workspace import stage_as_parquet

BLOCKS_PER_PASS = 1 << 15
ROW_OVERHEAD_BYTES = 16

_BLOCK_DTYPE = np.dtype(
    [("low", np.int64), ("high", np.int64), ("size", np.int64), ("rows", np.int64)]
)


def record_size_bytes() -> Column:
    """Return a document's size in UTF-8 bytes plus the per-record framing overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign every row a zero-based `shard` and `slot` within that shard, ordered by `key` and then `doc_id`.

    `key` is an integer and defaults to a hash of the text, which randomises the corpus order and co-locates
    identical texts. `size` defaults to `record_size_bytes`. Null keys are treated as 0, null texts as empty, and
    sizes are clamped to at least 1. An oversized group gets its own shard so that it does not inflate the
    capacity of the others. Shards are empty only if there are too few groups. Duplicate rows get consecutive
    slots, and null ids sort last.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key = coalesce(
        (xxhash64(text_or_empty()) if key is None else key).cast("long"), lit(0)
    ).alias("key")
    size = greatest(
        (record_size_bytes() if size is None else size).cast("long"), lit(1)
    ).alias("size")
    shard_offsets = _compute_shard_offsets(
        stage_as_parquet(docs.select(key, size)), num_shards
    )

    keyed = docs.select(key, col("doc_id").alias("tie"), struct("*").alias("doc"))
    numbered = add_row_number(keyed, ["key", asc_nulls_last("tie")], "number")
    sharded = numbered.withColumn(
        "shard", _find_interval_index(col("number") - 1, shard_offsets)
    )
    slot = col("number") - 1 - integers(shard_offsets, "bigint")[col("shard")]
    return flatten_doc_struct(sharded, shard=col("shard"), slot=slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_shard_offsets(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the row offset at which each shard starts."""
    key_limits = np.iinfo(np.int64)
    blocks = _split_blocks(
        sizes, np.array([(key_limits.min, key_limits.max, 0, 0)], _BLOCK_DTYPE)
    )
    if not len(blocks):
        return [0]
    while True:
        block_offsets = sizes_to_offsets(blocks["size"])
        splittable = blocks["low"] < blocks["high"]
        boundaries = _split_largest_shards(
            _find_minimax_boundaries(block_offsets, splittable, num_shards),
            block_offsets,
            splittable,
            num_shards,
        )
        boundary_blocks = np.searchsorted(block_offsets, boundaries, side="right") - 1
        straddling_blocks = boundary_blocks[
            block_offsets[boundary_blocks] != boundaries
        ]
        if not len(straddling_blocks):
            return sizes_to_offsets(blocks["rows"])[boundary_blocks[:-1]].tolist()
        # Boundaries shift slightly as the lower bound rises, so refine neighbouring blocks in the same pass.
        needs_split = splittable & np.isin(
            np.arange(len(blocks)), straddling_blocks[:, None] + np.arange(-16, 17)
        )
        blocks = np.concatenate(
            [blocks[~needs_split], _split_blocks(sizes, blocks[needs_split])]
        )
        blocks = blocks[np.argsort(blocks["low"])]


def _split_blocks(sizes: DataFrame, blocks: np.ndarray) -> np.ndarray:
    """Split each block into equal-width key ranges and return their aggregated totals."""
    fanout_bits = max(2, (BLOCKS_PER_PASS // len(blocks)).bit_length() - 1)
    lows = blocks["low"].tolist()
    highs = blocks["high"].tolist()
    shifts = [
        max(0, (high - low).bit_length() - fanout_bits)
        for low, high in zip(lows, highs, strict=True)
    ]
    key, block = col("key"), col("block")
    in_range = sizes.withColumn("block", _find_interval_index(key, lows)).filter(
        key <= get(integers(highs, "bigint"), block)
    )
    sub_blocks = in_range.groupBy(
        block, call_function("shiftright", key, integers(shifts, "int")[block])
    ).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.sum("size").alias("size"),
        count("*").alias("rows"),
    )
    totals = sub_blocks.select(*_BLOCK_DTYPE.names).toArrow().sort_by("low")
    return np.rec.fromarrays(
        [column.to_numpy() for column in totals.columns], dtype=_BLOCK_DTYPE
    )


def _find_minimax_boundaries(
    block_offsets: np.ndarray, splittable: np.ndarray, num_shards: int, start: int = 0
) -> list[int]:
    """Return shard boundaries for the minimum feasible capacity, as cumulative sizes from `start` to the total.

    Greedy packing leaves all the slack in the last shard, so the second half is rebalanced with its own capacity.
    """
    total_size = int(block_offsets[-1])

    def pack_greedily(capacity: int) -> list[int]:
        boundaries = [start]
        while boundaries[-1] < total_size and len(boundaries) <= num_shards:
            end = min(boundaries[-1] + capacity, total_size)
            block = np.searchsorted(block_offsets, end, side="right") - 1
            if end < total_size and not splittable[block]:
                end = int(
                    block_offsets[block]
                    if block_offsets[block] > boundaries[-1]
                    else block_offsets[block + 1]
                )
            boundaries.append(end)
        return boundaries

    infeasible, feasible = 0, total_size
    while feasible - infeasible > 1:
        capacity = (infeasible + feasible) // 2
        infeasible, feasible = (
            (infeasible, capacity)
            if pack_greedily(capacity)[-1] == total_size
            else (capacity, feasible)
        )
    boundaries = pack_greedily(feasible)
    half = num_shards // 2
    if not 0 < half < len(boundaries) - 1:
        return boundaries
    return boundaries[:half] + _find_minimax_boundaries(
        block_offsets, splittable, num_shards - half, boundaries[half]
    )


def _split_largest_shards(
    boundaries: list[int],
    block_offsets: np.ndarray,
    splittable: np.ndarray,
    num_shards: int,
) -> list[int]:
    """Bisect the largest multi-group shard until there are `num_shards` shards or none can be split."""

    def find_split_point(start: int, end: int) -> int:
        midpoint = (start + end) // 2
        block = np.searchsorted(block_offsets, midpoint, side="right") - 1
        block_bounds = block_offsets[block : block + 2].tolist()
        return (
            midpoint
            if splittable[block]
            else min(block_bounds, key=lambda offset: abs(2 * offset - start - end))
        )

    while len(boundaries) <= num_shards:
        spans = sorted(pairwise(boundaries), key=lambda span: span[0] - span[1])
        split_point = next(
            (
                find_split_point(*span)
                for span in spans
                if find_split_point(*span) not in span
            ),
            None,
        )
        if split_point is None:
            break
        boundaries = sorted([*boundaries, split_point])
    return boundaries


def _find_interval_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending `starts` for the index of the last element <= `value`, or -1 if there is none."""
    steps = integers(
        (1 << bit for bit in reversed(range(len(starts).bit_length()))), "int"
    )
    bounds = integers(starts, "bigint")

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= value, index + step).otherwise(index)

    return aggregate(steps, lit(-1), advance)
