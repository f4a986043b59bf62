"""Verify buckets of candidate texts with exact similarity and compute the connected components of the matches.

The result is equivalent to an all-pairs comparison within each bucket, without materialising the pairs. Each
member is first compared with its bucket's pivot (the member that is in the most buckets), which resolves a
cluster of near-duplicates in linear time. Buckets that still span several components are merged where they
overlap and compared in blocks of bounded size. That step skips pairs within the largest component, and pairs of
texts that have too many unique shingles to match.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    xxhash64,
)

from ledgerlens.functions.arrays import Batches
from ledgerlens.llm.components import connected_components, find_local_roots
from ledgerlens.llm.corpus import byte_lengths, slice_by_size, make_text_udf
from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.sieve import sparse_join
from ledgerlens.llm.words import Words
from ledgerlens.operators.joins import join_lookup, salted_join
from ledgerlens.workspace import checkpoint, stage_as_parquet

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 512
_MATRIX_COLUMNS = 4096

# Bitmask: 1 if the member is in its family's largest component, 2 if it is returned by `_find_dissimilar_texts`.
_MEMBER_KIND_EXPR = "int(root = main) + 2 * int(remote IS NOT NULL)"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`%."""

    width: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> Ragged:
        return Words.of(texts).shingles(self.width).distinct()

    def holds(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (overlaps > 0) & (
            100 * overlaps >= self.percent * (sizes + other_sizes - overlaps)
        )


def find_bucket_components(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the `connected_components` of matching `members` (`bucket`, `item`), verified on `texts` (`item`, `text`).

    `texts` is scanned once. It may contain duplicate items and items that are not in any bucket.
    """
    members = checkpoint(members)
    centrality = checkpoint(members.groupBy("item").agg(count("*").alias("buckets")))
    texts = stage_as_parquet(
        sparse_join(texts, centrality, "item", "semi", hot_keys=True).dropDuplicates(
            ["item"]
        )
    )
    pivot_components = connected_components(
        _find_pivot_edges(join_lookup(members, centrality, ["item"]), texts, similarity)
    )
    unresolved = checkpoint(_find_unresolved_members(members, pivot_components))
    if not unresolved.count():
        return pivot_components
    cell_assignments = _cells(_families(unresolved), texts, similarity)
    by_cell = cell_assignments.join(texts.hint("merge"), "item").groupBy("cell")
    cell_members = by_cell.agg(
        collect_list(struct("root", "text")).alias("members")
    ).drop("cell")
    cell_edges = cell_members.mapInArrow(
        partial(_find_cell_edges, similarity), "a binary, b binary"
    )
    return connected_components(pivot_components.union(cell_edges))


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    pivots = members.groupBy("bucket").agg(
        expr("max(struct(buckets, item)).item AS pivot")
    )
    pairs = checkpoint(
        join_lookup(members, pivots, ["bucket"])
        .filter("item <> pivot")
        .select("item", "pivot")
        .distinct()
    )
    pivot_texts = join_lookup(
        texts.toDF("pivot", "pivot_text"),
        pairs.select("pivot").distinct(),
        ["pivot"],
        "semi",
    )
    text_pairs = salted_join(
        pairs.join(texts.hint("merge"), "item"), pivot_texts, ["pivot"]
    )
    return text_pairs.mapInArrow(
        partial(_verify_pivot_pairs, similarity), "item binary, pivot binary"
    )


def _verify_pivot_pairs(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_size(
            byte_lengths(batch["text"]) + byte_lengths(batch["pivot_text"])
        ):
            pairs = batch[chunk]
            item_sets, pivot_sets = similarity.sets(pairs["text"]), similarity.sets(
                pairs["pivot_text"]
            )
            overlaps = [
                len(
                    np.intersect1d(
                        item_sets.row(i), pivot_sets.row(i), assume_unique=True
                    )
                )
                for i in range(len(pairs))
            ]
            yield pairs.select(["item", "pivot"]).filter(
                similarity.holds(np.array(overlaps), item_sets.sizes, pivot_sets.sizes)
            )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members, with their `root`, of buckets that still have an unverified cross-component pair."""
    labelled = join_lookup(members, components, ["item"], "left").withColumn(
        "root", coalesce("root", "item")
    )
    buckets = labelled.groupBy("bucket").agg(
        expr("min(root) < max(root) AND count(*) > 2 AS is_open")
    )
    return join_lookup(labelled, buckets.filter("is_open"), ["bucket"], "semi")


def _families(members: DataFrame) -> DataFrame:
    """Merge each bucket into the lowest bucket it overlaps (its `family`) to reduce repeated comparisons."""
    min_buckets = members.groupBy("item").agg(F.min("bucket").alias("lowest"))
    bucket_families = (
        join_lookup(members, min_buckets, ["item"])
        .groupBy("bucket")
        .agg(F.min("lowest").alias("family"))
    )
    return (
        join_lookup(members, bucket_families, ["bucket"])
        .select("family", "item", "root")
        .distinct()
    )


def _cells(
    families: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `cell`, `item` and `root`. A cell is a small family, or a pair of blocks to compare from a large one."""
    weights = texts.selectExpr(
        "item", f"greatest(octet_length(text), {BLOCK_BYTES // BLOCK_TEXTS}) AS weight"
    )
    members = checkpoint(families.join(weights, "item"))
    by_family = (
        members.groupBy("family", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("family")
    )
    is_large = (F.sum("weight") > BLOCK_BYTES).alias("is_large")
    members = join_lookup(
        members,
        by_family.agg(expr("max(struct(weight, root)).root AS main"), is_large),
        ["family"],
    )
    small_cells = members.filter("NOT is_large").select(
        array("family").alias("cell"), "item", "root"
    )
    large_families = members.filter("is_large")
    if not large_families.count():
        return small_cells
    dissimilar = _find_dissimilar_texts(
        texts.join(large_families.select("item").distinct(), "item"), similarity
    )
    flagged = large_families.join(dissimilar, xxhash64("item") == col("remote"), "left")
    return small_cells.union(
        _build_block_pairs(
            checkpoint(flagged.selectExpr("*", f"{_MEMBER_KIND_EXPR} AS kind"))
        )
    )


def _find_dissimilar_texts(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the item hashes of texts that have too many unique shingles to match each other.

    If two texts have similarity s, the smaller one shares at least 2s / (1 + s) of its shingles.
    """

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(batch)
        return shingle_sets.with_values(shingle_sets.values.view(np.int64)).as_lists()

    shingle_sets = texts.select(
        xxhash64("item").alias("tag"),
        make_text_udf(compute_shingles, "array<long>")("text").alias("set"),
    )
    by_shingle = (
        checkpoint(shingle_sets)
        .selectExpr("tag", "size(set) AS size", "explode(set) AS shingle")
        .groupBy("shingle")
    )
    shingle_stats = by_shingle.agg(
        F.max("tag").alias("remote"), F.max("size").alias("size"), count("*").alias("n")
    )
    shared_counts = (
        shingle_stats.filter("n = 1")
        .groupBy("remote", "size")
        .agg(expr("size - count(*) AS shared"))
    )
    return shared_counts.filter(
        f"shared * {100 + similarity.percent} < size * {2 * similarity.percent}L"
    ).select("remote")


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash the members of each `kind` into blocks, and pair the blocks whose `kind` bitmasks are disjoint."""
    block_counts = (
        ceil(F.sum(expr(f"if(kind = {kind}, weight, 0)")) / BLOCK_BYTES)
        for kind in range(4)
    )
    with_counts = join_lookup(
        members,
        members.groupBy("family").agg(array(*block_counts).alias("blocks")),
        ["family"],
    )
    with_kinds = with_counts.selectExpr(
        "*",
        "4 * pmod(xxhash64(item), blocks[kind]) + kind AS block",
        "explode(filter(sequence(0, 3), other -> other & kind = 0 AND blocks[other] > 0)) AS other",
    )
    with_blocks = with_kinds.selectExpr(
        "*", "explode(sequence(other, 4 * blocks[other] - 1, 4)) AS partner"
    )
    return with_blocks.selectExpr(
        "array(family, least(block, partner), greatest(block, partner))", "item", "root"
    )


def _find_cell_edges(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Compare all texts in each cell, and emit just enough edges between their roots to preserve connectivity."""
    for batch in batches:
        members = batch["members"].values
        offsets = batch["members"].offsets.to_numpy()
        local_roots = np.arange(len(members))
        for start, end in pairwise(offsets):
            shingle_sets = similarity.sets(members.field("text")[start:end])
            adjacency = similarity.holds(
                _intersections(shingle_sets),
                shingle_sets.sizes[:, None],
                shingle_sets.sizes,
            )
            local_roots[start:end] = start + find_local_roots(
                end - start, *np.nonzero(adjacency)
            )
        roots = members.field("root")
        edges = pa.table({"a": roots, "b": roots.take(local_roots)})
        yield from edges.group_by(["a", "b"], use_threads=False).aggregate(
            []
        ).to_batches()


def _intersections(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    order = np.argsort(sets.values)
    is_repeat = np.concatenate([[False], np.diff(sets.values[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = sets.owners[order][is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(sets.sizes),) * 2, np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(overlaps), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
