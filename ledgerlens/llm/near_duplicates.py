"""Find near-duplicate documents with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Exact duplicates are collapsed, and each distinct text gets a MinHash sketch. Each tree node samples a few sketch
positions by hashing its path, and partitions its texts by their token at each position. A node samples
1 / similarity positions on average, so a matching pair is expected to share a path at every depth while other
pairs are separated. Small nodes are compared exhaustively; large ones are split again. Sketches only generate
candidates: every match is verified on the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ledgerlens.functions.arrays import Batches
from ledgerlens.llm.components import find_local_roots
from ledgerlens.llm.corpus import (
    text_digest,
    slice_by_size,
    make_text_udf,
    flatten_doc_struct,
    text_or_empty,
)
from ledgerlens.llm.linking import JaccardSimilarity, find_bucket_components
from ledgerlens.llm.ragged import Ragged, sizes_to_offsets, ranges, make_struct_array
from ledgerlens.llm.sieve import sparse_join
from ledgerlens.llm.words import compute_minhashes, mix64
from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import checkpoint, stage_as_parquet

SKETCH_TOKENS = 128
LEVELS_PER_ROUND = 3

# A matching pair's sketch similarity is this many standard errors below the threshold about once in a million.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class ChosenPathJoin:
    """Similarity join with enough trees to find a pair at the threshold with probability `recall` down to `depth`.

    Most pairs are more similar or reach a leaf much earlier, so they are almost certain to be found. Nodes with
    at most `leaf_size` texts are leaves. Neither depth nor node size is capped: a node that splitting fails to
    halve is treated as a cluster of near-duplicates, and is verified exactly as a single bucket.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    recall: float = 0.99
    depth: int = 12
    leaf_size: int = 128

    @property
    def trees(self) -> int:
        threshold = self.similarity.percent / 100
        min_branches, extra_branch_prob = divmod(1 / threshold, 1)
        survival_prob = 1.0
        for _ in range(self.depth):
            miss_prob = 1 - threshold * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(1 - survival_prob))
            if survival_prob < 1
            else 1
        )

    def cluster(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each row.

        `kept` is true for rows that have that id. Null texts and texts without words match nothing. Rows are
        matched on text alone, so duplicate rows get the same result. A row with a null id is kept only if all
        ids in its component are null.
        """
        sketched_docs = self._sketch(docs)
        joined = join_lookup(
            sketched_docs.drop("sketch"),
            self._families(docs, sketched_docs).drop("first_item"),
            ["item"],
            "left",
        )
        component_id = coalesce("first_id", "doc_id")
        return joined.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one unchanged row per component, with the smallest id, plus all rows that have no words."""
        clusters = checkpoint(self._families(docs, self._sketch(docs)))
        keyed_docs = docs.select(
            struct("*").alias("doc"),
            "doc_id",
            text_digest(text_or_empty()).alias("item"),
        )
        joined = sparse_join(keyed_docs, clusters, "item", "left", hot_keys=True)
        representatives = joined.filter(
            "item = first_item AND doc_id <=> first_id"
        ).dropDuplicates(["item"])
        return flatten_doc_struct(
            joined.filter("first_item IS NULL").unionByName(representatives)
        )

    def _sketch(self, docs: DataFrame) -> DataFrame:
        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingle_sets = self.similarity.sets(texts)
            tokens = (
                compute_minhashes(shingle_sets, SKETCH_TOKENS).astype(np.uint16).ravel()
            )
            packed = Ragged(
                tokens, np.arange(len(texts) + 1) * SKETCH_TOKENS
            ).as_binaries()
            return make_struct_array(n_shingles=shingle_sets.sizes, sketch=packed)

        sketch_struct = make_text_udf(
            compute_sketches, "n_shingles long, sketch binary"
        )("text").alias("of")
        sketched_docs = docs.select(
            "doc_id", text_digest(text_or_empty()).alias("item"), sketch_struct
        )
        return stage_as_parquet(sketched_docs.select("doc_id", "item", "of.*"))

    def _families(self, docs: DataFrame, sketched_docs: DataFrame) -> DataFrame:
        """Map each text in a multi-row component to the id and text digest of the component's representative row."""
        aggregations = (
            first("sketch").alias("sketch"),
            F.min("doc_id").alias("id"),
            count("*").alias("rows"),
        )
        items = stage_as_parquet(
            sketched_docs.filter("n_shingles > 0").groupBy("item").agg(*aggregations)
        )
        texts = docs.select(text_digest(text_or_empty()).alias("item"), "text")
        roots = find_bucket_components(
            self._leaves(items.select("item", "sketch")), texts, self.similarity
        )

        components = roots.unionByName(
            roots.select(col("root").alias("item"), "root").distinct()
        )
        members = (
            items.drop("sketch")
            .join(components, "item", "left")
            .filter("rows > 1 OR root IS NOT NULL")
        )
        members = checkpoint(members.withColumn("root", coalesce("root", "item")))
        representatives = members.groupBy("root").agg(
            F.min(struct(col("id").isNull(), "id", "item")).alias("first")
        )
        return join_lookup(members, representatives, ["root"]).selectExpr(
            "item", "first.id AS first_id", "first.item AS first_item"
        )

    def _leaves(self, sketches: DataFrame) -> DataFrame:
        """Build the trees and return their candidate groups as `bucket` and `item` rows."""
        branch_udf = arrow_udf(
            lambda sketch, nodes: self._branch(sketch, nodes), "array<long>"
        )
        roots = sequence(lit(1).cast("long"), lit(self.trees))
        frontier = sketches.withColumns(
            {"nodes": roots, "parent_size": lit(None).cast("long")}
        )
        is_leaf = col("size") <= self.leaf_size
        is_terminal = is_leaf | expr("coalesce(2 * size > parent_size, false)")
        terminal_dfs = []
        while True:
            children = frontier.select(
                "item",
                "parent_size",
                explode(branch_udf("sketch", "nodes")).alias("node"),
            )
            node_sizes = (
                children.groupBy("node")
                .agg(count("*").alias("size"))
                .filter("size > 1")
            )
            shared_nodes = checkpoint(join_lookup(children, node_sizes, ["node"]))
            if not terminal_dfs:
                sketches = checkpoint(
                    sketches.join(shared_nodes.select("item").distinct(), "item")
                )
            terminal_dfs.append(shared_nodes.filter(is_terminal))
            nodes_to_split = shared_nodes.filter(~is_terminal).selectExpr(
                "item", "array(node) AS nodes", "size AS parent_size"
            )
            if not nodes_to_split.count():
                break
            frontier = join_lookup(nodes_to_split, sketches, ["item"])
        terminal_nodes = reduce(DataFrame.union, terminal_dfs)
        large_buckets = terminal_nodes.filter(~is_leaf).select(
            col("node").alias("bucket"), "item"
        )
        return self._compare(terminal_nodes.filter(is_leaf), sketches).unionByName(
            large_buckets
        )

    def _branch(self, sketches: pa.Array, nodes: pa.Array) -> pa.Array:
        """Return the nodes that each text reaches `LEVELS_PER_ROUND` levels below its current `nodes`."""
        tokens = _sketches_to_matrix(sketches)
        row_indices = nodes.value_parent_indices().to_numpy()
        paths = nodes.flatten().to_numpy().view(np.uint64)
        min_branches, extra_branch_prob = divmod(100 / self.similarity.percent, 1)
        for _ in range(LEVELS_PER_ROUND):
            path_hashes = mix64(paths)
            num_branches = int(min_branches) + (
                path_hashes < extra_branch_prob * 2.0**64
            )
            row_indices = np.repeat(row_indices, num_branches)
            branch_hashes = mix64(
                np.repeat(path_hashes, num_branches)
                + ranges(np.zeros_like(num_branches), num_branches).view(np.uint64)
            )
            paths = mix64(branch_hashes) ^ mix64(
                tokens[row_indices, branch_hashes % SKETCH_TOKENS]
            )
        return Ragged(
            paths.view(np.int64),
            sizes_to_offsets(np.bincount(row_indices, minlength=len(nodes))),
        ).as_lists()

    def _compare(self, leaves: DataFrame, sketches: DataFrame) -> DataFrame:
        """Split each distinct leaf into connected components by sketch similarity."""

        def to_distinct_buckets(groups: DataFrame) -> DataFrame:
            distinct_groups = groups.select(
                array_sort("items").alias("items")
            ).distinct()
            return distinct_groups.withColumn("bucket", xxhash64("items")).selectExpr(
                "bucket", "explode(items) AS item"
            )

        members = checkpoint(
            to_distinct_buckets(
                leaves.groupBy("node").agg(collect_list("item").alias("items"))
            )
        )
        bucket_sketches = (
            join_lookup(members, sketches, ["item"])
            .groupBy("bucket")
            .agg(collect_list(struct("item", "sketch")))
        )
        return to_distinct_buckets(
            bucket_sketches.mapInArrow(
                lambda batches: self._plausible_groups(batches), "items array<binary>"
            )
        )

    def _plausible_groups(self, batches: Batches) -> Batches:
        threshold = self.similarity.percent / 100
        min_matches = SKETCH_TOKENS * threshold - _STANDARD_ERRORS * math.sqrt(
            SKETCH_TOKENS * threshold * (1 - threshold)
        )
        for batch in batches:
            for chunk in slice_by_size(
                batch[1].value_lengths().to_numpy().astype(np.int64) ** 2, 1 << 16
            ):
                sizes = batch[1][chunk].value_lengths().to_numpy()
                members = batch[1][chunk].flatten()
                tokens = _sketches_to_matrix(members.field("sketch"))
                indices = np.arange(len(members))
                num_following = np.repeat(np.cumsum(sizes), sizes) - indices - 1
                left = np.repeat(indices, num_following)
                right = ranges(indices + 1, num_following)
                is_similar = (
                    np.count_nonzero(tokens[left] == tokens[right], axis=1)
                    >= min_matches
                )
                local_roots = find_local_roots(
                    len(members), left[is_similar], right[is_similar]
                )
                group_sizes = np.bincount(local_roots)
                groups = Ragged(
                    members.field("item").take(np.argsort(local_roots)),
                    sizes_to_offsets(group_sizes),
                ).as_lists()
                yield pa.record_batch({"items": groups.filter(group_sizes > 1)})


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(sketches).values.view(np.uint16).reshape(-1, SKETCH_TOKENS)
