"""Approximate nearest neighbour search by cosine similarity, with one pruned search graph per shard.

Rows are hash-partitioned on both id and vector, so even a large group of identical vectors causes no skew.
Every query block is searched against every shard, and the per-shard results are merged by exact score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerlens.functions.arrays import list_array_to_matrix
from ledgerlens.llm.pruned_graph import PrunedGraph
from ledgerlens.llm.ragged import Ragged, sizes_to_offsets, ranges
from ledgerlens.workspace import stage_as_parquet

QUERIES_PER_BLOCK = 4096
SEARCH_BEAM_WIDTH = 192

_NODES_SCHEMA = "width int, shard long, node long, ids array<long>, vector array<double>, edges array<int>, is_entry boolean"
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. `nodes` has one row per distinct vector in each shard, with its `ids` and `edges`.

    Both the indexed table and the queries need the columns `vec_id` and `embedding`; other columns are ignored.
    Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or that contain a null or
    non-finite value. Only vectors of the same dimension are compared. Duplicate rows are counted once.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        rows_per_shard: int = 8192,
        max_degree: int = 32,
        beam_width: int = 64,
        alpha: float = 1.2,
    ) -> "GraphIndex":
        """Index all valid rows, in shards of about `rows_per_shard` rows with at most `max_degree` edges per node.

        Query cost grows with the number of shards, so make shards as large as task memory allows.
        """

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, max_degree, beam_width, alpha)

        valid_vectors = stage_as_parquet(_filter_valid_vectors(vectors))
        sharded = valid_vectors.withColumn(
            "shard", _hash_bucket(valid_vectors.count() // rows_per_shard + 1)
        )
        return cls(
            stage_as_parquet(
                sharded.groupBy("width", "shard").applyInArrow(
                    build_shard, _NODES_SCHEMA
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.nodes.write.parquet(path)

    def search(
        self, queries: DataFrame, k: int, beam_width: int | None = SEARCH_BEAM_WIDTH
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` matches, excluding its own id.

        `score` is the cosine similarity of the original vectors in double precision, and ties are broken by the
        smaller id. If several vectors share an id, their highest score is used. If `beam_width` is None, the
        graphs are bypassed and every row is scored by brute force.
        """
        valid_queries = stage_as_parquet(_filter_valid_vectors(queries))
        num_blocks = valid_queries.count() // QUERIES_PER_BLOCK + 1
        max_shard = self.nodes.agg(F.max("shard")).first()[0] or 0
        group_keys = ["width", "shard", "block"]
        replicated_queries = valid_queries.withColumn(
            "block", _hash_bucket(num_blocks)
        ).withColumn("shard", _explode_range(max_shard))
        replicated_nodes = self.nodes.withColumn(
            "block", _explode_range(num_blocks - 1)
        )

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(nodes, query_block, k, beam_width)

        cogrouped = replicated_nodes.groupBy(group_keys).cogroup(
            replicated_queries.groupBy(group_keys)
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        best_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return best_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def recall(
        self, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM_WIDTH
    ) -> float:
        """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k, beam_width).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        joined = self.search(queries, k, None).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            expr("coalesce(try_divide(count(hit), count(*)), 1)")
        ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_rows.distinct().withColumn("width", size("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(num_buckets))


def _explode_range(max_value: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max_value)))


def _build_shard(
    rows: pa.Table, max_degree: int, beam_width: int, alpha: float
) -> pa.Table:
    rows = rows.sort_by("id")
    vectors, first_indices, row_to_node, counts = np.unique(
        list_array_to_matrix(rows["vector"]),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    graph = PrunedGraph.build(
        _normalize_vectors(vectors), max_degree, beam_width, alpha
    )
    node_indices = np.arange(len(vectors))
    return pa.table(
        {
            "width": rows["width"].take(first_indices),
            "shard": rows["shard"].take(first_indices),
            "node": node_indices,
            "ids": Ragged(
                rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
                sizes_to_offsets(counts),
            ).as_lists(),
            "vector": rows["vector"].take(first_indices),
            "edges": Ragged(
                graph.edges.ravel(), np.arange(len(vectors) + 1) * max_degree
            ).as_lists(),
            "is_entry": np.isin(node_indices, graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int | None
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULTS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _rescale_vectors(list_array_to_matrix(nodes["vector"]))
    query_vectors = _rescale_vectors(list_array_to_matrix(queries["vector"]))
    graph = PrunedGraph(
        _normalize_vectors(vectors),
        list_array_to_matrix(nodes["edges"]),
        np.flatnonzero(nodes["is_entry"]),
    )
    all_nodes = [np.arange(len(nodes))] * len(query_vectors)
    candidates_per_query = (
        graph.nearest(_normalize_vectors(query_vectors), max(beam_width, 2 * k + 2))
        if beam_width
        else all_nodes
    )
    norms = np.linalg.norm(vectors, axis=1)
    id_lists = nodes["ids"].combine_chunks()
    ids = id_lists.values.to_numpy()
    id_offsets = id_lists.offsets.to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()

    results = []
    for query_id, query_vector, candidates in zip(
        queries["id"].to_numpy(), query_vectors, candidates_per_query, strict=True
    ):
        candidates = candidates[candidates >= 0]
        # A row-wise sum gives identical vectors identical scores in every shard, which a matrix product would not.
        scores = (vectors[candidates] * query_vector).sum(axis=1) / (
            norms[candidates] * np.linalg.norm(query_vector, axis=0)
        )
        capped_counts = np.minimum(id_counts[candidates], k + 1)
        candidate_ids = ids[ranges(id_offsets[candidates], capped_counts)]
        scores = np.repeat(scores, capped_counts)
        order = np.lexsort((candidate_ids, -scores))
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        top_k = order[candidate_ids[order] != query_id][:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULTS_SCHEMA,
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and avoids overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
