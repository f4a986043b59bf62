"""Connected components of an edge table, with no limit on component size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, posexplode

from ledgerlens.functions.arrays import Batches
from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node (`item`) of a two-column edge table to the smallest node in its component (`root`).

    Root nodes are omitted from the result. Each task first contracts its own bounded partition of the edges.
    Large-star and small-star steps (Kiveris et al., 2014) then merge the partial components in a logarithmic
    number of rounds, using only aggregations and salted joins.
    """
    input_edges = checkpoint(input_edges.toDF("item", "root"))
    num_partitions = input_edges.count() // EDGES_PER_TASK + 1
    edges = checkpoint(
        input_edges.repartition(num_partitions).mapInArrow(
            _contract_edges, input_edges.schema
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for in-memory edges `(left[i], right[i])` on 0-based ids."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Batches) -> Batches:
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = find_local_roots(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    leaf_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"item": nodes.take(leaf_indices), "root": nodes.take(roots[leaf_indices])}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every `item` has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(posexplode(array("root", "item")).alias("as_item", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.max("as_item").alias("as_item"), count("*").alias("edges")
    )
    return node_degrees.filter("as_item = 1 AND edges > 1").count() == 0


def _min_root_per_item(edges: DataFrame) -> DataFrame:
    return edges.groupBy("item").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        edges,
        _min_root_per_item(edges).withColumnRenamed("item", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("item", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_edges = join_lookup(edges, _min_root_per_item(edges), ["item"]).select(
        explode(array("item", "root")), "lowest"
    )
    return new_edges.toDF("item", "root").filter("item <> root").distinct()
