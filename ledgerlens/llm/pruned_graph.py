"""Vamana nearest-neighbour graph (Subramanya et al., 2019) for one shard, built and searched in batches.

Points are unit vectors, and distance is 1 - cosine similarity, which is half the squared Euclidean distance.
Node lists are stored as matrix rows, padded with -1.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerlens.llm.ragged import ranges

_BATCH_SIZE = 256
_NUM_SPREAD_ENTRY_POINTS = 32
_EMPTY_KEY = np.uint64((1 << 64) - 1)


@dataclass(frozen=True)
class PrunedGraph:
    """A directed graph where `edges` holds each point's out-neighbours and all points are reachable from `entries`."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "PrunedGraph":
        """Insert the points in growing batches, finding candidate neighbours by greedy search and pruning them."""
        order = np.random.default_rng(0).permutation(len(points))
        edges = np.full((len(points), degree), -1, np.int32)
        num_inserted = 1
        while num_inserted < len(points):
            graph = cls(
                points, edges, order[: min(num_inserted, _NUM_SPREAD_ENTRY_POINTS)]
            )
            new_nodes = order[
                num_inserted : num_inserted + min(num_inserted, len(points) // 8 + 1)
            ]
            for nodes in _split_into_batches(new_nodes):
                edges[nodes] = graph.prune(
                    nodes, graph.search(points[nodes], beam_width)[1], alpha
                )
            graph._link_back(new_nodes, alpha)
            num_inserted += len(new_nodes)
        return cls(
            points, edges, _extend_entry_points(edges, order[:_NUM_SPREAD_ENTRY_POINTS])
        )

    def nearest(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query, nearest first."""
        return np.concatenate(
            [
                self.search(batch, beam_width)[0]
                for batch in _split_into_batches(queries)
            ]
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, always expanding the nearest unexpanded node. Return the final beams and expanded nodes."""
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = True
        # Pack distance, node id and the expanded flag into one key, so a plain sort orders a beam by distance.
        beams = np.full((len(queries), beam_width), _EMPTY_KEY)
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while len(active):
            distances = (
                self._distances(candidates, queries[active])
                .view(np.uint32)
                .astype(np.uint64)
            )
            keys = np.where(
                seen[active[:, None], candidates],
                _EMPTY_KEY,
                distances << 32 | candidates.astype(np.uint64) << 1,
            )
            seen[active[:, None], candidates] = True
            beams[active] = np.sort(np.hstack([beams[active], keys]), axis=1)[
                :, :beam_width
            ]
            is_unexpanded = beams[active] & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            position = is_unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, position] |= 1
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active] = _decode_node_ids(beams[active, position])
            candidates = self.edges[expanded[-1][active]]
        return _decode_node_ids(beams), np.column_stack(expanded)

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates `alpha` times closer to a selected one than to the node.

        A strict pass runs first, so edges in new directions take priority over those from the relaxed pass.
        """
        degree = self.edges.shape[1]
        candidates = np.pad(
            candidates,
            ((0, 0), (0, max(0, degree - candidates.shape[1]))),
            constant_values=-1,
        )
        distances = np.where(
            candidates >= 0, self._distances(candidates, self.points[nodes]), np.inf
        )
        order = distances.argsort(axis=1)
        candidates, distances = (
            np.take_along_axis(matrix, order, axis=1)
            for matrix in (candidates, distances)
        )
        vectors = self.points[candidates]
        pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1).copy()
        selected = np.zeros(candidates.shape, bool)
        free_slots = np.full(len(nodes), degree)
        distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
        for relaxation in (1, alpha**2):
            for position in range(candidates.shape[1]):
                is_eligible = (
                    relaxation * distance_to_selected[:, position]
                    > distances[:, position]
                )
                rows = np.flatnonzero(
                    is_eligible & (free_slots > 0) & ~selected[:, position]
                )
                selected[rows, position], free_slots[rows] = True, free_slots[rows] - 1
                distance_to_selected[rows, position:] = np.minimum(
                    distance_to_selected[rows, position:],
                    pairwise_distances[rows, position, position:],
                )
        return -np.sort(-np.where(selected, candidates, -1), axis=1)[:, :degree]

    def _link_back(self, new_nodes: np.ndarray, alpha: float) -> None:
        """Add reverse edges to the new nodes from their out-neighbours, pruning any that exceed the maximum degree."""
        degree = self.edges.shape[1]
        rows, columns = np.nonzero(self.edges[new_nodes] >= 0)
        sources = new_nodes[rows]
        targets = self.edges[new_nodes][rows, columns]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.points[sources], self.points[targets]),
                targets,
            )
        )
        nodes, source_counts = np.unique(targets, return_counts=True)
        node_index = np.repeat(np.arange(len(nodes)), source_counts)
        rank = ranges(np.zeros_like(source_counts), source_counts)
        nearest_sources = np.full((len(nodes), degree + 1), -1)
        nearest_sources[node_index, np.minimum(rank, degree)] = sources[order]
        candidates = -np.sort(
            -np.hstack([self.edges[nodes], nearest_sources[:, :degree]]), axis=1
        )
        self.edges[nodes] = candidates[:, :degree]
        for overflow_rows in _split_into_batches(
            np.flatnonzero(candidates[:, degree] >= 0)
        ):
            self.edges[nodes[overflow_rows]] = self.prune(
                nodes[overflow_rows], candidates[overflow_rows], alpha
            )

    def _distances(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.abs(
            1 - (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        )


def _extend_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points, plus one for each part of the graph that pruning left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    visited[-1] = True
    while True:
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        if visited.all():
            return entry_points
        frontier = np.flatnonzero(~visited)[:1]
        entry_points = np.concatenate([entry_points, frontier])


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32).view(np.int32) >> 1


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start:end]
        for start, end in pairwise([*range(0, len(rows), _BATCH_SIZE), len(rows)])
    ]
