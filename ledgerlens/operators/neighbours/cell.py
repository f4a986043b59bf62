"""Per-task kNN search: match a block of queries (`requests`) against the candidates of one cell."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerlens.operators.neighbours.regions import (
    Reach,
    Regions,
    Space,
    group_indices_by_value,
)

_PATCH_ROWS = 320
_TILE_PAIRS = 100_000


class Matches(NamedTuple):
    """Pairs of query and candidate row indices, with their distances."""

    request: np.ndarray
    candidate: np.ndarray
    distance: np.ndarray


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


@dataclass(frozen=True)
class Cell:
    """Candidates partitioned into patches: leaf regions small enough to search with a matrix product."""

    ids: np.ndarray
    points: np.ndarray
    space: Space
    projected: np.ndarray
    patches: Regions
    members: dict[int, np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, space: Space) -> "Cell":
        space = space.aligned_with(points)
        projected = space.project(points)
        patches = Regions.fit(projected, _PATCH_ROWS)
        return cls(
            ids,
            points,
            space,
            projected,
            patches,
            group_indices_by_value(patches.locate(projected)),
        )

    def nearest(
        self,
        requests: np.ndarray,
        radius: np.ndarray,
        eligible: np.ndarray,
        k: int,
        slack: float,
    ) -> Matches:
        """Return each query's k nearest `eligible` candidates within its radius, ordered by query and distance.

        A matrix product prefilters the pairs, and exact distances are computed only for those that pass.
        """
        projected = self.space.project(requests)
        radius = self._first_radius(requests, projected, radius, eligible, k)
        reach = Reach.of(projected)
        prefilter = _Screen.for_radius(
            projected, self.space.complete, reach.padded(radius)
        )
        max_sq_distance = reach.budget(radius / (1 + slack))

        top_k_distances = np.full((len(requests), k), np.inf)
        retained, pending, num_pending = [NO_MATCHES], [], 0
        for patch, query_idx in self.patches.within_reach(projected, max_sq_distance):
            candidate_idx = self._members(patch, eligible)
            for tile_idx, scores in self._tiles(prefilter, query_idx, candidate_idx):
                passed = np.flatnonzero(scores <= 0)
                if len(passed) > 4 * k * len(tile_idx):
                    passed = self._screen_close_up(
                        projected[tile_idx],
                        reach.padded(radius)[tile_idx],
                        candidate_idx,
                    )
                row, col = np.divmod(passed, len(candidate_idx))
                if len(row):
                    pending.append(
                        self._measure(requests, tile_idx[row], candidate_idx[col])
                    )
                    num_pending += len(row)
                if num_pending > 2 * len(requests):
                    retained.append(_filter_within_radius(pending, radius))
                    _merge_top_k_distances(top_k_distances, retained[-1])
                    np.minimum(radius, top_k_distances[:, -1], out=radius)
                    max_sq_distance[:] = reach.budget(radius / (1 + slack))
                    prefilter.set_radius(reach.padded(radius))
                    pending, num_pending = [], 0
                    if (
                        sum(len(matches.request) for matches in retained)
                        > 2 * top_k_distances.size
                    ):
                        retained = [_filter_within_radius(retained, radius)]
                        # More than k matches remain only if there are ties at the radius, which take a sort to break.
                        if len(retained[0].request) > 1.5 * top_k_distances.size:
                            retained = [self._best(retained, radius, k)]
        return self._best([*retained, *pending], radius, k)

    def _first_radius(
        self,
        requests: np.ndarray,
        projected: np.ndarray,
        radius: np.ndarray,
        eligible: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Tighten the initial radii using a strided sample of the cell and each query's own patch.

        Otherwise a traversal that starts far from a query would find closer matches in every patch and prune nothing.
        A radius from another cell is already tight, unless missing values make this cell's distances much shorter.
        """
        radius = radius.copy()
        loose_idx = np.flatnonzero(np.isinf(radius) | (not self.space.complete))
        prefilter = _Screen(projected[loose_idx], self.space.complete, np.float64)
        eligible_idx = np.flatnonzero(eligible)
        probes = [
            (
                np.arange(len(loose_idx)),
                eligible_idx[:: len(eligible_idx) // _PATCH_ROWS + 1],
            )
        ]
        for patch, patch_queries in group_indices_by_value(
            self.patches.locate(projected[loose_idx], guess_gaps=True)
        ).items():
            probes.append((patch_queries, self._members(patch, eligible)))
        for query_idx, candidate_idx in probes:
            if len(candidate_idx) < k:
                continue
            for tile_idx, scores in self._tiles(prefilter, query_idx, candidate_idx):
                nearest_idx = candidate_idx[
                    np.argpartition(scores, k - 1, axis=1)[:, :k]
                ]
                distance = self._measure(
                    requests, np.repeat(loose_idx[tile_idx], k), nearest_idx.ravel()
                ).distance
                radius[loose_idx[tile_idx]] = np.fmin(
                    radius[loose_idx[tile_idx]], distance.reshape(-1, k).max(axis=1)
                )
        return radius

    def _members(self, patch: int, eligible: np.ndarray) -> np.ndarray:
        candidate_idx = self.members.get(patch, NO_MATCHES.candidate)
        return candidate_idx[eligible[candidate_idx]]

    def _tiles(
        self, prefilter: "_Screen", query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and their prefilter scores against the candidates, in tiles that fit the CPU cache."""
        if len(candidate_idx):
            factors = prefilter.candidate_factors(
                self.projected.take(candidate_idx, axis=0)
            )
            step = max(1, _TILE_PAIRS // len(candidate_idx))
            for start in range(0, len(query_idx), step):
                tile_idx = query_idx[start : start + step]
                yield tile_idx, prefilter.request_factors.take(
                    tile_idx, axis=0
                ) @ factors

    def _screen_close_up(
        self, projected: np.ndarray, radius: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Refilter a tile in float64, centred on its patch, to separate near-duplicates masked by rounding error."""
        points = self.projected[candidate_idx]
        prefilter = _Screen(projected, self.space.complete, np.float64, around=points)
        prefilter.set_radius(radius)
        return np.flatnonzero(
            prefilter.request_factors @ prefilter.candidate_factors(points) <= 0
        )

    def _measure(
        self, requests: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Matches:
        distance = self.space.distances(
            requests.take(query_idx, axis=0), self.points.take(candidate_idx, axis=0)
        )
        return Matches(query_idx, candidate_idx, distance)

    def _best(self, matches: list[Matches], radius: np.ndarray, k: int) -> Matches:
        query_idx, candidate_idx, distance = _filter_within_radius(matches, radius)
        order = np.lexsort((self.ids[candidate_idx], distance, query_idx))
        order = order[_rank_within_query(query_idx[order]) < k]
        return Matches(query_idx[order], candidate_idx[order], distance[order])


class _Screen:
    """Distance prefilter: two factor matrices whose product is at most 0 for every pair within the query's radius.

    With presence masks a and b, the sum of squared differences over shared coordinates is
    x^2.b + a.y^2 - 2x.y. The squares are shrunk by more than the product's floating-point error, so rounding
    can only cause false positives. For `complete` points, the masks and squares each need only one column.
    """

    def __init__(
        self,
        requests: np.ndarray,
        complete: bool,
        dtype: type,
        around: np.ndarray | None = None,
    ):
        self._complete, self._precision = complete, dtype
        self._error = (3 * requests.shape[1] + 8) * float(np.finfo(dtype).eps)
        self._largest = float(np.finfo(dtype).max) ** 0.4
        self._origin = _approx_median_point(requests if around is None else around)
        values, self._squares, self._mask = self._terms(requests)
        self.request_factors = np.hstack(
            [self._squares, self._mask, -2 * values], dtype=dtype
        )

    @classmethod
    def for_radius(
        cls, requests: np.ndarray, complete: bool, radius: np.ndarray
    ) -> "_Screen":
        """Build a prefilter in float32, which is twice as fast, or in float64 if the error often exceeds the radius."""
        prefilter = cls(requests, complete, np.float32)
        if (
            np.mean(np.sqrt(prefilter._error * prefilter._squares.sum(axis=1)) > radius)
            > 0.1
        ):
            prefilter = cls(requests, complete, np.float64)
        prefilter.set_radius(radius)
        return prefilter

    def set_radius(self, radius: np.ndarray) -> None:
        width = self._mask.shape[1]
        threshold = radius.clip(1 / self._largest, 100 * self._largest) ** 2 * (
            1 + self._error
        )
        self.request_factors[:, :width] = (
            self._squares - self._mask * (threshold / width)[:, None]
        )

    def candidate_factors(self, points: np.ndarray) -> np.ndarray:
        values, squares, mask = self._terms(points)
        return np.vstack([mask.T, squares.T, values.T], dtype=self._precision)

    def _terms(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = ~np.isnan(points)
        # Clipping keeps the squares from overflowing. It is safe because it can only reduce distances.
        values = np.where(mask, points - self._origin, 0.0).clip(
            -self._largest, self._largest
        )
        squares = values**2 * (1 - self._error)
        if self._complete:
            return values, squares.sum(axis=1, keepdims=True), mask[:, :1]
        return values, squares, mask


def _filter_within_radius(matches: list[Matches], radius: np.ndarray) -> Matches:
    query_idx, candidate_idx, distance = map(np.concatenate, zip(*matches))
    in_radius = np.flatnonzero(distance <= radius[query_idx])
    return Matches(query_idx[in_radius], candidate_idx[in_radius], distance[in_radius])


def _merge_top_k_distances(top_k_distances: np.ndarray, new_matches: Matches) -> None:
    """Merge new distances, in place, into each query's sorted row of its k smallest distances.

    Merging runs in passes of doubling width, so one query with many matches does not widen every query's row.
    """
    order = np.argsort(
        new_matches.request.astype(np.min_scalar_type(len(top_k_distances))),
        kind="stable",
    )
    query_idx = new_matches.request[order]
    distance = new_matches.distance[order]
    width = k = top_k_distances.shape[1]
    while len(query_idx):
        rank = _rank_within_query(query_idx)
        rows, in_pass = query_idx[rank == 0], rank < width
        merged = np.full((len(rows), k + width), np.inf)
        merged[:, :k] = top_k_distances[rows]
        merged[(rank == 0).cumsum()[in_pass] - 1, k + rank[in_pass]] = distance[in_pass]
        merged.sort(axis=1)
        top_k_distances[rows] = merged[:, :k]
        query_idx = query_idx[~in_pass]
        distance = distance[~in_pass]
        width = 2 * width


def _approx_median_point(points: np.ndarray) -> np.ndarray:
    """Return the approximate median of each coordinate, or 0 where it is missing from every point."""
    sorted_sample = np.sort(
        np.vstack(
            [points[:: len(points) // _PATCH_ROWS + 1], np.zeros(points.shape[1])]
        ),
        axis=0,
    )
    return sorted_sample[
        (np.isfinite(sorted_sample).sum(axis=0) - 1) // 2, np.arange(points.shape[1])
    ]


def _rank_within_query(sorted_query_idx: np.ndarray) -> np.ndarray:
    counts = np.bincount(sorted_query_idx)
    return (
        np.arange(len(sorted_query_idx)) - (counts.cumsum() - counts)[sorted_query_idx]
    )
