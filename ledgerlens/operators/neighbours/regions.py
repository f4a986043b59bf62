"""Spatial partitioning for the nearest-neighbour join: distances, k-d tree median splits and region pruning.

Points are rows of a matrix, with NaN for a missing coordinate.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

_PROBE_ROWS = 512


@dataclass(frozen=True)
class Space:
    """A feature space normalised by `scales`. If `complete`, no point has missing coordinates.

    Coordinates marked as `hidden` must be missing from every query point. They are masked in projections and
    so are never split on.
    """

    scales: np.ndarray
    complete: bool
    hidden: Sequence[bool] | bool = False
    axes: np.ndarray | None = None

    @property
    def width(self) -> int:
        return len(self.scales)

    def aligned_with(self, points: np.ndarray) -> "Space":
        """Rotate a complete space onto the points' principal axes, along which splits separate best."""
        if not self.complete:
            return self
        sample = (points[:: len(points) // (4 * _PROBE_ROWS) + 1] / self.scales).clip(
            -1e100, 1e100
        )
        centred = sample - sample.mean(axis=0)
        return replace(self, axes=np.linalg.eigh(centred.T @ centred).eigenvectors)

    def project(self, points: np.ndarray) -> np.ndarray:
        """Project points for splitting and pruning. An identity projection returns the input without copying."""
        if self.axes is None:
            divisors = np.where(self.hidden, np.nan, self.scales)
            return points if (divisors == 1).all() else points / divisors
        return points @ (self.axes / self.scales[:, None])

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return row-wise sqrt(d / m * sum of squared differences) over the m shared coordinates; NaN if m is 0."""
        squared_diffs = ((left - right) / self.scales) ** 2
        shared = ~np.isnan(squared_diffs)
        # A fixed left-to-right summation order gives a pair the same distance in every batch.
        total = np.fmax(squared_diffs, 0.0).cumsum(axis=1)[:, -1]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.sqrt(self.width / shared.sum(axis=1) * total)


@dataclass(frozen=True)
class Reach:
    """Converts search radii into bounds on projected coordinates that never exclude a true neighbour."""

    known: np.ndarray
    noise: np.ndarray

    @classmethod
    def of(cls, projected: np.ndarray) -> "Reach":
        return cls(
            np.isfinite(projected).mean(axis=1),
            1e-13 * np.nansum(np.abs(projected), axis=1),
        )

    def padded(self, radius: np.ndarray) -> np.ndarray:
        """Return the radius, padded by more than the projection's floating-point error."""
        return np.minimum(radius * (1 + 1e-12) + self.noise, 1e150)

    def budget(self, radius: np.ndarray) -> np.ndarray:
        """Return an upper bound on summed squared differences: a point with m of d coordinates shares at most m."""
        return np.where(self.known > 0, self.padded(radius) ** 2 * self.known, -1.0)


@dataclass(frozen=True)
class Cut:
    """A split node routing points to `low`, `high` or, if the coordinate is missing, `absent`. Leaves are region IDs."""

    dim: int
    at: float
    low: "Cut | int"
    high: "Cut | int"
    absent: "Cut | int"
    centre: np.ndarray
    towards_high: np.ndarray


@dataclass(frozen=True)
class Regions:
    """A k-d tree whose leaves are the regions, with IDs from 0 to `count` - 1."""

    root: Cut | int
    count: int

    @classmethod
    def fit(cls, points: np.ndarray, max_region_rows: int) -> "Regions":
        """Split at the median of the highest-spread dimension until regions have at most `max_region_rows` points."""
        region_ids = count()

        def build_subtree(indices: np.ndarray) -> Cut | int:
            if len(indices) <= max_region_rows:
                return next(region_ids)
            sample = points[indices[:: len(indices) // _PROBE_ROWS + 1]]
            is_splittable = np.fmax.reduce(sample) > np.fmin.reduce(sample)
            if not is_splittable.any():
                return next(region_ids)
            centre = np.nansum(sample, axis=0) / np.maximum(
                np.isfinite(sample).sum(axis=0), 1
            )
            centred = np.nan_to_num(sample - centre)
            dim = int(
                np.argmax(np.where(is_splittable, np.abs(centred).sum(axis=0), -1))
            )
            values = np.sort(sample[np.isfinite(sample[:, dim]), dim])
            threshold = float(
                min(values[(len(values) - 1) // 2], values[values < values[-1]][-1])
            )
            x = points[indices, dim]
            children = (
                build_subtree(indices[x <= threshold]),
                build_subtree(indices[x > threshold]),
                build_subtree(indices[np.isnan(x)]),
            )
            return Cut(
                dim,
                threshold,
                *children,
                centre,
                centred[sample[:, dim] > threshold].mean(axis=0)
            )

        root = build_subtree(np.arange(len(points)))
        return cls(root, next(region_ids))

    def grafted(self, subtrees: Mapping[int, "Regions"]) -> "Regions":
        """Return a copy with the given regions replaced by subtrees and all region IDs reassigned."""
        region_ids = count()

        def copy_node(
            node: Cut | int, replacements: Mapping[int, Regions]
        ) -> Cut | int:
            if isinstance(node, int):
                return (
                    copy_node(replacements[node].root, {})
                    if node in replacements
                    else next(region_ids)
                )
            return replace(
                node,
                **{
                    side: copy_node(getattr(node, side), replacements)
                    for side in ("low", "high", "absent")
                }
            )

        return Regions(copy_node(self.root, subtrees), next(region_ids))

    def locate(self, points: np.ndarray, guess_gaps: bool = False) -> np.ndarray:
        """Return each point's region ID. With `guess_gaps`, route missing values using the other coordinates."""
        region_ids = np.empty(len(points), dtype=np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                region_ids[indices] = node
            elif len(indices):
                x = points[indices, node.dim]
                is_missing, is_high = np.isnan(x), x > node.at
                if guess_gaps and is_missing.any():
                    is_high[is_missing] = (
                        np.nansum(
                            (points[indices[is_missing]] - node.centre)
                            * node.towards_high,
                            axis=1,
                        )
                        > 0
                    )
                    is_missing[:] = False
                stack += [
                    (node.low, indices[~is_high & ~is_missing]),
                    (node.high, indices[is_high]),
                    (node.absent, indices[is_missing]),
                ]
        return region_ids

    def fan_out(self, missing_mask: Sequence[bool]) -> int:
        """Count the regions a point with these missing coordinates may lie in, however small its radius."""

        def count_regions(node: Cut | int) -> int:
            if isinstance(node, int):
                return 1
            child_counts = count_regions(node.low), count_regions(node.high)
            return sum(child_counts) if missing_mask[node.dim] else max(child_counts)

        return count_regions(self.root)

    def within_reach(
        self, points: np.ndarray, max_sq_dist: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region ID with the indices of the points whose squared distance to it is at most `max_sq_dist`.

        The caller may lower `max_sq_dist` in place between regions to prune the rest of the traversal.
        """
        coordinates = np.ascontiguousarray(points.T)
        stack = [(self.root, np.arange(len(points)), np.zeros(len(points)), {})]
        while stack:
            node, indices, sq_dist, bounds = stack.pop()
            in_range = np.flatnonzero(~(sq_dist > max_sq_dist[indices]))
            if not len(in_range):
                continue
            indices = indices[in_range]
            sq_dist = sq_dist[in_range]
            if isinstance(node, int):
                yield node, indices
                continue
            x = coordinates[node.dim][indices]
            start, end = bounds.get(node.dim, (-np.inf, np.inf))
            dim_sq_dist = squared_distance_to_interval(x, start, end)
            for child, interval in (
                (node.low, (start, node.at)),
                (node.high, (node.at, end)),
            ):
                stack.append(
                    (
                        child,
                        indices,
                        sq_dist
                        + (squared_distance_to_interval(x, *interval) - dim_sq_dist),
                        {**bounds, node.dim: interval},
                    )
                )
            stack.append((node.absent, indices, sq_dist, bounds))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices at which it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def squared_distance_to_interval(
    x: np.ndarray, start: float | np.ndarray, end: float | np.ndarray
) -> np.ndarray:
    """Return the squared distance from x to an interval, or 0 where x is missing."""
    return np.fmax(np.fmax(start - x, x - end), 0.0) ** 2
