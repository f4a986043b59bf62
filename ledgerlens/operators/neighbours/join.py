"""Distributed k-nearest-neighbour join, based on Lu, Shen, Chen and Ooi (VLDB 2012).

Candidates are partitioned into cells of bounded size by median splits fitted on a sample. Each query (a row of
`requests`) first searches its home cell to get a search radius. It then probes the other cells whose bounding boxes
lie within that radius, nearest first, over a few rounds that each tighten the radius. The number of tasks per cell
scales with its query count, so task size stays bounded as the data grows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_max,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    isnan,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerlens.functions.arrays import (
    Batches,
    matrix_to_list_array,
    as_lists,
    list_array_to_matrix,
)
from ledgerlens.functions.names import quote_identifiers
from ledgerlens.functions.numeric import integers
from ledgerlens.operators.neighbours.cell import NO_MATCHES, Cell, Matches
from ledgerlens.operators.neighbours.regions import (
    Reach,
    Regions,
    Space,
    group_indices_by_value,
    squared_distance_to_interval,
)
from ledgerlens.operators.rows import sample_rows
from ledgerlens.workspace import (
    brief_checkpoints,
    checkpoint,
    checkpoint_and_free_shuffles,
    choose_partition_count,
)

NEIGHBOURS = 5

# Target (min, max) row counts for a cell of candidates and for a block of queries.
CELL_ROWS = (35_000, 250_000)
BLOCK_ROW_BOUNDS = (2_000, 100_000)
REGIONS_PER_SAMPLE = 1024
# An approximate search probes enough cells to give exact results for this fraction of a sample of its queries.
PROBE_COVERAGE = 0.97
_PROBE_SAMPLE_ROWS = 1000
_FIRST_ROUND_CELLS, _ROUND_GROWTH = 2, 8
_SAMPLE_ROWS_PER_REGION = 32
_MIN_SAMPLE_ROWS = 4096
_MAX_SPECIALIZED_INDEXES = 32
# Tasks process queries in chunks, so that the arrays are small enough for the allocator to reuse.
_CHUNK_ROWS = 12_000
# Maximum number of (query, cell) pairs sorted into probe lists at once.
_MAX_VISITS = 200_000

_NEIGHBOUR_TYPE = pa.struct(
    {
        "distance": pa.float64(),
        "id": pa.int64(),
        "value": pa.float64(),
        "n_shared": pa.int32(),
    }
)


def as_point(names: Sequence[str]) -> Column:
    """Combine the named columns into a point: an array of doubles with NaN for every missing coordinate."""
    coord_exprs = (
        f"if(abs({name}) < double('inf'), double({name}), double('nan'))"
        for name in quote_identifiers(names)
    )
    return expr(f"array({', '.join(coord_exprs)})")


@dataclass(frozen=True)
class _CellMap:
    """Maps regions to cell ids. A region normally has one cell, but none if empty and several if oversized.

    `boxes` holds each region's bounding box: the min and max projected coordinates of its candidates, or NaN
    for a coordinate that any of them is missing.
    """

    space: Space
    regions: Regions
    first_cell: np.ndarray
    boxes: np.ndarray

    @classmethod
    def divide(
        cls, candidates: DataFrame, space: Space, num_regions: int
    ) -> tuple["_CellMap", DataFrame]:
        """Partition the space into about `num_regions` regions. Return the map and the candidates with their `cell`."""
        with brief_checkpoints(candidates.sparkSession) as retain:
            candidates = checkpoint_and_free_shuffles(candidates)
            space, regions = _fit_regions(candidates, space, num_regions)
            assigned_df = retain(
                checkpoint(
                    candidates.withColumn("region", _assign_region(space, regions))
                )
            )

        projected = arrow_udf(
            lambda point: matrix_to_list_array(_project_points(space, point)),
            "array<double>",
        )("point")
        grouped = assigned_df.select(
            "region", posexplode(projected).alias("dim", "x")
        ).groupBy("region", "dim")
        extents = grouped.agg(F.count("*"), F.min("x"), F.max("x")).toArrow()
        region, dim, row_counts, low, high = map(np.array, extents.columns)
        boxes = np.full((regions.count, 2, space.width), np.nan)
        cells_per_region = np.zeros(regions.count, np.int64)
        boxes[region, 0, dim], boxes[region, 1, dim] = np.minimum(low, high), high
        cells_per_region[region] = -(-row_counts // (2 * CELL_ROWS[1]))

        first_cell = np.r_[0, cells_per_region.cumsum()]
        offset, num_cells = (
            integers(values)[col("region")] for values in (first_cell, cells_per_region)
        )
        indexed_df = assigned_df.withColumn(
            "cell", offset + pmod(xxhash64("id"), num_cells).cast("int")
        ).drop("region")
        return cls(space, regions, first_cell, boxes), indexed_df

    def home(self, point: pa.Array, query_hash: pa.Array) -> pa.Array:
        """Return each query's home cell, chosen by hash among the cells of the region that contains it."""
        region = self.regions.locate(
            _project_points(self.space, point), guess_gaps=True
        )
        start = self.first_cell[region]
        end = self.first_cell[region + 1]
        return pa.array(
            start + query_hash.to_numpy() % np.maximum(end - start, 1), pa.int32()
        )

    def in_reach(self, point: pa.Array, radius: pa.Array) -> pa.Array:
        """Return the cells that may contain a candidate within each query's radius, nearest first."""
        projected = _project_points(self.space, point)
        return self._routes(projected, Reach.of(projected).budget(radius.to_numpy()))

    def _routes(self, projected: np.ndarray, max_sq_distance: np.ndarray) -> pa.Array:
        """Build each query's probe list, halving batches with too many (query, cell) pairs.

        This bounds memory use, since a query may probe every cell and the cell count grows with the data.
        """
        probes = [(NO_MATCHES.request, np.empty(0, np.int32), NO_MATCHES.distance)]
        num_pairs = 0
        for region, rows in self.regions.within_reach(projected, max_sq_distance):
            sq_distances = squared_distance_to_interval(
                projected[rows], *self.boxes[region]
            ).sum(axis=1)
            in_range = sq_distances <= max_sq_distance[rows]
            for cell in range(self.first_cell[region], self.first_cell[region + 1]):
                probes.append(
                    (
                        rows[in_range],
                        np.full(in_range.sum(), cell, np.int32),
                        sq_distances[in_range],
                    )
                )
                num_pairs += in_range.sum()
                if num_pairs > _MAX_VISITS and len(projected) > 1:
                    probes.clear()
                    halves = zip(
                        np.array_split(projected, 2), np.array_split(max_sq_distance, 2)
                    )
                    return pa.concat_arrays([self._routes(*half) for half in halves])
        query_idx, cells, sq_distances = map(np.concatenate, zip(*probes))
        order = np.lexsort((cells, sq_distances))
        return as_lists(query_idx[order], pa.array(cells[order]), len(projected))


@dataclass(frozen=True)
class NeighbourIndex:
    """A reusable spatial index of candidates for k-nearest-neighbour searches.

    The distance between two points is sqrt(d / m * sum of squared scaled differences) over the m of their d
    coordinates that are present in both. It is Euclidean for complete points and undefined when m is 0.
    """

    candidates: DataFrame
    size: int
    k: int
    space: Space
    cells: _CellMap | None

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        scales: Sequence[float],
        k: int = NEIGHBOURS,
        complete: bool = False,
    ) -> "NeighbourIndex":
        """Index rows with a unique integer `id`, a `point`, and an optional array of doubles `offers`.

        Each query specifies a candidate pool, and a candidate belongs to pool i unless `offers[i]` is NaN.
        `offers` defaults to the candidate's own coordinates. `scales` has one divisor per coordinate.
        Set `complete` for a faster search when neither candidates nor queries have missing values.
        """
        space = Space(np.asarray(scales, dtype=float), complete)
        return cls._divided(candidates, candidates.count(), k, space)

    @classmethod
    def _divided(
        cls, candidates: DataFrame, size: int, k: int, space: Space
    ) -> "NeighbourIndex":
        pruned_df = _limit_duplicate_candidates(candidates, k)
        num_regions = choose_partition_count(candidates.sparkSession, size, *CELL_ROWS)
        if num_regions == 1:
            return cls(pruned_df.withColumn("cell", lit(0)), size, k, space, None)
        cell_map, indexed_df = _CellMap.divide(pruned_df, space, num_regions)
        return cls(indexed_df, size, k, space, cell_map)

    def search(self, requests: DataFrame, slack: float = 0.0) -> DataFrame:
        """Replace each query's `point` with its `neighbours` from its `pool`, ordered by distance and then id.

        The other columns must uniquely identify the query. Each neighbour has a `distance`, `id`, `value` (from
        `offers`) and shared coordinate count `n_shared`. The search is exact by default. With `slack`, a query
        probes only its nearest cells, up to a count estimated from a sample, and within them prunes the patches
        that cannot improve on its radius by a factor of 1 + `slack`.
        """
        results = []
        for pattern in self._costly_gaps(requests):
            matches_pattern = _missing_mask() == lit(pattern)
            candidates = self.candidates.drop("cell")
            pattern_index = self._divided(
                candidates,
                candidates.count(),
                self.k,
                replace(self.space, hidden=pattern),
            )
            results.append(
                pattern_index._search(requests.filter(matches_pattern), slack)
            )
            requests = requests.filter(~matches_pattern)
        return reduce(DataFrame.unionByName, results, self._search(requests, slack))

    def _costly_gaps(self, requests: DataFrame) -> list[list[bool]]:
        """Return the missing-value patterns that justify a dedicated index, split only on their observed coordinates.

        A query must probe both sides of every split on a coordinate that it is missing. When an entire source
        is missing the leading columns, that shuffles more rows than repartitioning the candidates.
        """
        if self.cells is None or self.space.complete:
            return []
        top_patterns = (
            requests.groupBy(_missing_mask())
            .count()
            .orderBy(desc("count"))
            .limit(_MAX_SPECIALIZED_INDEXES)
            .collect()
        )
        return [
            pattern
            for pattern, count in top_patterns
            if count * (self.cells.regions.fan_out(pattern) - 1) > self.size
        ]

    def _search(self, requests: DataFrame, slack: float) -> DataFrame:
        keys = quote_identifiers(name for name in requests.columns if name != "point")
        requests = requests.withColumn("radius", lit(float("inf")))
        if self.cells is None:
            return self._meet(requests.withColumn("cell", lit(0)), keys, slack)

        home_cell = arrow_udf(self.cells.home, "int")("point", xxhash64(*keys))
        requests = checkpoint(requests.withColumn("cell", home_cell))
        probes_left = (
            self._probes_needed(requests, keys)
            if slack
            else int(self.cells.first_cell[-1])
        )
        state_df, finished_dfs = self._at_home(requests, keys, slack), []
        per_round = probes_left if slack else _FIRST_ROUND_CELLS
        while probes_left > 0:
            state_df = checkpoint_and_free_shuffles(
                state_df.withColumn("route", F.slice("route", 1, per_round))
            )
            active_df = state_df.filter(F.size("route") > 0)
            if active_df.isEmpty():
                break
            finished_dfs.append(state_df.filter(F.size("route") == 0))
            probes_df = active_df.select(
                *keys, "point", "radius", explode("route").alias("cell")
            )
            matches_df = active_df.unionByName(
                self._meet(probes_df, keys, slack, keep_unmatched=False), True
            )
            visited = any_value(concat("visited", "route"), True).alias("visited")
            state_df = matches_df.groupBy(*keys).agg(
                any_value("point", True).alias("point"), visited, self._nearest_found()
            )
            state_df, probes_left, per_round = (
                self._with_route(state_df),
                probes_left - per_round,
                per_round * _ROUND_GROWTH,
            )
        return reduce(
            DataFrame.union,
            (df.select(*keys, "neighbours") for df in [*finished_dfs, state_df]),
        )

    def _at_home(
        self, requests: DataFrame, keys: Sequence[str], slack: float
    ) -> DataFrame:
        """Search each query's home cell, returning its neighbours there and the `route` of cells to probe next."""
        matches_df = self._meet(
            requests, keys, slack, ["point", "cell"], with_reach=True
        )
        return self._with_route(
            matches_df.withColumn("visited", array("cell")), "_reached"
        ).drop("cell", "_reached")

    def _with_route(
        self, state_df: DataFrame, reachable_col: str | None = None
    ) -> DataFrame:
        """Add `radius`, the current k-th neighbour distance, and `route`, the unvisited cells within that radius."""
        radius = expr(
            f"coalesce(get(neighbours, {self.k - 1}).distance, double('inf'))"
        )
        reachable_cells = reachable_col or arrow_udf(self.cells.in_reach, "array<int>")(
            "point", radius
        )
        return state_df.withColumns(
            {"radius": radius, "route": array_except(reachable_cells, "visited")}
        )

    def _nearest_found(self) -> Column:
        return F.slice(
            sort_array(flatten(collect_list("neighbours"))), 1, self.k
        ).alias("neighbours")

    def _probes_needed(self, requests: DataFrame, keys: Sequence[str]) -> int:
        """Estimate how many cells to probe to meet `PROBE_COVERAGE`, using an exact search on a sample of queries."""
        sample_df = sample_rows(
            requests.withColumn("_lot", xxhash64(*keys)), "_lot", _PROBE_SAMPLE_ROWS
        ).drop("_lot")
        routed_df = checkpoint(self._at_home(checkpoint(sample_df), keys, 0.0))
        probes_df = routed_df.select(
            *keys, "point", "radius", posexplode("route").alias("_stop", "cell")
        )
        matches_df = routed_df.unionByName(
            self._meet(probes_df, [*keys, "_stop"], 0.0), True
        )
        with_probe_count = expr(
            "transform(neighbours, neighbour -> struct(neighbour, nvl(_stop + 1, 0) AS probes))"
        )
        nearest_df = (
            matches_df.withColumn("neighbours", with_probe_count)
            .groupBy(*keys)
            .agg(self._nearest_found())
        )
        return (
            nearest_df.agg(
                ceil(percentile(array_max("neighbours.probes"), PROBE_COVERAGE))
            ).first()[0]
            or 0
        )

    def _meet(
        self,
        requests: DataFrame,
        keys: Sequence[str],
        slack: float,
        passthrough_cols: Sequence[str] = (),
        keep_unmatched: bool = True,
        with_reach: bool = False,
    ) -> DataFrame:
        """Co-partition each block of queries with a replica of its cell's candidates, and search each partition.

        `with_reach` adds `_reached`, the cells within the updated radius. Computing it in a separate UDF in the
        same stage would need a second Python worker on every core.
        """
        query_counts = _count_rows_by_value(
            requests, "cell", self.cells.first_cell[-1] + 1 if self.cells else 1
        )
        total = int(query_counts.sum())
        task_shares = (
            query_counts
            / max(total, 1)
            * choose_partition_count(requests.sparkSession, total, *BLOCK_ROW_BOUNDS)
        )
        blocks = np.maximum(np.rint(task_shares), query_counts > 0).astype(np.int64)
        first_task, block_count = (
            integers(per_cell)[col("cell")]
            for per_cell in (blocks.cumsum() - blocks, blocks)
        )

        query_task = first_task + pmod(F.hash(*keys), block_count)
        replica_tasks = explode(
            when(block_count > 0, sequence(first_task, first_task + block_count - 1))
        )

        candidate_cols = self.candidates.drop("cell").columns
        prefixed_cols = (
            col(name).alias(f"_candidate_{name}") for name in candidate_cols
        )
        queries_df = requests.withColumn("_task", query_task)
        replicated_df = self.candidates.select(
            *prefixed_cols, replica_tasks.alias("_task")
        )
        partitioned_df = queries_df.unionByName(replicated_df, True).repartitionById(
            max(int(blocks.sum()), 1), "_task"
        )

        base_schema = requests.select(*keys, *passthrough_cols).schema
        names = base_schema.names
        k = self.k
        space = self.space
        sort_keys = [
            (name, "ascending") for name in names if name not in passthrough_cols
        ]
        find_reachable_cells = self.cells.in_reach if with_reach else None

        def search_partition(batches: Batches) -> Batches:
            tables = _split_queries_and_candidates(batches, candidate_cols)
            if not (block := tables.pop("requests", None)):
                return
            # Approximate pruning depends on row order, which is nondeterministic after a shuffle, so sort first.
            order = (
                pc.sort_indices(block, sort_keys).to_numpy()
                if slack
                else np.arange(len(block))
            )
            for chunk, neighbours in _match_block(
                block, order, tables.pop("candidates"), k, space, slack
            ):
                result = chunk.select(names).append_column("neighbours", neighbours)
                if find_reachable_cells:
                    result = result.append_column(
                        "_reached",
                        find_reachable_cells(
                            chunk["point"], _kth_neighbour_distance(neighbours, k)
                        ),
                    )
                if not keep_unmatched:
                    result = result.filter(
                        pc.greater(pc.list_value_length(neighbours), 0)
                    )
                yield from result.to_batches()

        schema = StructType(
            [
                *base_schema.fields,
                StructField("neighbours", ArrayType(from_arrow_type(_NEIGHBOUR_TYPE))),
            ]
        )
        if with_reach:
            schema.add("_reached", ArrayType(IntegerType()))
        # mapInArrow streams each chunk's results; a cogroup would buffer the cell's rows and all results until the end.
        return partitioned_df.drop("_task").mapInArrow(search_partition, schema)


def _split_queries_and_candidates(
    batches: Batches, candidate_cols: Sequence[str]
) -> dict[str, pa.Table]:
    """Split a partition into two tables: queries (non-null radius) and candidates (with `candidate_cols`)."""
    batches_by_side = {"requests": [], "candidates": []}
    for batch in batches:
        batches_by_side["requests"].append(batch.filter(batch["radius"].is_valid()))
        candidates = batch.select(
            [f"_candidate_{name}" for name in candidate_cols]
        ).filter(batch["radius"].is_null())
        batches_by_side["candidates"].append(
            pa.record_batch(candidates.columns, names=candidate_cols)
        )
    return {
        side: pa.Table.from_batches(side_batches)
        for side, side_batches in batches_by_side.items()
        if side_batches
    }


def _fit_regions(
    candidates: DataFrame, space: Space, num_regions: int
) -> tuple[Space, Regions]:
    """Fit the top-level splits on one bounded sample. If more regions are needed, fit subtrees on per-region samples."""
    size = candidates.count()
    num_coarse = min(num_regions, REGIONS_PER_SAMPLE)
    sample_df = sample_rows(
        candidates,
        "id",
        max(num_coarse * _SAMPLE_ROWS_PER_REGION, _MIN_SAMPLE_ROWS),
        among=size,
    )
    points, _ = _deduplicate_rows(
        list_array_to_matrix(sample_df.select("point").toArrow()["point"])
    )
    space = space.aligned_with(points)
    regions = Regions.fit(space.project(points), 4 * len(points) // (3 * num_coarse))
    if num_coarse == num_regions:
        return space, regions
    sample_modulus = max(1, size // (num_regions * _SAMPLE_ROWS_PER_REGION))

    def fit_subtree(rows: pa.Table) -> pa.Table:
        subtree = Regions.fit(
            _project_points(space, rows.sort_by("id")["point"]),
            4 * size // (3 * num_regions * sample_modulus),
        )
        return pa.table(
            {"region": rows["region"][:1], "finer": [cloudpickle.dumps(subtree)]}
        )

    region_samples_df = candidates.filter(
        xxhash64("id") % sample_modulus == 0
    ).withColumn("region", _assign_region(space, regions))
    subtrees_df = region_samples_df.groupBy("region").applyInArrow(
        fit_subtree, "region int, finer binary"
    )
    return space, regions.grafted(
        {
            region: cloudpickle.loads(pickled)
            for region, pickled in subtrees_df.collect()
        }
    )


def _assign_region(space: Space, regions: Regions) -> Column:
    return arrow_udf(
        lambda point: pa.array(regions.locate(_project_points(space, point))), "int"
    )("point")


def _missing_mask() -> Column:
    return transform("point", lambda coordinate: isnan(coordinate))


def _limit_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k smallest ids in each group of duplicate candidates, as the rest can never be among the k nearest."""
    value_cols = [name for name in candidates.columns if name != "id"]
    window = Window.partitionBy(xxhash64(*value_cols), *value_cols).orderBy("id")
    return (
        candidates.withColumn("_copy", row_number().over(window))
        .filter(col("_copy") <= k)
        .drop("_copy")
    )


def _count_rows_by_value(df: DataFrame, column: str, num_values: int) -> np.ndarray:
    """Count the rows for each value of `column` from 0 to `num_values` - 1."""
    counts = np.zeros(num_values, dtype=np.int64)
    for value, count in df.groupBy(column).count().collect():
        counts[value] = count
    return counts


def _project_points(space: Space, point: pa.Array) -> np.ndarray:
    return space.project(list_array_to_matrix(point, space.width))


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and the inverse indices. Rows are compared bitwise so that NaNs match."""
    row_bytes = (
        np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    )
    _, first_idx, inverse = np.unique(row_bytes, return_index=True, return_inverse=True)
    return rows[first_idx], inverse


def _match_block(
    block: pa.Table,
    order: np.ndarray,
    candidates: pa.Table,
    k: int,
    space: Space,
    slack: float,
) -> Iterator[tuple[pa.Table, pa.ListArray]]:
    """Yield chunks of each pool's queries, taken in `order`, with their neighbours in one cell.

    Duplicate queries within a chunk are searched only once.
    """
    if not len(candidates) or not len(block):
        yield block, pa.array([[]] * len(block), pa.list_(_NEIGHBOUR_TYPE))
        return
    ids = candidates["id"].to_numpy()
    candidate_order = np.argsort(ids, kind="stable") if slack else np.arange(len(ids))
    ids = ids[candidate_order]
    points = _to_ordered_matrix(candidate_order, candidates["point"])
    values = (
        _to_ordered_matrix(candidate_order, candidates["offers"])
        if "offers" in candidates.column_names
        else points
    )
    del candidates
    pa.default_memory_pool().release_unused()
    cell = Cell.of(ids, points, space)
    for pool, pool_idx in group_indices_by_value(
        block["pool"].to_numpy()[order]
    ).items():
        for rows in np.array_split(order[pool_idx], -(-len(pool_idx) // _CHUNK_ROWS)):
            chunk = _take_rows(block, rows)
            queries = np.column_stack(
                [chunk["radius"].to_numpy(), list_array_to_matrix(chunk["point"])]
            )
            unique_queries, inverse = _deduplicate_rows(queries)
            radius = unique_queries[:, 0]
            query_points = np.ascontiguousarray(unique_queries[:, 1:])
            matches = cell.nearest(
                query_points, radius, ~np.isnan(values[:, pool]), k, slack
            )
            yield chunk, _build_neighbour_lists(
                matches, query_points, ids, points, values[:, pool]
            ).take(inverse)


def _to_ordered_matrix(order: np.ndarray, arrays: pa.ChunkedArray) -> np.ndarray:
    """Return `list_array_to_matrix(arrays)[order]` with a single copy. `order` must be a permutation of all rows."""
    matrix = np.empty((len(arrays), len(arrays[0])))
    inverse_order = np.argsort(order)
    start = 0
    for batch in arrays.chunks:
        matrix[inverse_order[start : start + len(batch)]] = list_array_to_matrix(
            batch, matrix.shape[1]
        )
        start += len(batch)
    return matrix


def _take_rows(table: pa.Table, rows: np.ndarray) -> pa.Table:
    """Return `table.take(rows)` for distinct indices, without first concatenating all batches into a full copy."""
    mask = np.zeros(len(table), bool)
    mask[rows] = True
    return table.filter(mask).take(np.argsort(np.argsort(rows)))


def _kth_neighbour_distance(neighbours: pa.ListArray, k: int) -> pa.Array:
    """Return the distance to each query's k-th neighbour, or infinity if it has fewer than k."""
    offsets = neighbours.offsets.to_numpy()
    radius = np.full(len(neighbours), np.inf)
    has_k = np.diff(offsets) == k
    radius[has_k] = neighbours.values.field("distance").to_numpy()[
        offsets[1:][has_k] - 1
    ]
    return pa.array(radius)


def _build_neighbour_lists(
    matches: Matches,
    requests: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    values: np.ndarray,
) -> pa.ListArray:
    shared_mask = (
        np.isfinite(requests)[matches.request] & np.isfinite(points)[matches.candidate]
    )
    fields = [
        matches.distance,
        ids[matches.candidate],
        values[matches.candidate],
        shared_mask.sum(axis=1, dtype=np.int32),
    ]
    return as_lists(
        matches.request,
        pa.StructArray.from_arrays(fields, fields=list(_NEIGHBOUR_TYPE)),
        len(requests),
    )
