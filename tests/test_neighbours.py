import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.functions.arrays import matrix_to_list_array
from ledgerlens.operators.neighbours import NeighbourIndex, join
from ledgerlens.operators.neighbours.cell import Cell
from ledgerlens.operators.neighbours.regions import Regions, Space
from ledgerlens.plans import neighbours
from ledgerlens.workspace import create_local_df
from tests import brute_force


def make_points(kind: str, num_points: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(num_points, 4))
    if kind == "lattice":
        return rng.integers(0, 4, size=(num_points, 4)).astype(float)
    if kind == "far clusters":
        return points * 1e-3 + rng.integers(0, 3, size=(num_points, 1)) * 1e11
    if kind == "wide range":
        return points * 10.0 ** rng.integers(-30, 60, size=(num_points, 1))
    points[: num_points // 3] = points[0]
    if kind == "near-copies":
        points += 1e-10 * rng.normal(size=(num_points, 4))
    if kind == "gaps and copies":
        points *= [1e11, 1e9, 1, 0.01]
        points[num_points // 4 :][
            rng.random((num_points - num_points // 4, 4)) < 0.25
        ] = np.nan
        points[-1] = np.nan
    return points


@pytest.mark.parametrize(
    "kind",
    [
        "copies",
        "near-copies",
        "gaps and copies",
        "lattice",
        "far clusters",
        "wide range",
    ],
)
def test_cell_search_matches_brute_force(kind):
    points = make_points(kind, 1500)
    ids = np.random.default_rng(6).permutation(1500)
    eligible = np.arange(1500) % 7 > 0
    scales = np.array([3.0, 1, 0.7, 1])
    queries = points[9::10]
    cell = Cell.of(ids, points, Space(scales, complete=not np.isnan(points).any()))
    matches = cell.nearest(queries, np.full(len(queries), np.inf), eligible, 5, 0.0)
    for query_idx, query in enumerate(queries):
        mask = matches.request == query_idx
        expected = brute_force.nearest(query, points, ids, eligible, scales=scales)
        assert (
            list(zip(matches.distance[mask], ids[matches.candidate[mask]])) == expected
        )


def test_large_radius_does_not_compute_all_pairwise_distances(monkeypatch):
    points = np.random.default_rng(16).normal(size=(20_000, 2)) * [25, 1]
    computed = []
    original_distances = Space.distances
    monkeypatch.setattr(
        Space,
        "distances",
        lambda *args: computed.append(original_distances(*args)) or computed[-1],
    )
    cell = Cell.of(np.arange(20_000), points, Space(np.ones(2), complete=False))
    cell.nearest(points[:100], np.full(100, 1e8), np.ones(20_000, dtype=bool), 5, 0.0)
    assert sum(map(len, computed)) < 100 * 50


def test_matches_are_sorted_once_regardless_of_radius_updates(monkeypatch):
    points = np.random.default_rng(21).normal(size=(8000, 8))
    ids = np.arange(8000)
    eligible = np.ones(8000, bool)
    sort_calls, original_best = [], Cell._best
    monkeypatch.setattr(
        Cell, "_best", lambda *args: sort_calls.append(1) or original_best(*args)
    )
    matches = Cell.of(ids, points, Space(np.ones(8), True)).nearest(
        points[:200], np.full(200, np.inf), eligible, 5, 0.0
    )
    assert len(sort_calls) == 1
    expected = [
        match
        for point in points[:200]
        for match in brute_force.nearest(point, points, ids, eligible)
    ]
    assert list(zip(matches.distance, matches.candidate)) == expected


def test_match_block_yields_chunks_without_copying_full_table(monkeypatch):
    monkeypatch.setattr(join, "_CHUNK_ROWS", 500)
    points = np.random.default_rng(19).normal(size=(10_000, 4))
    ids = np.random.default_rng(6).permutation(10_000)
    columns = {
        "id": ids,
        "point": matrix_to_list_array(points),
        "pool": ids % 2,
        "radius": np.full(10_000, np.inf),
    }
    table = pa.Table.from_batches(pa.table(columns).to_batches(700))
    baseline_bytes = pa.total_allocated_bytes()
    result_ids = []
    for chunk, matches in join._match_block(
        table, np.argsort(ids), table, 5, Space(np.ones(4), True), 0.5
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < points.nbytes
        assert [nearest[0]["id"] for nearest in matches.to_pylist()] == chunk[
            "id"
        ].to_pylist()
        result_ids += chunk["id"].to_pylist()
    assert result_ids == [*range(0, 10_000, 2), *range(1, 10_000, 2)]


def test_search_task_releases_candidate_and_output_batch_memory(spark, monkeypatch):
    monkeypatch.setattr(join, "_CHUNK_ROWS", 500)
    points = np.random.default_rng(22).normal(size=(20_000, 4))
    captured_calls = []
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(20_000), "point": matrix_to_list_array(points)})
    )
    monkeypatch.setattr(
        type(points_df),
        "mapInArrow",
        lambda df, func, _: captured_calls.append((func, df.toArrow())),
    )
    NeighbourIndex.build(points_df, [1.0] * 4).search(
        points_df.filter("id < 10000").selectExpr("*", "0 AS pool")
    )
    ((map_fn, input_table),) = captured_calls
    shuffled_batches = input_table.take(
        np.random.default_rng(23).permutation(len(input_table))
    ).to_batches(3000)
    baseline_bytes = pa.total_allocated_bytes()
    result_ids = []
    for batch in map_fn(iter(shuffled_batches)):
        assert pa.total_allocated_bytes() - baseline_bytes < 1.5 * points.nbytes
        assert [
            nearest[0]["id"] for nearest in batch["neighbours"].to_pylist()
        ] == batch["id"].to_pylist()
        result_ids += batch["id"].to_pylist()
    assert sorted(result_ids) == list(range(10_000))


def test_routing_across_many_cells_has_bounded_peak_memory():
    cell_centres = np.arange(256.0)[:, None]
    num_queries = 10_000
    regions = Regions.fit(cell_centres, 1)
    bounding_boxes = np.full((regions.count, 2, 1), np.nan)
    bounding_boxes[regions.locate(cell_centres)] = cell_centres[:, None]
    cell_offsets = np.r_[0, np.isfinite(bounding_boxes[:, 0, 0]).cumsum()]
    cell_map = join._CellMap(
        Space(np.ones(1), False), regions, cell_offsets, bounding_boxes
    )
    rng = np.random.default_rng(24)
    points = rng.uniform(0, 255, (num_queries, 1))
    radii = rng.choice([0.1, 30, np.inf], num_queries, p=[0.1, 0.1, 0.8])
    tracemalloc.start()
    try:
        routes = cell_map.in_reach(matrix_to_list_array(points), pa.array(radii))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for route, distances, radius in zip(
        routes, np.abs(points - cell_centres.T), radii, strict=True
    ):
        assert np.array_equal(
            route.values, np.argsort(distances)[: (distances <= radius).sum()]
        )
    assert peak_bytes < 20 << 20


def test_query_fanout_grows_sublinearly_with_cell_count(spark, monkeypatch):
    request_counts = []
    original_meet = NeighbourIndex._meet
    cell_counts = []
    fanouts = []

    def count_requests(index, requests, *args, **kwargs):
        request_counts.append(requests.count())
        return original_meet(index, requests, *args, **kwargs)

    monkeypatch.setattr(join, "CELL_ROWS", (250, 250))
    monkeypatch.setattr(NeighbourIndex, "_meet", count_requests)
    for num_points in (4_000, 40_000):
        points = np.random.default_rng(18).normal(size=(num_points, 4))
        points_df = create_local_df(
            spark, enumerate(points.tolist()), "id bigint, point array<double>"
        )
        index = NeighbourIndex.build(points_df, [1.0] * 4, complete=True)
        assert (
            index.search(points_df.selectExpr("*", "0 AS pool"))
            .filter("size(neighbours) = 5")
            .count()
            == num_points
        )
        cell_counts.append(index.cells.first_cell[-1])
        fanouts.append(sum(request_counts) / num_points)
        request_counts.clear()
    assert (
        cell_counts[1] >= 8 * cell_counts[0]
        and fanouts[1] <= 1.5 * fanouts[0]
        and fanouts[1] <= 0.04 * cell_counts[1]
    )
