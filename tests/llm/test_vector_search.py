import numpy as np
import pandas as pd
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.pruned_graph import PrunedGraph
from ledgerlens.workspace import create_local_df
from tests.llm.samples import with_conflicting_columns


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def recall(results: pd.DataFrame, vectors: np.ndarray) -> float:
    """Validate the scores and ranks, then return mean recall@5. IDs are row indices into `vectors`."""
    unit_vectors, recalls = l2_normalise(vectors), []
    for query_id, neighbours in results.groupby("query_id"):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        np.testing.assert_allclose(
            neighbours.score, scores[neighbours.vec_id], rtol=0, atol=1e-14
        )
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        scores[query_id] = -2
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:5], neighbours.vec_id).mean()
        )
    return np.mean(recalls)


@pytest.mark.parametrize("spread", [1e6, 0.05], ids=["uniform", "tight clusters"])
def test_narrow_beam_search_achieves_high_recall_with_few_expansions(spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))[rng.integers(0, 40, 3100)]
    points = l2_normalise(centres + spread * rng.normal(size=(3100, 24))).astype(
        np.float32
    )
    graph = PrunedGraph.build(points[100:], 24, 48, 1.2)
    beams, expanded_nodes = graph.search(points[:100], 48)
    ground_truth = np.argsort(-points[:100] @ graph.points.T, axis=1)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected_ids, beam[:5]).mean()
                for expected_ids, beam in zip(ground_truth, beams)
            ]
        )
        >= 0.95
    )
    assert (expanded_nodes >= 0).sum(axis=1).mean() < 80


def test_pruning_prefers_diverse_neighbour_over_closer_redundant_one():
    angles = np.radians([0, 10, 11, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    graph = PrunedGraph(points, np.full((4, 3), -1), np.array([0]))
    assert graph.prune(np.array([0]), np.array([[1, 2, 3]]), 1.2).tolist() == [
        [3, 1, -1]
    ]
