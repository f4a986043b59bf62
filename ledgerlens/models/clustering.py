"""MLlib k-means that keeps the best of several initialisations, each fitted on the full dataset."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    sqrt,
)

from ledgerlens.errors import ConvergenceWarning
from ledgerlens.functions.names import quote_identifier, quote_identifiers
from ledgerlens.models.training import repartition_deterministically
from ledgerlens.operators.rows import SEED
from ledgerlens.workspace import create_local_df, run_concurrently


@dataclass(frozen=True)
class ClusteringResult:
    """`members` has the key, `cluster_id` and `distance`; `centres` has `cluster_id`, `size` and the feature means."""

    members: DataFrame
    centres: DataFrame


def k_means(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    n_init: int = 4,
    max_iter: int = 300,
    seed: int = SEED,
) -> ClusteringResult:
    """Group the rows into k non-empty clusters, or fewer if there are fewer than k distinct points.

    Features must have no missing values. Cluster IDs are ordered by the mean of the first feature, and distances
    are measured to the cluster mean. Emits a `ConvergenceWarning` if the best run reaches `max_iter` iterations.
    """
    feature_cols = quote_identifiers(features)
    n_rows = df.count()
    features_df = repartition_deterministically(
        df.select(quote_identifier(key), *feature_cols), key, n_rows
    )
    centres = (
        _fit_best_centres(
            features_df, feature_cols, k, range(seed, seed + n_init), max_iter
        )
        if n_rows
        else []
    )
    distances = _squared_distances(feature_cols, centres)
    assigned_df = features_df.withColumn(
        "_own", array_position(distances, array_min(distances))
    )
    cluster_stats = sorted(
        assigned_df.groupBy("_own").agg(count("*"), *map(avg, feature_cols)).collect(),
        key=lambda row: row[2:],
    )

    cluster_rank = array_position(
        lit([row[0] for row in cluster_stats]).cast("array<bigint>"), col("_own")
    ).cast("int")
    distance = sqrt(
        element_at(
            _squared_distances(feature_cols, [row[2:] for row in cluster_stats]),
            cluster_rank,
        )
    )
    members_df = assigned_df.select(
        quote_identifier(key),
        (cluster_rank - 1).alias("cluster_id"),
        distance.alias("distance"),
    )
    schema = ", ".join(
        ["cluster_id int", "size bigint", *(f"{name} double" for name in feature_cols)]
    )
    return ClusteringResult(
        members_df,
        create_local_df(
            df.sparkSession,
            [(i, *row[1:]) for i, row in enumerate(cluster_stats)],
            schema,
        ),
    )


def _fit_best_centres(
    df: DataFrame, feature_cols: Sequence[str], k: int, seeds: range, max_iter: int
) -> list[list[float]]:
    vectors_df = df.select(array_to_vector(array(*feature_cols)).alias("features"))
    estimators = [
        KMeans(k=k, seed=seed, initSteps=k, maxIter=max_iter) for seed in seeds
    ]
    models = run_concurrently(
        df.sparkSession,
        *(partial(estimator.fit, vectors_df) for estimator in estimators),
    )
    # Compare costs as float32 so that rounding error does not break ties between runs that reach the same optimum.
    best_model = min(
        models,
        key=lambda m: (
            -np.count_nonzero(m.summary.clusterSizes),
            np.float32(m.summary.trainingCost),
        ),
    )
    if best_model.summary.numIter >= max_iter:
        warnings.warn(
            f"K-means had not come to rest after {max_iter} passes",
            ConvergenceWarning,
            stacklevel=3,
        )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _squared_distances(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    def squared_distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(feature_cols, centre)
        )

    return expr(
        f"cast(array({', '.join(map(squared_distance_sql, centres))}) AS array<double>)"
    )
