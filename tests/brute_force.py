"""Brute-force reference implementations of the algorithms, for small test inputs."""

import numpy as np


def nearest(
    query, points, ids, eligible_mask, k=5, scales=1.0
) -> list[tuple[float, int]]:
    """Return the k nearest eligible points as (distance, id), skipping those that share no non-NaN feature with the query."""
    neighbours = []
    for point, point_id in zip(points[eligible_mask], ids[eligible_mask]):
        squared_diffs = [
            diff * diff for diff in (query - point) / scales if not np.isnan(diff)
        ]
        if squared_diffs:
            neighbours.append(
                (
                    float(
                        np.sqrt(
                            len(query)
                            / len(squared_diffs)
                            * np.cumsum(squared_diffs)[-1]
                        )
                    ),
                    int(point_id),
                )
            )
    return sorted(neighbours)[:k]


def knn_vote_score(query, points, ids, labels) -> float:
    neighbours = nearest(query, points, ids, np.ones(len(ids), dtype=bool))
    distances = np.array([distance for distance, _ in neighbours])
    weights = 1.0 * (distances == 0) if distances[0] == 0 else 1 / distances
    votes = np.array([labels[ids == point_id][0] for _, point_id in neighbours])
    return np.cumsum(weights * votes)[-1] / np.cumsum(weights)[-1]


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def average_precision(labels, scores) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def fit_isotonic(scores, labels):
    """Fit isotonic regression with the max-min formula and return the calibration function."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.r_[0, np.bincount(knot_indices, weights).cumsum()]
        for weights in (None, labels)
    )
    with np.errstate(invalid="ignore"):
        positive_rates = (cum_positives[None, 1:] - cum_positives[:-1, None]) / (
            cum_counts[None, 1:] - cum_counts[:-1, None]
        )
    fitted_values = [
        positive_rates[: i + 1, i:].min(axis=1).max() for i in range(len(knots))
    ]
    return lambda x: np.interp(x, knots, fitted_values)


def balanced_sample_weights(labels):
    return len(labels) / (2 * np.bincount(labels))[labels]


def fit_logistic(features, labels, inverse_reg_strength=0.1):
    """Fit class-balanced, L2-regularised logistic regression by damped Newton steps and return its decision function."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = inverse_reg_strength * balanced_sample_weights(labels)
    penalty, coef = np.diag([1.0] * features.shape[1] + [0.0]), np.zeros(
        design_matrix.shape[1]
    )
    for _ in range(120):
        prob = sigmoid(design_matrix @ coef)
        hessian = (
            penalty + (design_matrix.T * (weights * prob * (1 - prob))) @ design_matrix
        )
        coef -= 0.4 * np.linalg.solve(
            hessian, penalty @ coef + design_matrix.T @ (weights * (prob - labels))
        )
    return lambda x: (x * coef[:-1]).sum(axis=1) + coef[-1]


def fit_kernel_svm(features, labels):
    """Fit an exact class-balanced RBF SVM by SMO on the maximal violating pair and return its decision function."""
    gamma = 1 / (features.shape[1] * features.var())

    def rbf_kernel(samples):
        return np.exp(
            -gamma
            * np.array([((features - sample) ** 2).sum(axis=1) for sample in samples])
        )

    signed_labels = 2.0 * labels - 1
    gram = rbf_kernel(features)
    lower = np.minimum(0, signed_labels * balanced_sample_weights(labels))
    upper = np.maximum(0, signed_labels * balanced_sample_weights(labels))
    dual_coef, gradient = np.zeros(len(features)), signed_labels.copy()
    while True:
        i, j = (
            np.where(dual_coef < upper, gradient, -np.inf).argmax(),
            np.where(dual_coef > lower, gradient, np.inf).argmin(),
        )
        if gradient[i] - gradient[j] < 1e-4:
            return lambda x: rbf_kernel(x) @ dual_coef + (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * gram[i, j], 1e-12)
        step = min(upper[i] - dual_coef[i], dual_coef[j] - lower[j], unclipped_step)
        dual_coef[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))
