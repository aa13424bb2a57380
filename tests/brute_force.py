"""Naive single-machine reference implementations that the jobs are tested against."""

import numpy as np
import pandas as pd

from tests.support import read_pandas_table


def load_samples(data_dir: str, dataset: str) -> pd.DataFrame:
    samples = read_pandas_table(data_dir, "matrix_samples")
    return (
        samples[samples.dataset == dataset]
        .sort_values("sample_id")
        .set_index("sample_id", drop=False)
        .rename_axis(None)
    )


def standardize(values: np.ndarray, training: np.ndarray | None = None) -> np.ndarray:
    training = values if training is None else training
    return (values - training.mean(axis=0)) / np.where(
        np.ptp(training, axis=0) > 0, training.std(axis=0), 1
    )


def encode(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric_cols, categorical_cols
) -> np.ndarray:
    """Impute with the training median or mode, standardize numerics and one-hot encode the sorted training levels."""
    columns = []
    for name in numeric_cols:
        fill_value = train_df[name].median() if train_df[name].notna().any() else 0
        imputed = [
            split[name].astype(float).fillna(fill_value).to_numpy()
            for split in (df, train_df)
        ]
        columns.append(standardize(*imputed))
    for name in categorical_cols:
        levels = sorted(train_df[name].dropna().unique())
        imputed = df[name].fillna(min(train_df[name].mode(), default=""))
        columns += [(imputed == level).to_numpy(float) for level in levels]
    return np.column_stack(columns)


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(others - point, axis=1) for point in points])


def nearest_neighbours(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's k nearest candidates, breaking ties by lowest index."""
    distances = pairwise_distances(points, candidates)
    indices = np.argsort(np.square(distances).round(9), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def vote(labels: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(row).argmax() for row in labels.astype(int)])


def silhouette_scores(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    scores = []
    for point, cluster in zip(points, clusters):
        distances, cluster_size = np.linalg.norm(points - point, axis=1), np.sum(
            clusters == cluster
        )
        intra_dist = distances[clusters == cluster].sum() / max(cluster_size - 1, 1)
        inter_dist = min(
            distances[clusters == other].mean()
            for other in np.unique(clusters)
            if other != cluster
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if cluster_size > 1 and max(intra_dist, inter_dist) > 0
            else 0.0
        )
    return np.array(scores)


def average_precision(targets, scores) -> float:
    targets, scores = np.asarray(targets), np.asarray(scores)
    return float(
        np.mean(
            [targets[scores >= score].mean() for score in scores[targets == 1]] or [0]
        )
    )


def roc_auc(targets, scores) -> float:
    targets, scores = np.asarray(targets), np.asarray(scores)
    return (
        float(
            np.mean(
                [
                    np.sign(score - scores[targets == 0]).mean()
                    for score in scores[targets == 1]
                ]
            )
            + 1
        )
        / 2
    )


def macro_f1(actual, predicted) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    class_masks = [
        (actual == label, predicted == label) for label in {*actual, *predicted}
    ]
    return float(
        np.mean(
            [
                2 * np.sum(true_mask & pred_mask) / (true_mask.sum() + pred_mask.sum())
                for true_mask, pred_mask in class_masks
            ]
        )
    )


def polynomial(values: np.ndarray) -> np.ndarray:
    first, second = np.triu_indices(values.shape[1])
    return np.hstack([values, values[:, first] * values[:, second]])


def fit_ridge(training: np.ndarray, targets: np.ndarray, alpha: float) -> np.ndarray:
    """Return standardized ridge coefficients, solving least squares on data augmented with L2 penalty rows."""
    augmented = np.vstack(
        [standardize(training), np.sqrt(alpha) * np.eye(training.shape[1])]
    )
    return np.linalg.lstsq(
        augmented, np.append(targets - targets.mean(), np.zeros(training.shape[1]))
    )[0]


def balanced_logistic_scores(
    training: np.ndarray, targets: np.ndarray, queries: np.ndarray, c: float
) -> np.ndarray:
    """Fit a class-weighted logistic regression by preconditioned gradient descent and score the queries."""
    training, queries = (
        np.column_stack([split, np.ones(len(split))]) for split in (training, queries)
    )
    sample_weights = len(targets) / (2 * np.bincount(targets)[targets])
    penalty = np.diag([1.0] * (training.shape[1] - 1) + [0.0])
    weights = np.zeros(training.shape[1])
    preconditioner = np.linalg.inv(
        c * (training.T * sample_weights) @ training / 4 + penalty
    )
    for _ in range(500):
        errors = 1 / (1 + np.exp(-training @ weights)) - targets
        weights -= preconditioner @ (
            c * training.T @ (sample_weights * errors) + penalty @ weights
        )
    return 1 / (1 + np.exp(-queries @ weights))


def principal_directions(standardized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    signs = [
        np.sign(component[np.abs(component).argmax()]) for component in components[:2]
    ]
    return components[:2].T * signs, singular_values[:2] ** 2 / np.sum(
        singular_values**2
    )


def predict_tree_probabilities(
    values,
    labels,
    queries,
    max_depth,
    max_features=None,
    rng=None,
    gains=None,
    min_leaf=1,
) -> np.ndarray:
    """Predict class probabilities for the queries with a greedy Gini decision tree that evaluates every threshold.

    ``labels`` is one-hot encoded and multiplied by each row's sample weight.
    """

    def impurity(counts: np.ndarray) -> np.ndarray:
        return counts.sum(axis=-1) - (counts**2).sum(axis=-1) / counts.sum(axis=-1)

    class_totals = labels.sum(axis=0)
    best_split = None
    if max_depth and np.count_nonzero(class_totals) > 1 and len(values) >= 2 * min_leaf:
        for feature in (
            rng.permutation(values.shape[1])[:max_features]
            if max_features
            else range(values.shape[1])
        ):
            order = values[:, feature].argsort()
            sorted_values = values[order, feature]
            left_totals = labels[order].cumsum(axis=0)[:-1]
            costs = np.where(
                sorted_values[1:] > sorted_values[:-1],
                impurity(left_totals) + impurity(class_totals - left_totals),
                np.inf,
            )
            costs[: min_leaf - 1] = costs[len(values) - min_leaf :] = np.inf
            if costs.min() < (best_split[0] if best_split else np.inf):
                best_split = (
                    costs.min(),
                    feature,
                    sorted_values[costs.argmin() : costs.argmin() + 2].mean(),
                )
    probabilities = np.tile(class_totals / class_totals.sum(), (len(queries), 1))
    if best_split:
        cost, feature, threshold = best_split
        if gains is not None:
            gains[feature] += impurity(class_totals) - cost
        for compare in (np.less_equal, np.greater):
            train_mask = compare(values[:, feature], threshold)
            query_mask = compare(queries[:, feature], threshold)
            probabilities[query_mask] = predict_tree_probabilities(
                values[train_mask],
                labels[train_mask],
                queries[query_mask],
                max_depth - 1,
                max_features,
                rng,
                gains,
                min_leaf,
            )
    return probabilities
