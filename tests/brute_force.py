"""Brute-force reference implementations for results that SQL cannot express. Suitable only for small datasets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from cohortlab.plans import preparation_sql
from cohortlab.plans.common_sql import CATALOGUE, NEW_SCORES, TRAINING, UNLABELED
from tests.comparison import run_sql


def table(statement: str, folder: str) -> pd.DataFrame:
    """Run a SQL statement and return the result as a pandas DataFrame."""
    return run_sql(statement, folder).to_pandas()


def scores(folder: str) -> pd.DataFrame:
    """Return cluster scores with one row per patient and label, one column per cluster, and NaN for missing scores."""
    df = table(preparation_sql.CLUSTER_SCORES, folder)
    return df.set_index(["patient_id", "label", "cluster_id"]).score.unstack()


def unlabeled_scores(folder: str) -> pd.DataFrame:
    """Return cluster scores with one row per unlabeled patient and one column per cluster."""
    df = table(
        f"WITH {UNLABELED}, {CATALOGUE}, {NEW_SCORES} SELECT * FROM new_scores", folder
    )
    return df.set_index(["patient_id", "cluster_id"]).score.unstack()


def examples(folder: str) -> pd.DataFrame:
    """Return the feature matrix of the valid training lines, indexed by file, line number, text, fold and label."""
    df = table(
        f"WITH {TRAINING} SELECT * FROM features JOIN training_lines USING (source_file, line_no)",
        folder,
    )
    df = df.set_index(
        ["source_file", "line_no", "line_text", "fold", "label", "feature_no"]
    )
    return df.feature_value.unstack()


def gene_sets(folder: str) -> dict[str, set[str]]:
    """Return the distinct genes of each cluster."""
    return (
        table(preparation_sql.CLUSTER_MEMBERSHIP, folder)
        .groupby("cluster_id")
        .gene_id.agg(set)
        .to_dict()
    )


def slots(folder: str, selection: str = "main.csv") -> list[str]:
    """Return the cluster ids of a selection file in slot order."""
    df = table(preparation_sql.SELECTED_CLUSTER_GENES, folder)
    return list(df[df.selection_file == selection].sort_values("slot").cluster_id)


def index_level(df: pd.DataFrame, name: str) -> np.ndarray:
    """Return the values of one index level as an array."""
    return df.index.get_level_values(name).to_numpy()


def assign_folds(texts: Sequence[str]) -> np.ndarray:
    """Assign each text to one of three folds by its hash."""
    return np.array(
        [
            int(hashlib.md5(f"42:{text}".encode()).hexdigest()[:8], 16) % 3
            for text in texts
        ]
    )


def sort_cluster_ids(cluster_ids: Sequence[str]) -> list[str]:
    """Sort cluster ids numerically, breaking ties lexicographically."""
    return sorted(sorted(cluster_ids), key=int)


def t_scores(df: pd.DataFrame, labels: np.ndarray | None = None) -> pd.Series:
    """Compute the t-score of each column, omitting columns where it is undefined."""
    labels = index_level(df, "label") if labels is None else labels
    cases, controls = df[labels == 1], df[labels == 0]
    std_error = np.sqrt(
        cases.var(ddof=0) / cases.count() + controls.var(ddof=0) / controls.count()
    )
    return ((cases.mean() - controls.mean()) / std_error)[std_error >= 1e-9]


def ranking(df: pd.DataFrame) -> list[str]:
    """Rank the clusters that have a t-score by descending absolute t-score."""
    abs_t_scores = t_scores(df).abs().round(9)
    return sorted(
        sort_cluster_ids(abs_t_scores.index),
        key=lambda cluster_id: -abs_t_scores[cluster_id],
    )


def standardize(df: pd.DataFrame) -> pd.DataFrame:
    """Scale each column to zero mean and unit variance. Missing values and constant columns become 0."""
    stddevs = df.std(ddof=0)
    return ((df - df.mean()) / stddevs.where(stddevs >= 1e-9)).fillna(0.0)


def boosted_predictions(
    train: pd.DataFrame, test: pd.DataFrame, n_trees: int
) -> pd.Series:
    """Predict ``test`` with independently fitted gradient-boosted trees: log loss, depth 3, step size 0.1, 32 bins."""
    x_train = train.fillna(0).to_numpy()
    x_test = test.fillna(0).to_numpy()
    y_signed = 2.0 * index_level(train, "label") - 1
    thresholds = np.quantile(x_train, np.arange(1, 32) / 32, axis=0, method="midpoint")
    train_left, test_left = (
        (x[:, None, :] <= thresholds).reshape(len(x), -1) for x in (x_train, x_test)
    )

    def fit_tree(
        indices: np.ndarray, targets: np.ndarray, depth: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        is_left = train_left[indices]
        mean = targets[indices].mean()
        n_left = is_left.sum(axis=0)
        gains = ((targets[indices] - mean) @ is_left) ** 2 / np.maximum(
            n_left * (len(indices) - n_left), 1
        )
        split = gains.argmax()
        if depth == 0 or gains[split] < 1e-12:
            return lambda left_masks: np.full(len(left_masks), mean)
        left_tree, right_tree = (
            fit_tree(indices[mask], targets, depth - 1)
            for mask in (is_left[:, split], ~is_left[:, split])
        )
        return lambda left_masks: np.where(
            left_masks[:, split], left_tree(left_masks), right_tree(left_masks)
        )

    train_margins = np.zeros(len(x_train))
    test_margins = np.zeros(len(x_test))
    for tree_no in range(n_trees):
        targets, weight = (
            (4 * y_signed / (1 + np.exp(2 * y_signed * train_margins)), 0.1)
            if tree_no
            else (y_signed, 1.0)
        )
        tree = fit_tree(np.arange(len(x_train)), targets, 3)
        train_margins = train_margins + weight * tree(train_left)
        test_margins = test_margins + weight * tree(test_left)
    return pd.Series((test_margins > 0).astype(float), index=test.index)
