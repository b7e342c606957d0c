"""A decision tree (CART) that is fitted on a small table and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """A tree node. Rows with ``feature <= threshold`` go to ``low``; leaves are boolean labels."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Split | bool:
    """Fit a tree greedily by Gini impurity. Ties pick the first feature; tied leaves are false."""
    if max_depth == 0 or labels.all() or not labels.any():
        return bool(2 * labels.sum() > len(labels))
    splits = [
        (*_find_best_split(values, labels, min_leaf), name)
        for name, values in features.items()
    ]
    impurity, threshold, name = min(splits, key=lambda split: split[0])
    if impurity == np.inf:
        return fit_tree(features, labels, 0, min_leaf)

    def fit_subtree(mask: np.ndarray) -> Split | bool:
        subset = {name: values[mask] for name, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, min_leaf)

    low = fit_subtree(features[name] <= threshold)
    high = fit_subtree(features[name] > threshold)
    return low if low == high else Split(name, threshold, low, high)


def predict_with_tree(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested ``when`` expressions over numeric columns."""
    if isinstance(tree, bool):
        return lit(tree)
    low = predict_with_tree(tree.low, features)
    high = predict_with_tree(tree.high, features)
    return when(features[tree.feature] <= tree.threshold, low).otherwise(high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the best split's impurity and threshold, with at least ``min_leaf`` rows per side."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    low_rows, low_true = (
        np.cumsum(np.bincount(inverse, w))[:-1] for w in (None, labels)
    )
    high_rows = len(labels) - low_rows
    high_true = labels.sum() - low_true
    impurity = low_true * (1 - low_true / low_rows) + high_true * (
        1 - high_true / high_rows
    )
    valid_splits = np.flatnonzero(np.minimum(low_rows, high_rows) >= min_leaf)
    if not len(valid_splits):
        return np.inf, np.nan
    best = valid_splits[impurity[valid_splits].argmin()]
    return float(impurity[best]), float(unique_values[best : best + 2].mean())
