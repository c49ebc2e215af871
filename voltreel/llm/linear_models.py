"""Coordinate descent for small linear classifiers on sparse features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A sparse vector as (indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]

MAX_EPOCHS = 60


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_svm(
    rows: Sequence[SparseVector], labels: np.ndarray, num_features: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on +1/-1 labels and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008) with balanced class weights.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    ridge_terms = (class_sizes / (cost * len(rows))).tolist()
    hessian_diag = [
        float(values @ values) + ridge for (_, values), ridge in zip(rows, ridge_terms)
    ]
    weights = np.zeros(num_features)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (features, values), label = rows[i], labels[i]
            gradient = (
                label * (weights.take(features) @ values)
                - 1
                + ridge_terms[i] * duals[i]
            )
            step = max(-duals[i], -gradient / hessian_diag[i])
            if step:
                duals[i] += step
                weights[features] += step * label * values
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < 0.05:
            break
    return weights


def fit_sparse_logistic(
    columns: Sequence[SparseVector], labels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a sparse, non-negative logistic regression and return its weights and intercept.

    ``l1_penalty`` is the L1 regularisation strength. It keeps weights at zero for features that
    appear in a few positive rows by chance.
    """
    weights = np.zeros(len(columns))
    # A pseudocount of 0.5 per class keeps the intercept finite when a class is missing.
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    margins = np.full(len(labels), intercept)
    for epoch in range(MAX_EPOCHS):
        for column in np.flatnonzero(weights) if epoch % 6 else range(len(columns)):
            rows, values = columns[column]
            probs = sigmoid(margins[rows])
            gradient = values @ (probs - labels[rows]) + l1_penalty
            hessian = values**2 @ (probs * (1 - probs)) + 0.1
            step = max(-weights[column], min(1.0, max(-1.0, -gradient / hessian)))
            weights[column] += step
            margins[rows] += step * values
        probs = sigmoid(np.append(margins, intercept))
        step = np.clip(
            (labels.sum() + 0.5 - probs.sum()) / (probs @ (1 - probs)), -1, 1
        )
        intercept += float(step)
        margins += step
    return weights, intercept
