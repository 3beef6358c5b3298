"""Logistic regression for training this package's classifiers on size-limited samples."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_non_negative(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    l1: float = 0.05,
    l2: float = 0.01,
    n_iter: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit sparse non-negative weights and a bias on non-negative features.

    `design_matrix` holds the features plus a last column of ones for the bias, and is never copied.

    Uses accelerated projected gradient descent. Each coordinate's step size is the inverse of its
    row sum in an upper bound on the Hessian, so no line search is needed.
    """
    is_weight = np.arange(design_matrix.shape[1]) < design_matrix.shape[1] - 1
    step_size = 1 / (design_matrix.sum(axis=1) @ design_matrix / 4 + l2)
    coefs = lookahead = np.zeros(design_matrix.shape[1])
    for step in range(n_iter):
        errors = sigmoid(
            design_matrix @ lookahead.astype(design_matrix.dtype)
        ) - labels.astype(design_matrix.dtype)
        next_coefs = lookahead - step_size * (
            errors @ design_matrix + is_weight * (l1 + l2 * lookahead)
        )
        next_coefs[is_weight & (next_coefs < 0)] = 0
        coefs, lookahead = next_coefs, next_coefs + step / (step + 3) * (
            next_coefs - coefs
        )
    return coefs[:-1], float(coefs[-1])


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    inv_hessian_bound = np.linalg.pinv(design_matrix.T @ design_matrix / 4)
    coefs = np.zeros(2)
    for _ in range(500):
        coefs -= inv_hessian_bound @ (
            (sigmoid(design_matrix @ coefs) - targets) @ design_matrix
        )
    return float(coefs[0]), float(coefs[1])
