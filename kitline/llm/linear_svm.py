"""A linear support vector machine (SVM) for training sets small enough to fit in a single task."""

from collections.abc import Sequence

import numpy as np

# The indices and values of a row's non-zero features.
SparseRow = tuple[np.ndarray, np.ndarray]

_MAX_EPOCHS = 200
_TOLERANCE = 0.02


def fit_svm(
    rows: Sequence[SparseRow], labels: np.ndarray, width: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM with no intercept to rows labelled +1 or -1, and return its ``width`` weights.

    Minimises the squared hinge loss by dual coordinate descent (Hsieh et al., 2008). Both classes are weighted
    equally, regardless of their row counts.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge = class_sizes / (cost * len(labels))
    weights = np.zeros(width, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)

    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(labels)):
            indices = rows[i][0].astype(np.intp)
            values = rows[i][1].astype(np.float32)
            gradient = labels[i] * (values @ weights[indices]) - 1 + ridge[i] * duals[i]
            if gradient < 0 or duals[i] > 0:
                step = max(-gradient / (values @ values + ridge[i]), -duals[i])
                duals[i] += step
                weights[indices] += float(step * labels[i]) * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights
