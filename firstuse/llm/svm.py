"""One-versus-one linear support vector machines over sparse feature vectors."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np

# A sparse vector: unique feature indices and their values.
Vector = tuple[np.ndarray, np.ndarray]

COST = 10.0
MAX_EPOCHS = 20
TOLERANCE = 0.05


def fit_svm(
    vectors: Sequence[Vector], signs: Sequence[int], num_features: int
) -> np.ndarray:
    """Fit weights that minimise the regularised squared hinge loss, with balanced class weights.

    Uses dual coordinate descent (Hsieh et al., 2008), shuffling with a fixed seed.
    """
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(signs)
    ridge = {sign: signs.count(sign) / (COST * len(signs)) for sign in (1, -1)}
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(len(signs)).tolist():
            (indices, values), sign = vectors[row], signs[row]
            gradient = (
                sign * float(weights.take(indices) @ values)
                - 1
                + ridge[sign] * duals[row]
            )
            if gradient < 0 or duals[row]:
                delta = max(
                    -duals[row], -gradient / (float(values @ values) + ridge[sign])
                )
                duals[row] += delta
                weights[indices] += delta * sign * values
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights


def fit_one_vs_one(
    vectors: Sequence[Vector], labels: Sequence, classes: Sequence, num_features: int
) -> np.ndarray:
    """Fit one SVM per class pair, as weight matrix columns. Labels not in ``classes`` are ignored."""
    pairs = list(combinations(classes, 2))
    weights = np.zeros((num_features, len(pairs)), np.float32)
    for column, pair in enumerate(pairs):
        rows = [row for row, label in enumerate(labels) if label in pair]
        signs = [1 if labels[row] == pair[0] else -1 for row in rows]
        weights[:, column] = fit_svm(
            [vectors[row] for row in rows], signs, num_features
        )
    return weights


def predict_one_vs_one(
    weights: np.ndarray, num_classes: int, vector: Vector
) -> tuple[int, float]:
    """Return the index of the class with the most pairwise votes, and its minimum margin.

    Ties are broken by the larger minimum margin, then by the lower class index. With only one
    class, the margin is infinite.
    """
    indices, values = vector
    votes = [0] * num_classes
    min_margins = [np.inf] * num_classes
    margins = (values @ weights.take(indices, axis=0)).tolist()
    for (i, j), margin in zip(combinations(range(num_classes), 2), margins):
        votes[i if margin >= 0 else j] += 1
        min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
            min_margins[j], -margin
        )
    best_class = max(
        range(num_classes), key=lambda index: (votes[index], min_margins[index])
    )
    return best_class, min_margins[best_class]
