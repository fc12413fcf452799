"""Task-local operations on class probabilities, stored as matrices with one row per class."""

from __future__ import annotations

import numpy as np

PREDICTION_SCHEMA = "code int, confidence double, probabilities array<double>"
# The margin for a class absent from the training data; its probability underflows to exactly zero.
ABSENT_CLASS_MARGIN = -1e6


def softmax(margins: np.ndarray) -> np.ndarray:
    weights = np.exp(margins - margins.max(axis=0))
    return weights / weights.sum(axis=0)


def predict_from_probabilities(probabilities: np.ndarray) -> dict[str, np.ndarray]:
    """Return predictions with the fields of ``PREDICTION_SCHEMA``, breaking ties by lowest class code."""
    return {
        "code": probabilities.argmax(axis=0).astype(np.int32),
        "confidence": probabilities.max(axis=0),
        "probabilities": probabilities.T,
    }
