"""Kernel feature maps for support vector machines.

The Gaussian (RBF) kernel is approximated with Nystroem features (Williams and Seeger, 2001), which makes the model
linear. Each row is compared only with a chosen number of landmarks rather than with every other row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyfold.functions.arrays import steadied, with_intercept
from tallyfold.functions.distances import squared_distances
from tallyfold.models.training import FitStatistics, TrainingSet
from tallyfold.operators.scaling import Scaler

# With up to this many features, sampled rows work well as landmarks without shrinkage.
_LOW_DIMENSION_THRESHOLD = 4


class KernelBasis(NamedTuple):
    """Standardises raw vectors and, unless ``gamma`` is 0, maps them to kernel features."""

    mean: np.ndarray
    scale: np.ndarray
    gamma: float = 0.0
    landmarks: np.ndarray = np.empty(0)
    centre: np.ndarray = np.empty(0)
    whitening: np.ndarray = np.empty(0)

    def design(self, vectors: np.ndarray) -> np.ndarray:
        """Return the design matrix: the transformed vectors with a trailing intercept column of ones."""
        features = Scaler(self.mean, self.scale).apply(vectors)
        if self.gamma:
            features = (
                _rbf_kernel(features, self.landmarks, self.gamma) - self.centre
            ) @ self.whitening
        return with_intercept(features)


def fit_basis(
    training: TrainingSet, held_out: int | None, gamma: float, landmark_count: int
) -> KernelBasis:
    """Fit a Nystroem basis for the kernel exp(-gamma * squared distance).

    Half of the landmarks are sampled rows, which makes the kernel exact if the sample includes every row. A few hundred
    rows cannot capture curvature along every feature of high-dimensional data, so the other half are the same rows
    shrunk towards the mean, keeping their variance only in features that separate the classes.
    """
    stats = training.part(held_out)
    scaler = stats.steady_scaler
    if not gamma:
        return KernelBasis(*scaler)
    sample = scaler.apply(training.sample(landmark_count // 2, held_out))
    landmarks = np.vstack(
        [
            sample,
            sample
            * np.maximum(
                _feature_relevance(stats),
                min(_LOW_DIMENSION_THRESHOLD / training.width, 1),
            ),
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma))
    is_nonzero = eigenvalues > 1e-10 * eigenvalues[-1]
    centre = _rbf_kernel(sample, landmarks, gamma).mean(axis=0)
    return KernelBasis(
        *scaler,
        gamma,
        landmarks,
        centre,
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]),
    )


def _feature_relevance(stats: FitStatistics) -> np.ndarray:
    """Return each feature's between-class variance, relative to that of the most discriminative feature."""
    between_class_variance = (
        stats.class_sizes @ stats.scaler.apply(stats.class_means) ** 2
    )
    return steadied(between_class_variance / (between_class_variance.max() or 1))


def _rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * squared_distances(left, right))
