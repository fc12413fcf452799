"""Multiclass logistic regression that evaluates all candidates and folds of a search in shared passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.arrays import map_vectors, row_slices, with_intercept
from tallyfold.functions.hashing import uniform
from tallyfold.functions.probabilities import (
    ABSENT_CLASS_MARGIN,
    PREDICTION_SCHEMA,
    predict_from_probabilities,
    softmax,
)
from tallyfold.models import newton
from tallyfold.models.blocks import Block, BlockDataset
from tallyfold.models.optimize import Loss, StoppingCriteria, minimise
from tallyfold.models.settings import require
from tallyfold.models.training import TrainingSet
from tallyfold.operators.scaling import Scaler
from tallyfold.session import map_concurrently
from tallyfold.sources import files

# Hyperparameter grid for a full search.
GRID = [
    {
        "penalty": ["l1"],
        "c_value": [0.01, 0.1, 1.0, 10.0],
        "balanced": [False, True],
        "one_vs_rest": [True, False],
    },
    {"penalty": ["l2"], "c_value": [0.01, 0.1, 1.0, 10.0], "balanced": [False, True]},
    {
        "penalty": ["elasticnet"],
        "c_value": [0.1, 1.0, 10.0],
        "balanced": [False, True],
        "l1_ratio": [0.25, 0.5, 0.75],
    },
    {"penalty": ["none"], "c_value": [None], "balanced": [False, True]},
]

# Probabilities match the exact solution to about six decimal places.
HIGH_PRECISION = StoppingCriteria(tolerance=1e-13)
# Predicted classes are nearly stable, which is enough for grid search, voting and coefficient reports.
STANDARD_PRECISION = StoppingCriteria(tolerance=1e-6)

# Minimum row count at which Newton's method is worthwhile, provided the Hessian is small.
NEWTON_ROWS = 100_000
_NEWTON_COEFFICIENTS, _NEWTON_CLASSES = 1_500, 32
# Close enough to the optimum to warm-start Newton's method.
_LOW_PRECISION = StoppingCriteria(tolerance=3e-3)
# Approximate warm-start sample size, overall and per class. Outliers are oversampled. Newton steps use all rows.
PILOT_ROWS, _PILOT_CLASS_ROWS = 100_000, 2_000
_TILE_CELLS = 200_000
# The loss and gradient determine the solution, so they use every row. The Hessian only guides the steps, so each of
# its terms is estimated from a sample of about this many rows.
_HESSIAN_ROWS = 50_000


@dataclass(frozen=True)
class Settings:
    """The objective is ``c_value`` times the summed log loss plus the penalty; intercepts are not penalised."""

    penalty: str = "l2"
    c_value: float | None = 1.0
    l1_ratio: float | None = None
    one_vs_rest: bool = False
    balanced: bool = False

    def __post_init__(self) -> None:
        require(
            self.penalty in ("l1", "l2", "elasticnet", "none"),
            "penalty must be l1, l2, elasticnet or none",
        )
        require(
            self.penalty == "none" or (self.c_value or 0) > 0,
            "c_value must be positive",
        )
        require(
            (self.penalty == "elasticnet") == (self.l1_ratio is not None),
            "l1_ratio goes with elasticnet only",
        )
        require(0 <= (self.l1_ratio or 0) <= 1, "l1_ratio must lie between 0 and 1")

    @property
    def loss_weight(self) -> float:
        return 1.0 if self.penalty == "none" else self.c_value

    @property
    def l1(self) -> float:
        return 1.0 if self.penalty == "l1" else self.l1_ratio or 0.0

    @property
    def l2(self) -> float:
        return 0.0 if self.penalty == "none" else 1 - self.l1


class Model(NamedTuple):
    """``coefficients`` has a row per class: one value per standardised feature, then the intercept."""

    scaler: Scaler
    coefficients: np.ndarray
    one_vs_rest: bool

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        return (
            self.coefficients[:, :-1] @ self.scaler.apply(vectors).T
            + self.coefficients[:, -1:]
        )

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return probabilities with one row per class. One-vs-rest probabilities are normalised to sum to 1."""
        margins = self.margins(vectors)
        return softmax(-np.logaddexp(0, -margins) if self.one_vs_rest else margins)

    def predict(self, rows: DataFrame) -> DataFrame:
        prediction = map_vectors(
            lambda vectors: predict_from_probabilities(self.probabilities(vectors)),
            PREDICTION_SCHEMA,
            "features",
        )
        return rows.withColumn("answer", prediction)

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_arrays(
            spark,
            f"{folder}/arrays.npz",
            coefficients=self.coefficients,
            **self.scaler._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: Settings) -> Model:
        arrays = files.read_arrays(spark, f"{folder}/arrays.npz")
        return cls(
            Scaler(arrays["mean"], arrays["scale"]),
            arrays["coefficients"],
            settings.one_vs_rest,
        )


def fit(
    training: TrainingSet,
    settings: Settings,
    criteria: StoppingCriteria = STANDARD_PRECISION,
) -> Model:
    return FitBatch(training, [(settings, None)]).solve(criteria)[0]


def fit_path(
    training: TrainingSet, path: Sequence[Settings]
) -> list[tuple[Model, float]]:
    """Fit several settings on the full training set in shared passes and return each model with its objective."""
    batch = FitBatch(training, [(settings, None) for settings in path])
    models = batch.solve(STANDARD_PRECISION)
    return list(zip(models, batch.objectives(models).tolist()))


def cross_validate(training: TrainingSet, candidates: Sequence[Settings]) -> DataFrame:
    """Cross-validate the candidates using the same stopping criteria as the final fit."""
    models = FitBatch(training, list(product(candidates, training.folds))).solve(
        STANDARD_PRECISION
    )
    models_by_fold = {
        fold: models[index :: len(training.folds)]
        for index, fold in enumerate(training.folds)
    }
    return training.confusion(
        len(candidates),
        lambda fold, vectors: np.array(
            [m.margins(vectors).argmax(axis=0) for m in models_by_fold[fold]]
        ),
    )


class FitBatch:
    """A batch of optimisation problems, each defined by its settings and held-out fold."""

    def __init__(
        self, training: TrainingSet, fit_specs: Sequence[tuple[Settings, int | None]]
    ):
        self._training = training
        self._pairings = fit_specs
        self._parts = {
            fold: training.part(fold) for fold in {fold for _, fold in fit_specs}
        }
        self._shape = (training.class_count, training.width + 1)
        penalty_mask = np.tile(
            np.arange(training.width + 1) < training.width, training.class_count
        )
        self._l1 = np.outer([settings.l1 for settings, _ in fit_specs], penalty_mask)
        self._l2 = np.outer([settings.l2 for settings, _ in fit_specs], penalty_mask)
        self._weights = np.array(
            [
                s.loss_weight * self._parts[fold].class_weights(s.balanced)
                for s, fold in fit_specs
            ]
        )

    def solve(self, criteria: StoppingCriteria) -> list[Model]:
        is_small = (
            self._l1.shape[1] <= _NEWTON_COEFFICIENTS
            and self._shape[0] <= _NEWTON_CLASSES
        )
        if is_small and self._training.row_count >= NEWTON_ROWS:
            solutions = self._solve_by_newton(criteria)
        else:
            solutions = minimise(
                self._loss, self._start(), self._l1, self._l2, criteria
            )
        return [
            Model(
                self._parts[fold].steady_scaler,
                coefficients.reshape(self._shape),
                settings.one_vs_rest,
            )
            for (settings, fold), coefficients in zip(self._pairings, solutions)
        ]

    def objectives(self, models: Sequence[Model]) -> np.ndarray:
        points = np.array([model.coefficients.ravel() for model in models])
        penalties = (self._l1 * np.abs(points) + self._l2 * points**2 / 2).sum(axis=1)
        return self._loss(np.arange(len(points)), points).value + penalties

    def _solve_by_newton(self, criteria: StoppingCriteria) -> np.ndarray:
        """Solve one regularisation path per fold and link function, warm-starting each fit from the previous one."""
        solutions, paths = self._start(), {}
        for problem, (settings, fold) in enumerate(self._pairings):
            # Order unbalanced fits from strong to weak penalty, then balanced fits in reverse, to keep neighbours similar.
            strength = (settings.l1 + 2 * settings.l2) / settings.loss_weight
            sort_key = settings.balanced, strength if settings.balanced else -strength
            paths.setdefault((fold, settings.one_vs_rest), []).append(
                (sort_key, problem)
            )

        first_problems = np.array([min(path)[1] for path in paths.values()])
        solutions[first_problems] = self._rough_starts(
            first_problems, solutions[first_problems]
        )

        def solve_path(path: list[tuple[tuple, int]]) -> None:
            point = solutions[min(path)[1]]
            unweighted_hessian = None
            for _, problem in sorted(path):
                loss = partial(self._loss_of_one, problem)
                weight = self._pairings[problem][0].loss_weight
                hessian = (
                    None if unweighted_hessian is None else weight * unweighted_hessian
                )
                point, hessian = newton.minimise(
                    loss, point, hessian, self._l1[problem], self._l2[problem], criteria
                )
                solutions[problem], unweighted_hessian = point, hessian / weight

        map_concurrently(self._training.spark, solve_path, paths.values())
        return solutions

    def _rough_starts(self, problems: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute warm starts for Newton's method by fitting the problems on a sample in shared passes."""
        seed = self._training.seed + 1
        stats = self._training.part()
        fractions = np.maximum(
            _PILOT_CLASS_ROWS / np.maximum(stats.class_sizes, 1),
            PILOT_ROWS / stats.row_count,
        )
        scaler = stats.steady_scaler

        def sampling_probs(rows: Block) -> np.ndarray:
            """Oversample outliers so that rare categories have enough rows to estimate their coefficients."""
            scaled = scaler.apply(rows.values)
            outlier_scores = np.einsum("ij,ij->i", scaled, scaled) / scaled.shape[1]
            return np.minimum(
                fractions[rows.labels] * np.maximum(outlier_scores, 1) ** 2, 1
            )

        def sample_block(block: Block) -> Block:
            return block.take(uniform(block.ids, seed) < sampling_probs(block))

        def loss(indices: np.ndarray, trial_points: np.ndarray) -> Loss:
            return self._loss_on(
                pilot_sample, sampling_probs, problems[indices], trial_points
            )

        with self._training.blocks.map(sample_block) as pilot_sample:
            return minimise(
                loss, points, self._l1[problems], self._l2[problems], _LOW_PRECISION
            )

    def _loss_of_one(self, problem: int, point: np.ndarray, with_hessian: bool) -> Loss:
        """Evaluate one problem's loss. The Hessian sums one term per class pair, or per class for one-vs-rest."""
        (settings, fold), (class_count, width) = self._pairings[problem], self._shape
        coefficients = point.reshape(self._shape)
        weights = self._weights[problem]
        scaler = self._parts[fold].steady_scaler
        one_vs_rest = settings.one_vs_rest
        contrasts = np.eye(class_count)
        if not one_vs_rest:
            first, second = np.triu_indices(class_count, 1)
            contrasts = contrasts[first] - contrasts[second]
        seed = self._training.seed
        sample_fraction = _HESSIAN_ROWS / self._parts[fold].row_count

        def compute_block_loss(block: Block) -> Loss:
            rows = block.without(fold)
            if not with_hessian:
                return _log_loss_with_gradient(
                    rows, scaler, coefficients, weights, one_vs_rest
                )
            design = with_intercept(scaler.apply(rows.values))
            draws = uniform(rows.ids, seed)
            return _log_loss_with_hessian(
                design,
                rows.labels,
                coefficients,
                weights[rows.labels],
                one_vs_rest,
                draws,
                sample_fraction,
            )

        result_bytes = 4 * len(contrasts) * width * (width + 1) * with_hessian
        value, gradient, triangles = self._training.blocks.total(
            compute_block_loss, result_bytes
        )
        if not with_hessian:
            return Loss(value, gradient.ravel(), triangles)
        terms, (rows, columns) = np.empty(
            (len(contrasts), width, width)
        ), np.triu_indices(width)
        terms[:, rows, columns] = terms[:, columns, rows] = triangles
        hessian = np.tensordot(
            contrasts[:, :, None] * contrasts[:, None], terms, (0, 0)
        ).swapaxes(1, 2)
        return Loss(value, gradient.ravel(), hessian.reshape(len(point), len(point)))

    def _start(self) -> np.ndarray:
        """Initialise intercepts to the log of the weighted class priors. Absent classes keep probability zero."""
        weighted_counts = self._weights * [
            self._parts[fold].class_sizes for _, fold in self._pairings
        ]
        start = np.zeros((len(weighted_counts), *self._shape))
        start[..., -1] = ABSENT_CLASS_MARGIN
        np.log(
            weighted_counts / weighted_counts.sum(axis=1, keepdims=True),
            out=start[..., -1],
            where=weighted_counts > 0,
        )
        return start.reshape(len(weighted_counts), -1)

    def _loss(self, problems: np.ndarray, points: np.ndarray) -> Loss:
        return self._loss_on(self._training.blocks, lambda _: 1.0, problems, points)

    def _loss_on(
        self,
        blocks: BlockDataset,
        sampling_probs: Callable,
        problems: np.ndarray,
        points: np.ndarray,
    ) -> Loss:
        """Evaluate the loss on ``blocks``, weighting each row by the inverse of its sampling probability."""
        coefficients = points.reshape(-1, *self._shape)
        weights = self._weights[problems]
        scalers = {fold: stats.steady_scaler for fold, stats in self._parts.items()}
        # Group problems by fold and link function to batch their matrix products.
        groups: dict[tuple[int | None, bool], list[int]] = {}
        for index, problem in enumerate(problems):
            settings, fold = self._pairings[problem]
            groups.setdefault((fold, settings.one_vs_rest), []).append(index)

        def compute_block_loss(block: Block) -> Loss:
            totals = Loss(
                np.zeros(len(weights)),
                np.zeros_like(coefficients),
                np.zeros_like(coefficients),
            )
            for (fold, one_vs_rest), indices in groups.items():
                rows = block.without(fold)
                group_coefficients = coefficients[indices]
                for tile in row_slices(
                    len(rows.ids), max(_TILE_CELLS // weights[indices].size, 256)
                ):
                    design = with_intercept(scalers[fold].apply(rows.values[tile]))
                    row_probs = sampling_probs(rows.take(tile))
                    tile_loss = _log_loss(
                        design,
                        rows.labels[tile],
                        group_coefficients,
                        weights[indices],
                        one_vs_rest,
                        row_probs,
                    )
                    for total, subtotal in zip(totals, tile_loss):
                        total[indices] += subtotal
            return totals

        value, gradient, curvature = blocks.total(
            compute_block_loss, 2 * coefficients.nbytes
        )
        return Loss(
            value, gradient.reshape(points.shape), curvature.reshape(points.shape)
        )


def _losses_and_probabilities(
    margins: np.ndarray, labels: np.ndarray, one_vs_rest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row losses and class probabilities for each model. May overwrite ``margins`` (model x class x row)."""
    rows = np.arange(len(labels))
    true_class_margins = margins[:, labels, rows]
    # Exponents are floored at -40: smaller values change nothing, and denormal numbers slow every later product.
    if one_vs_rest:
        softplus = np.log1p(np.exp(np.maximum(-np.abs(margins), -40))) + np.maximum(
            margins, 0
        )
        losses = softplus.sum(axis=1) - true_class_margins
        probs = np.exp(np.maximum(margins - softplus, -40))
    else:
        max_margins = margins.max(axis=1, keepdims=True)
        margins -= max_margins
        probs = np.exp(np.maximum(margins, -40, out=margins), out=margins)
        totals = probs.sum(axis=1, keepdims=True)
        probs /= totals
        losses = np.log(totals[:, 0]) + (max_margins[:, 0] - true_class_margins)
    return losses, probs


def _log_loss_with_gradient(
    rows: Block,
    scaler: Scaler,
    coefficients: np.ndarray,
    class_weights: np.ndarray,
    one_vs_rest: bool,
) -> Loss:
    """Compute one model's weighted log loss and gradient on unscaled rows.

    Rows are centred a small tile at a time, and the scale is applied to the coefficients and the gradient instead.
    """
    slopes = coefficients[:, :-1] / scaler.scale
    value = 0.0
    gradient = np.zeros_like(coefficients)
    for tile in row_slices(
        len(rows.ids), max(_TILE_CELLS // (2 * len(scaler.mean)), 256)
    ):
        centred = rows.values[tile].astype(float)
        labels = rows.labels[tile]
        centred -= scaler.mean
        margins = slopes @ centred.T + coefficients[:, -1:]
        (losses,), (residuals,) = _losses_and_probabilities(
            margins[None], labels, one_vs_rest
        )
        weights = class_weights[labels]
        residuals[labels, np.arange(len(labels))] -= 1
        residuals *= weights
        value += losses @ weights
        gradient[:, :-1] += residuals @ centred
        gradient[:, -1] += residuals.sum(axis=1)
    gradient[:, :-1] /= scaler.scale
    return Loss(value, gradient, np.empty(0))


def _log_loss_with_hessian(
    design: np.ndarray,
    labels: np.ndarray,
    coefficients: np.ndarray,
    weights: np.ndarray,
    one_vs_rest: bool,
    draws: np.ndarray,
    share: float,
) -> Loss:
    """Compute one model's weighted log loss, its gradient and the upper triangle of each Hessian term.

    Each term samples at most roughly a fraction ``share`` of the rows, with probability proportional to their
    curvature, and applies inverse probability weighting.
    """
    (losses,), (probs,) = _losses_and_probabilities(
        (coefficients @ design.T)[None], labels, one_vs_rest
    )
    residuals, (first, second) = probs * weights, np.triu_indices(len(probs), 1)
    curvatures = (
        residuals * (1 - probs) if one_vs_rest else residuals[first] * probs[second]
    )
    upper_indices = np.flatnonzero(np.tri(design.shape[1]).T)
    triangles = np.empty((len(curvatures), len(upper_indices)))
    squared_norms = np.einsum("ij,ij->i", design, design)
    scaled_draws = draws / squared_norms
    for triangle, curvature, threshold in zip(
        triangles,
        curvatures,
        curvatures @ squared_norms / (share * max(len(labels), 1)),
    ):
        sampled = np.flatnonzero(curvature > threshold * scaled_draws)
        rows = design.take(sampled, axis=0)
        rows *= np.sqrt(
            np.maximum(curvature[sampled], threshold / squared_norms[sampled])
        )[:, None]
        triangle[:] = (rows.T @ rows).take(upper_indices)
    residuals[labels, np.arange(len(labels))] -= weights
    return Loss(losses @ weights, residuals @ design, triangles)


def _log_loss(
    design: np.ndarray,
    labels: np.ndarray,
    coefficients: np.ndarray,
    class_weights: np.ndarray,
    one_vs_rest: bool,
    sampling_probs: np.ndarray | float = 1.0,
) -> Loss:
    """Compute the weighted log loss of several models on a batch of rows. Intermediate arrays are model x class x row."""
    rows = np.arange(len(labels))
    flat_shape = (-1, len(labels))
    margins = (coefficients.reshape(-1, design.shape[1]) @ design.T).reshape(
        *class_weights.shape, len(labels)
    )
    losses, probs = _losses_and_probabilities(margins, labels, one_vs_rest)
    weights = class_weights[:, labels] / sampling_probs
    residuals = probs * weights[:, None]
    curvatures = np.multiply(residuals, np.subtract(1, probs, out=probs), out=probs)
    residuals[:, labels, rows] -= weights
    return Loss(
        (losses * weights).sum(axis=1),
        (residuals.reshape(flat_shape) @ design).reshape(coefficients.shape),
        (curvatures.reshape(flat_shape) @ (design * design)).reshape(
            coefficients.shape
        ),
    )
