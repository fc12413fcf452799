"""One-vs-one support vector machines with a linear or RBF kernel.

All class pairs and candidates that use the same feature map share each pass over the data. The hinge loss is smoothed
over a band to make it differentiable (Chapelle, 2007). Each pair's band narrows until the duality gap shows that its
unsmoothed objective is within ``GAP`` of the minimum, both in grid search and in the final fit.
"""

from __future__ import annotations

import logging
import math
from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.arrays import map_vectors
from tallyfold.models.blocks import MIN_PARTITION_ROWS, Block, BlockDataset
from tallyfold.models.kernel import KernelBasis, fit_basis
from tallyfold.models.optimize import Loss, StoppingCriteria, minimise
from tallyfold.models.settings import require
from tallyfold.models.training import FitStatistics, TrainingSet
from tallyfold.operators.bounded import BROADCAST_BYTES, SizeLimitError
from tallyfold.session import map_concurrently, task_slots
from tallyfold.sources import files

# Hyperparameter grid for a full search.
GRID = [
    {"kernel": ["linear"], "c_value": [0.1, 1.0, 10.0], "balanced": [False, True]},
    {
        "kernel": ["rbf"],
        "c_value": [0.1, 1.0, 10.0],
        "balanced": [False, True],
        "gamma": ["scale", "auto"],
    },
]

logger = logging.getLogger(__name__)

# Relative duality gap: a pair has converged once its objective exceeds its dual bound by at most this fraction.
GAP = 0.01
# Each iteration divides the smoothing band by 4. A warning is logged if pairs have not converged after this many.
MAX_NARROWINGS = 16
# Up to this many coefficients, computing full Hessians costs less than the passes that Newton's method saves.
NEWTON_WIDTH = 128
# The initial band keeps per-row curvature below this value, so the problem starts well conditioned.
_INITIAL_CURVATURE = 30
# Rows within this many band widths of the band's centre add a little curvature, so Newton steps do not overshoot.
_NEAR_BANDS, _NEAR_CURVATURE = 4, 0.005
# The smoothed hinge leaves margins slightly below 1, so the solution is also evaluated at these scale factors.
_SCALE_FACTORS = 1 + np.append(0, 2.0 ** np.arange(-10, -2, 0.5))


@dataclass(frozen=True)
class Settings:
    """Each pair minimises ``c_value`` times its summed hinge loss plus half the squared norm of its coefficients.

    ``gamma`` applies only to the RBF kernel: a number, "auto" for 1 / features, or "scale" for that divided by the
    variance of all standardised values. The kernel is approximated with ``landmark_count`` landmarks, and time and
    memory grow in proportion. Decision boundaries that are nonlinear in many features need more landmarks; twice the
    row count gives the exact kernel.
    """

    kernel: str = "linear"
    c_value: float = 1.0
    gamma: str | float | None = None
    balanced: bool = False
    landmark_count: int = 768

    def __post_init__(self) -> None:
        require(self.kernel in ("linear", "rbf"), "kernel must be 'linear' or 'rbf'")
        require(self.c_value > 0, "c_value must be positive")
        require(
            2 <= self.landmark_count <= math.isqrt(BROADCAST_BYTES // 8),
            "landmark_count must be from 2 to 4,096",
        )
        require(
            (self.kernel == "rbf") == (self.gamma is not None),
            "gamma goes with the rbf kernel only",
        )
        is_positive = isinstance(self.gamma, (int, float)) and self.gamma > 0
        require(
            self.gamma in (None, "auto", "scale") or is_positive,
            "gamma must be 'auto', 'scale' or positive",
        )

    def gamma_value(self, part: FitStatistics) -> float:
        """Resolve ``gamma`` to a numeric value, or 0 for the linear kernel."""
        non_constant = part.moments.varies
        # After standardisation, non-constant features have variance 1 and constant features have variance 0.
        presets = {
            None: 0.0,
            "auto": 1 / len(non_constant),
            "scale": 1 / max(int(non_constant.sum()), 1),
        }
        return float(presets.get(self.gamma, self.gamma))


class Model(NamedTuple):
    """One row of ``coefficients`` (intercept last) per row of ``pairs``; a positive score favours the second class."""

    basis: KernelBasis
    classes: np.ndarray
    coefficients: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return _class_pairs(self.classes)

    def answer(self, design: np.ndarray) -> dict[str, np.ndarray]:
        """Predict the class with the most pairwise votes, breaking ties by the lowest class code."""
        one_hot = (self.pairs.T[..., None] == self.classes).astype(np.float32)
        second_wins = (design @ self.coefficients.T > 0).astype(np.float32)
        votes = one_hot[0].sum(axis=0) + second_wins @ (one_hot[1] - one_hot[0])
        code = self.classes[votes.argmax(axis=1)]
        return {
            "code": code.astype(np.int32),
            "pair_wins": votes.max(axis=1).astype(np.int32),
        }

    def predict(self, rows: DataFrame) -> DataFrame:
        def predict_batch(vectors: np.ndarray) -> dict[str, np.ndarray]:
            return self.answer(self.basis.design(vectors))

        return rows.withColumn(
            "answer", map_vectors(predict_batch, "code int, pair_wins int", "features")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        arrays = {
            "classes": self.classes,
            "coefficients": self.coefficients,
            **self.basis._asdict(),
        }
        files.write_arrays(spark, f"{folder}/arrays.npz", **arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: Settings) -> Model:
        arrays = files.read_arrays(spark, f"{folder}/arrays.npz")
        return cls(
            KernelBasis(*(arrays[name] for name in KernelBasis._fields)),
            arrays["classes"],
            arrays["coefficients"],
        )


def _class_pairs(classes: np.ndarray) -> np.ndarray:
    return np.array(list(combinations(classes, 2)), int).reshape(-1, 2)


def fit(training: TrainingSet, settings: Settings) -> Model:
    return fit_with_objectives(training, settings)[0]


def fit_with_objectives(
    training: TrainingSet, settings: Settings
) -> tuple[Model, np.ndarray]:
    """Return the fitted model and each pair's objective under the unsmoothed hinge loss."""
    return _KernelConfig.of(training, settings, None).fit(training, [settings])[0]


def cross_validate(training: TrainingSet, candidates: Sequence[Settings]) -> DataFrame:
    candidates_by_config: dict[_KernelConfig, list[Settings]] = {}
    for candidate, fold in product(candidates, training.folds):
        candidates_by_config.setdefault(
            _KernelConfig.of(training, candidate, fold), []
        ).append(candidate)

    def fit_config(config: _KernelConfig) -> dict[tuple[Settings, int], Model]:
        fitted = zip(
            candidates_by_config[config],
            config.fit(training, candidates_by_config[config]),
        )
        return {(settings, config.held_out): model for settings, (model, _) in fitted}

    # Once one kernel config saturates the cluster, a second fills its idle time and more would only add memory usage.
    concurrency = int(
        np.clip(
            2 * task_slots(training.spark) * MIN_PARTITION_ROWS // training.row_count,
            2,
            10,
        )
    )
    models = ChainMap(
        *map_concurrently(training.spark, fit_config, candidates_by_config, concurrency)
    )
    models_by_fold = {
        fold: [models[candidate, fold] for candidate in candidates]
        for fold in training.folds
    }

    def predict(fold: int, vectors: np.ndarray) -> np.ndarray:
        bases = {id(model.basis): model.basis for model in models_by_fold[fold]}
        designs = {key: basis.design(vectors) for key, basis in bases.items()}
        return np.array(
            [
                model.answer(designs[id(model.basis)])["code"]
                for model in models_by_fold[fold]
            ]
        )

    return training.confusion(len(candidates), predict)


class _KernelConfig(NamedTuple):
    """Parameters that determine the feature map. A linear kernel has no gamma and no landmarks."""

    held_out: int | None
    gamma: float
    landmark_count: int

    @classmethod
    def of(
        cls, training: TrainingSet, settings: Settings, held_out: int | None
    ) -> _KernelConfig:
        gamma = settings.gamma_value(training.part(held_out))
        return cls(held_out, gamma, settings.landmark_count if gamma else 0)

    def fit(
        self, training: TrainingSet, candidates: Sequence[Settings]
    ) -> list[tuple[Model, np.ndarray]]:
        """Fit the candidates, deduplicating equivalent settings (as "auto" and "scale" usually are)."""
        stats = training.part(self.held_out)
        unique_params = sorted({(s.c_value, s.balanced) for s in candidates})
        classes = np.flatnonzero(stats.class_sizes)
        width = (self.landmark_count or training.width) + 1
        if (
            len(unique_params) * math.comb(len(classes), 2) * width * 8
            > BROADCAST_BYTES
        ):
            raise SizeLimitError(
                "the pair machines are too large: use fewer classes, features or candidates at once"
            )
        basis = fit_basis(training, *self)
        pairs = _class_pairs(classes)
        width = basis.design(basis.mean[None]).shape[1]
        costs = np.vstack(
            [
                c_value * stats.class_weights(balanced)[pairs]
                for c_value, balanced in unique_params
            ]
        )
        # Wide kernel features are approximate anyway, and single precision halves the data read per pass.
        dtype = np.float32 if self.gamma and width > NEWTON_WIDTH else np.float64

        # Standardising on every pass is cheaper than storing and reading doubles. Kernel features are worth caching.
        write_transform, read_transform = (
            (basis.design, np.asarray) if self.gamma else (None, basis.design)
        )

        def group_by_class(block: Block) -> dict[int, np.ndarray]:
            values = (
                write_transform(block.values).astype(dtype)
                if write_transform
                else block.values
            )
            return {
                label: values[block.labels == label]
                for label in np.unique(block.labels)
            }

        # The squared norm is about the feature count for standardised rows, and at most 1 for kernel features.
        squared_norm = 1 if self.gamma else training.width
        bands = np.maximum(costs.mean(axis=1) * squared_norm / _INITIAL_CURVATURE, 1.2)
        with BlockDataset.of(
            training.without(self.held_out), stats.row_count, width, group_by_class
        ) as designs:
            results = _PairwiseProblems(
                designs,
                read_transform,
                dtype,
                np.tile(pairs, (len(unique_params), 1)),
                costs,
            ).solve(bands, width)
        coefficients, objectives = (
            np.split(values, len(unique_params)) for values in results
        )
        indices = (
            unique_params.index((settings.c_value, settings.balanced))
            for settings in candidates
        )
        return [
            (Model(basis, classes, coefficients[index]), objectives[index])
            for index in indices
        ]


class _PairwiseProblems(NamedTuple):
    """Binary SVM problems that share a feature map. Each has two classes and a per-row cost for each class.

    ``read`` converts the values stored for a class in ``designs`` into its design matrix.
    """

    designs: BlockDataset
    read: Callable[[np.ndarray], np.ndarray]
    dtype: type
    pairs: np.ndarray
    costs: np.ndarray

    def take(self, problems: np.ndarray) -> _PairwiseProblems:
        return self._replace(pairs=self.pairs[problems], costs=self.costs[problems])

    def solve(self, bands: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Solve all problems and return their coefficients and objectives.

        The solution is piecewise linear in the band width, so Newton's method is warm-started by extrapolating from
        the last two solutions.
        """
        points, prev_points, solutions = np.zeros((3, len(bands), width))
        objectives, dual_bounds = np.zeros((2, len(bands)))
        penalty_mask = np.tile(np.arange(width) < width - 1, (len(bands), 1)).astype(
            float
        )
        use_newton = width <= NEWTON_WIDTH
        active = np.arange(len(bands))
        for iteration in range(MAX_NARROWINGS):
            if not len(active):
                break
            active_problems = self.take(active)
            active_bands = bands[active] / 4**iteration
            l2 = penalty_mask[active]
            criteria = StoppingCriteria(max(1e-3 / 10**iteration, 1e-12))
            loss = partial(active_problems.rounded_loss, active_bands, use_newton)
            start = (
                points[active] + (points - prev_points)[active] / 4
                if use_newton and iteration > 1
                else points[active]
            )
            prev_points[active] = points[active]
            points[active] = minimise(
                loss, start, np.zeros_like(l2), l2, criteria, use_newton
            )
            solutions[active], objectives[active], new_bounds = active_problems.assess(
                points[active], active_bands
            )
            dual_bounds[active] = np.maximum(dual_bounds[active], new_bounds)
            active = active[objectives[active] > (1 + GAP) * dual_bounds[active]]
        if len(active):
            logger.warning(
                "%d pair machines had not converged after %d bands",
                len(active),
                MAX_NARROWINGS,
            )
        return solutions, objectives

    def rounded_loss(
        self,
        all_bands: np.ndarray,
        use_newton: bool,
        problems: np.ndarray,
        points: np.ndarray,
    ) -> Loss:
        """Compute the smoothed hinge loss, which is quadratic for margins between ``1 - band`` and 1."""
        _, read, dtype, pairs, costs = self.take(problems)
        costs, bands, points = (
            values.astype(dtype)
            for values in (costs, all_bands[problems, None], points)
        )

        width = points.shape[1]
        # The Hessian is symmetric, so tasks return only its upper triangle.
        curvature_cells = math.comb(width + 1, 2) if use_newton else width

        def compute_block_loss(block: dict[int, np.ndarray]) -> Loss:
            curvature = np.zeros((len(points), curvature_cells), dtype)
            upper_indices = np.flatnonzero(np.tri(width).T) if use_newton else None
            totals = Loss(np.zeros(len(points)), np.zeros_like(points), curvature)
            for indices, cost, sign, design in _iter_class_batches(
                block, read, pairs, costs
            ):
                band = bands[indices]
                slack = 1 - (sign * points[indices]) @ design.T
                hinge_slope = np.clip(slack / band, 0, 1)
                totals.value[indices] += cost[:, 0] * (
                    hinge_slope * (slack - band / 2 * hinge_slope)
                ).sum(axis=1, dtype=float)
                totals.gradient[indices] -= cost * sign * (hinge_slope @ design)
                if use_newton:
                    for index, weight, distances in zip(
                        indices, cost / band, np.abs(slack / band - 0.5)
                    ):
                        curvature[index] += weight * _hessian(design, distances).take(
                            upper_indices
                        )
                else:
                    in_band = (hinge_slope > 0) & (hinge_slope < 1)
                    curvature[indices] += (
                        cost / band * (in_band.astype(dtype) @ (design * design))
                    )
            return totals

        total_loss = Loss(
            *self.designs.total(
                compute_block_loss,
                len(points) * (width + curvature_cells) * points.itemsize,
            )
        )
        if not use_newton:
            return total_loss
        hessians, (rows, columns) = np.empty(
            (*points.shape, width), dtype
        ), np.triu_indices(width)
        hessians[:, rows, columns] = hessians[:, columns, rows] = total_loss.curvature
        return total_loss._replace(curvature=hessians)

    def assess(
        self, points: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best rescaling of each point, its unsmoothed primal objective, and the dual bound."""
        read = self.read
        pairs = self.pairs
        costs = self.costs

        def compute_block_sums(block: dict[int, np.ndarray]) -> list[np.ndarray]:
            hinge_losses = np.zeros((len(points), len(_SCALE_FACTORS)))
            alpha_sums = np.zeros(len(points))
            implied_weights = 0 * points
            for indices, cost, sign, design in _iter_class_batches(
                block, read, pairs, costs
            ):
                margins = (sign * points[indices]) @ design.T
                alphas = cost * np.clip((1 - margins) / bands[indices, None], 0, 1)
                hinge_losses[indices] += cost * np.transpose(
                    [np.maximum(1 - s * margins, 0).sum(axis=1) for s in _SCALE_FACTORS]
                )
                alpha_sums[indices] += alphas.sum(axis=1)
                implied_weights[indices] += sign * (alphas @ design)
            return [hinge_losses, alpha_sums, implied_weights]

        hinge_losses, alpha_sums, implied_weights = self.designs.total(
            compute_block_sums, points.nbytes
        )
        objectives = (
            hinge_losses
            + np.outer(np.square(points[:, :-1]).sum(axis=1), _SCALE_FACTORS**2) / 2
        )
        # The last term corrects for dual variables (alphas) whose sums differ slightly between the two classes.
        dual_bounds = (
            alpha_sums
            - np.square(implied_weights[:, :-1]).sum(axis=1) / 2
            - points[:, -1] * implied_weights[:, -1]
        )
        return (
            points * _SCALE_FACTORS[objectives.argmin(axis=1), None],
            objectives.min(axis=1),
            dual_bounds,
        )


def _hessian(design: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Sum the outer products of rows in or near the smoothing band. ``distances`` from its centre are in band widths."""
    near_indices = np.flatnonzero(distances < _NEAR_BANDS)
    scaled_distances = np.maximum(2 * distances[near_indices], 1)
    rows = (
        design[near_indices]
        * np.where(
            scaled_distances > 1, math.sqrt(_NEAR_CURVATURE) / scaled_distances, 1
        )[:, None]
    )
    return rows.T @ rows


def _iter_class_batches(
    block: dict[int, np.ndarray], read: Callable, pairs: np.ndarray, costs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each class in a block, yield the indices of its problems, its cost and sign in each, and its design matrix."""
    for label, values in block.items():
        indices, side = np.nonzero(pairs == label)
        if len(indices):
            yield indices, costs[indices, side, None], (2 * side[:, None] - 1).astype(
                costs.dtype
            ), read(values)
