"""Newton's method with L1 and L2 penalties, for tables where a pass costs more than solving for a step.

It converges in a few dozen passes regardless of feature correlation, whereas first-order methods take hundreds.
Computing the Hessian is expensive, so most iterations apply a BFGS update instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np

from tallyfold.models.optimize import SUFFICIENT_DECREASE, Loss, StoppingCriteria

logger = logging.getLogger(__name__)

# Fractions of the mean curvature added to the Hessian's diagonal to keep steps finite where the loss is flat.
_FIRST_DAMPING = 1e-5
_LEAST_DAMPING = 1e-7
_MOST_DAMPING = 1e6
# Computing the Hessian costs about as much as this many gradient-only passes.
_PASSES_PER_HESSIAN = 4


def minimise(
    loss: Callable[[np.ndarray, bool], Loss],
    point: np.ndarray,
    hessian: np.ndarray | None,
    l1: np.ndarray,
    l2: np.ndarray,
    criteria: StoppingCriteria,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimiser of ``loss(w) + sum(l1 * |w|) + sum(l2 * w**2) / 2`` and the approximate loss Hessian there.

    ``loss(w, with_hessian)`` makes one pass, computing the Hessian only on request. Pass the ``hessian`` of a similar
    problem as a warm start, or None to compute it.
    """

    def penalty(coefficients: np.ndarray) -> float:
        return l1 @ np.abs(coefficients) + l2 @ (coefficients * coefficients) / 2

    current_loss = loss(point, hessian is None)
    damping = _FIRST_DAMPING
    hessian = current_loss.curvature if hessian is None else hessian
    for iteration in range(1, criteria.max_passes + 1):
        ridge = damping * max(hessian.diagonal().mean(), 1e-9)
        trial = _solve_l1_quadratic(
            point,
            current_loss.gradient + l2 * point,
            hessian + np.diag(l2 + ridge),
            l1,
            ridge,
        )
        predicted_decrease = (
            penalty(point) - penalty(trial) - current_loss.gradient @ (trial - point)
        )
        if abs(predicted_decrease) <= criteria.tolerance * max(
            current_loss.value + penalty(point), 1e-3
        ):
            return trial, hessian
        with_hessian = iteration % _PASSES_PER_HESSIAN == 0
        trial_loss = loss(trial, with_hessian)
        hessian = (
            trial_loss.curvature
            if with_hessian
            else _update_hessian(
                hessian, trial - point, trial_loss.gradient - current_loss.gradient
            )
        )
        if current_loss.value - trial_loss.value + penalty(point) - penalty(
            trial
        ) > SUFFICIENT_DECREASE * abs(predicted_decrease):
            point = trial
            current_loss = trial_loss
            damping = max(damping / 10, _LEAST_DAMPING)
        elif (damping := max(damping * 30, 1e-3)) > _MOST_DAMPING:
            break
    logger.warning("a fit by Newton steps had not converged")
    return point, hessian


def _update_hessian(
    hessian: np.ndarray, step: np.ndarray, grad_diff: np.ndarray
) -> np.ndarray:
    """Apply a BFGS update to the Hessian, skipping it if the curvature along ``step`` is negligible."""
    predicted_diff = hessian @ step
    if not min(
        step @ grad_diff, step @ predicted_diff
    ) > 1e-10 * hessian.diagonal().mean() * (step @ step):
        return hessian
    return (
        hessian
        + np.outer(grad_diff, grad_diff / (step @ grad_diff))
        - np.outer(predicted_diff, predicted_diff / (step @ predicted_diff))
    )


def _solve_l1_quadratic(
    point: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
    min_curvature: float,
) -> np.ndarray:
    """Minimise a quadratic around ``point`` plus the L1 penalty using feature-sign search (Lee et al., 2007).

    Coefficients enter or leave the active set one at a time. ``min_curvature`` is a lower bound on the Hessian's
    eigenvalues.
    """
    if not l1.any():
        return point - np.linalg.solve(hessian, gradient)
    solution = point.copy()
    signs = np.sign(point * l1)
    active = (point != 0) | (l1 == 0)
    inverse = np.zeros_like(hessian)
    inverse[np.ix_(active, active)] = np.linalg.inv(hessian[np.ix_(active, active)])
    for _ in range(4 * len(point)):
        step = -(inverse @ (gradient + hessian @ (solution - point) + l1 * signs))
        if len(zero_crossings := np.flatnonzero(signs * (solution + step) < 0)):
            pivot = zero_crossings[
                (solution[zero_crossings] / step[zero_crossings]).argmax()
            ]
            solution -= step * (solution[pivot] / step[pivot])
            inverse -= np.outer(
                inverse[:, pivot], inverse[pivot] / inverse[pivot, pivot]
            )
            solution[pivot] = signs[pivot] = active[pivot] = inverse[pivot] = inverse[
                :, pivot
            ] = 0
            continue
        solution += step
        current_gradient = gradient + hessian @ (solution - point)
        violations = np.where(active, 0, np.abs(current_gradient) - l1 * (1 + 1e-7))
        if not violations[pivot := violations.argmax()] > 0:
            break
        column = inverse @ hessian[pivot]
        column += inverse @ (hessian[pivot] - hessian @ column)
        schur_complement, column[pivot] = (
            max(hessian[pivot, pivot] - hessian[pivot] @ column, min_curvature),
            -1,
        )
        inverse += np.outer(column, column / schur_complement)
        signs[pivot], active[pivot] = -np.sign(current_gradient[pivot]), True
    return solution
