"""Minimise a batch of convex problems, sharing one pass over the data per iteration.

A grid search fits hundreds of linear models on the same rows. Fitting them separately would scan the table hundreds
of times per iteration. Instead, each pass returns the loss of every active problem, and only coefficients are handled
on the driver.

Each problem is ``loss(w) + sum(l1 * |w|) + sum(l2 * w**2) / 2``. Arrays have one row per problem.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

# Maximum number of elements per array returned by a pass; larger sets of problems are split into batches.
BATCH_CELLS = 2_500_000
# A longer L-BFGS history saves passes, so keep as much as fits in this many coefficients, within HISTORY_LIMITS.
HISTORY_CELLS = 300_000
HISTORY_LIMITS = (8, 60)
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-8
# Keeps a Newton step finite along an unpenalised direction in which the loss is flat.
LEAST_CURVATURE = 0.1


class Loss(NamedTuple):
    """Summed loss at given coefficients.

    ``curvature`` only guides the steps. It is the Hessian's diagonal, or the full Hessian for Newton's method.
    """

    value: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


LossFunction = Callable[[np.ndarray, np.ndarray], Loss]


class StoppingCriteria(NamedTuple):
    """Stop when the predicted relative decrease in the objective falls below ``tolerance``.

    ``max_passes`` only guards against non-convergence. Reaching it logs a warning.
    """

    tolerance: float
    max_passes: int = 10_000


class _OptimizerState(NamedTuple):
    """Each problem's iterate, ``point``, and the objective and its derivatives there. ``gradient`` excludes L1."""

    point: np.ndarray
    value: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


def minimise(
    loss: LossFunction,
    start: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    criteria: StoppingCriteria,
    use_newton: bool = False,
) -> np.ndarray:
    """Minimise each problem using orthant-wise L-BFGS (Andrew and Gao, 2007) or, given full Hessians, Newton's method.

    ``loss(problems, coefficients)`` evaluates the listed problems in one pass. Each problem backtracks independently,
    so a hard problem never blocks the others.
    """
    solution = start.astype(np.float64)
    if not len(start):
        return solution
    cell_count = start.size * (start.shape[1] if use_newton else 1)
    for problems in np.array_split(
        np.arange(len(start)), min(math.ceil(cell_count / BATCH_CELLS), len(start))
    ):
        _minimise_batch(loss, solution, problems, l1[problems], l2[problems], criteria)
    return solution


def _minimise_batch(
    loss: LossFunction,
    solution: np.ndarray,
    problems: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    criteria: StoppingCriteria,
) -> None:
    """Optimise the listed rows of ``solution`` in place. Finished problems are excluded from later passes."""
    state = _evaluate(loss, problems, solution[problems], l1, l2)
    step_size = np.ones(len(problems))
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(criteria.max_passes):
        pseudo_grad = _pseudo_gradient(state.point, state.gradient, l1)
        direction = _search_direction(pseudo_grad, state.curvature, history)
        above_tolerance = -_dot(
            pseudo_grad, direction
        ) > criteria.tolerance * np.maximum(state.value, 1e-3)
        active = above_tolerance & (step_size > MIN_STEP_SIZE)
        if not active.any():
            return
        if not active.all():
            problems = problems[active]
            l1 = l1[active]
            l2 = l2[active]
            pseudo_grad = pseudo_grad[active]
            direction = direction[active]
            step_size = step_size[active]
            state = _OptimizerState(*(field[active] for field in state))
            history = [(step[active], grad_diff[active]) for step, grad_diff in history]

        trial = state.point + step_size[:, None] * direction
        if l1.any():
            # Orthant projection: clip an L1-penalised coefficient to zero if it would change sign.
            trial[
                (l1 > 0)
                & (trial * np.where(state.point == 0, -pseudo_grad, state.point) <= 0)
            ] = 0
        trial_state, step = (
            _evaluate(loss, problems, trial, l1, l2),
            trial - state.point,
        )
        history_length = np.clip(HISTORY_CELLS // state.point.size, *HISTORY_LIMITS)
        # On a convex loss even a rejected step measures the curvature correctly.
        history = [
            *history,
            (step, (trial_state.gradient - state.gradient) * (step != 0)),
        ][-history_length:]
        accepted = state.value - trial_state.value > SUFFICIENT_DECREASE * np.abs(
            _dot(pseudo_grad, step)
        )
        for current_field, trial_field in zip(state, trial_state):
            current_field[accepted] = trial_field[accepted]
        step_size = np.where(accepted, np.minimum(step_size * 4, 1), step_size / 4)
        solution[problems] = state.point
    logger.warning(
        "%d fits had not converged after %d passes", len(problems), criteria.max_passes
    )


def _evaluate(
    loss: LossFunction,
    problems: np.ndarray,
    point: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> _OptimizerState:
    value, gradient, curvature = loss(problems, point)
    value = value + _dot(l1, np.abs(point)) + _dot(l2, point * point) / 2
    penalty_curvature = (
        l2
        if curvature.ndim == 2
        else np.maximum(l2, LEAST_CURVATURE)[:, None] * np.eye(l2.shape[1])
    )
    return _OptimizerState(
        point, value, gradient + l2 * point, curvature + penalty_curvature
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("pd,pd->p", left, right)


def _pseudo_gradient(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm subgradient of the objective."""
    if not l1.any():
        return gradient
    return gradient + np.where(
        point == 0, np.clip(-gradient, -l1, l1), l1 * np.sign(point)
    )


def _search_direction(
    pseudo_grad: np.ndarray,
    curvature: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return the Newton or L-BFGS direction. L-BFGS uses a diagonal preconditioner so rare categories converge faster."""
    if curvature.ndim == 3:
        return -np.linalg.solve(curvature, pseudo_grad[..., None])[..., 0]
    direction, corrections = -pseudo_grad, []
    for step, grad_diff in reversed(history):
        step_curvature = _dot(step, grad_diff)
        rho = np.divide(
            1,
            step_curvature,
            out=np.zeros_like(step_curvature),
            where=step_curvature > 1e-20,
        )
        alpha = rho * _dot(step, direction)
        direction -= alpha[:, None] * grad_diff
        corrections.append((rho, alpha))
    scale = 1 / (curvature + 0.03 * curvature.mean(axis=1, keepdims=True) + 1e-12)
    if history:
        step, grad_diff = history[-1]
        step_curvature = _dot(step, grad_diff)
        scale *= np.divide(
            step_curvature,
            _dot(grad_diff * scale, grad_diff),
            out=np.ones_like(step_curvature),
            where=step_curvature > 1e-20,
        )[:, None]
    direction *= scale
    for (step, grad_diff), (rho, alpha) in zip(history, reversed(corrections)):
        direction += (alpha - rho * _dot(grad_diff, direction))[:, None] * step
    return direction
