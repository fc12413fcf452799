"""Unoptimised single-node reference solvers used to verify the distributed fits."""

import numpy as np


def standardise(vectors: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (vectors - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def logistic_gradient(
    features, labels, sample_weights, coefficients, one_vs_rest=False
) -> np.ndarray:
    """Return the gradient of the weighted, summed log loss. The last column corresponds to the intercepts."""
    design = np.c_[features, np.ones(len(features))]
    exp_logits = np.exp(design @ coefficients.T)
    probs = exp_logits / (
        1 + exp_logits if one_vs_rest else exp_logits.sum(axis=1, keepdims=True)
    )
    return (
        (probs - np.eye(len(coefficients))[labels]) * sample_weights[:, None]
    ).T @ design


def logistic(
    features, labels, sample_weights, l1: float, l2: float, max_iter: int = 1_500
) -> np.ndarray:
    """Fit multinomial logistic regression coefficients using accelerated proximal gradient descent with restarts."""
    shape = (labels.max() + 1, features.shape[1] + 1)
    penalised = np.arange(shape[1]) < features.shape[1]
    design = np.c_[features, np.ones(len(features))]
    lr = 1 / (
        np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1] / shape[0] + l2
    )
    coef = np.zeros(shape)
    lookahead = np.zeros(shape)
    momentum_steps = 0
    for _ in range(max_iter):
        z = lookahead - lr * (
            logistic_gradient(features, labels, sample_weights, lookahead)
            + l2 * penalised * lookahead
        )
        next_coef = np.sign(z) * np.maximum(np.abs(z) - lr * l1 * penalised, 0)
        if np.abs(next_coef - lookahead).max() < 1e-10:
            break
        momentum_steps = (
            0
            if np.vdot(lookahead - next_coef, next_coef - coef) > 0
            else momentum_steps + 1
        )
        coef, lookahead = next_coef, next_coef + momentum_steps / (
            momentum_steps + 3
        ) * (next_coef - coef)
    return next_coef


def probabilities(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(features @ coefficients[:, :-1].T + coefficients[:, -1])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def svm_dual(
    kernel: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the signed dual coefficients, intercept and dual objective, using SMO (Platt, 1998).

    Each step optimises the maximal violating pair. The dual objective is a lower bound on every primal objective.
    """
    lower_bounds = np.minimum(signs * costs, 0)
    upper_bounds = np.maximum(signs * costs, 0)
    dual_coef = np.zeros(len(signs))
    residuals = signs.astype(float)
    while True:
        i = np.where(dual_coef < upper_bounds - 1e-12, residuals, -np.inf).argmax()
        j = np.where(dual_coef > lower_bounds + 1e-12, residuals, np.inf).argmin()
        if residuals[i] - residuals[j] < 1e-3:
            return (
                dual_coef,
                (residuals[i] + residuals[j]) / 2,
                dual_coef @ (signs + residuals) / 2,
            )
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper_bounds[i] - dual_coef[i], dual_coef[j] - lower_bounds[j])
        step = min((residuals[i] - residuals[j]) / curvature, max_step)
        dual_coef[[i, j]] += [step, -step]
        residuals -= step * (kernel[i] - kernel[j])


def svm_predictions(kernel, features, labels, c_value, test_features) -> np.ndarray:
    """Predict classes by one-vs-one voting with an exact ``kernel(left, right)``."""
    classes = np.unique(labels)
    votes = np.zeros((len(test_features), classes.max() + 1), int)
    for neg_class, pos_class in classes[np.transpose(np.triu_indices(len(classes), 1))]:
        mask = np.isin(labels, [neg_class, pos_class])
        signs = np.where(labels[mask] == pos_class, 1, -1)
        dual_coef, intercept, _ = svm_dual(
            kernel(features[mask], features[mask]), signs, np.full(len(signs), c_value)
        )
        scores = kernel(test_features, features[mask]) @ dual_coef + intercept
        votes[
            np.arange(len(test_features)), np.where(scores > 0, pos_class, neg_class)
        ] += 1
    return votes.argmax(axis=1)


def rbf_kernel(gamma: float):
    return lambda left, right: np.exp(
        gamma * (2 * left @ right.T - (left**2).sum(1)[:, None] - (right**2).sum(1))
    )
