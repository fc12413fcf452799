"""A log-bilinear model of symbol sequences (Mnih and Hinton, 2007), trained by noise-contrastive estimation
(Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted embedding. A symbol's
score is its bias plus the dot product of its output embedding with that prediction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyfold.llm.words import concat_ranges

# End-of-sequence symbol, also used to pad the context at the start of a sequence.
BOUNDARY = 0
_BATCH_TOKENS = 2_048
_MIN_STEPS = 64
# Decay rates of Adam's first and second moment estimates (Kingma and Ba, 2015).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


class LogBilinearNetwork(NamedTuple):
    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> LogBilinearNetwork:
        """Initialise a network that predicts ``frequencies`` regardless of context."""
        inputs = np.random.default_rng(seed).normal(
            0, 0.1, (len(frequencies), dimensions)
        )
        positions = np.tile(np.eye(dimensions), (context_size, 1))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, positions, 0 * inputs, np.log(frequencies))
            )
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def viewing(self, flat_params: np.ndarray) -> LogBilinearNetwork:
        """Return a network of the same shape whose parameters are views of ``flat_params``."""
        segments = np.split(flat_params, np.cumsum([param.size for param in self])[:-1])
        return LogBilinearNetwork(
            *(values.reshape(param.shape) for values, param in zip(segments, self))
        )

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's context window: the preceding symbols in its sequence, nearest first."""
        columns = []
        for distance in range(1, len(self.positions) // self.inputs.shape[1] + 1):
            columns.append(np.roll(symbols, distance))
            columns[-1][
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), distance))
            ] = BOUNDARY
        return np.column_stack(columns)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's probability, using an exact softmax over all symbols.

        Logits are additive over context positions, so their exponentials multiply. One matrix product therefore gives
        the normalisers for all tokens whose contexts differ only in the two nearest symbols.
        """
        contexts, log_probs = self.contexts(symbols, offsets), np.empty(len(symbols))
        dimensions = self.inputs.shape[1]
        projections = (self.positions.astype(float) @ self.outputs.T).reshape(
            -1, dimensions, len(self.outputs)
        )
        if len(projections) == 1:
            contexts, projections = (
                np.c_[contexts, 0 * contexts],
                np.r_[projections, 0 * projections],
            )
        for token_indices in _group_identical_rows(contexts[:, 2:]):
            (lag1_symbols, lag1_codes), (lag2_symbols, lag2_codes) = (
                _factorize(contexts[token_indices, distance]) for distance in (0, 1)
            )
            base_logits = self.biases + np.tensordot(
                self.inputs[contexts[token_indices[0], 2:]], projections[2:], 2
            )
            logit_terms = (
                self.inputs[lag1_symbols] @ projections[0] + base_logits,
                self.inputs[lag2_symbols] @ projections[1],
            )
            lag1_logits, lag2_logits = (
                term - term.max(axis=1, keepdims=True) for term in logit_terms
            )
            normalisers = np.exp(lag1_logits) @ np.exp(lag2_logits).T
            targets = symbols[token_indices]
            log_probs[token_indices] = (
                lag1_logits[lag1_codes, targets]
                + lag2_logits[lag2_codes, targets]
                - np.log(normalisers[lag1_codes, lag2_codes])
            )
        return log_probs

    def trained_on(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        noise_probs: np.ndarray,
        noise_count: int,
        learning_rate: float,
        seed: int,
    ) -> LogBilinearNetwork:
        """Return a copy of the network trained for one shuffled epoch, sampling noise from ``noise_probs``."""
        rng = np.random.default_rng(seed)
        parameters = self.flat()
        network = self.viewing(parameters)
        contexts = self.contexts(symbols, offsets)
        log_noise = np.log(noise_count * noise_probs).astype(np.float32)
        steps = min(max(len(symbols) // _BATCH_TOKENS, _MIN_STEPS), len(symbols))
        noise_samples = rng.choice(
            len(noise_probs), (steps, noise_count), p=noise_probs
        )
        first_moment, second_moment = np.zeros((2, len(parameters)), np.float32)
        for step, batch in enumerate(
            np.array_split(rng.permutation(len(symbols)), steps), 1
        ):
            gradient = network.gradient(
                contexts.take(batch, axis=0),
                symbols[batch],
                noise_samples[step - 1],
                log_noise,
            ).flat()
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            bias_correction = (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
            parameters -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        return network

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_samples: np.ndarray,
        log_noise: np.ndarray,
    ) -> LogBilinearNetwork:
        """Return the gradient of the mean noise-contrastive loss, with ``noise_samples`` shared across the batch."""
        context_embeddings = self.inputs.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        target_embeddings = self.outputs.take(targets, axis=0)
        noise_embeddings = self.outputs[noise_samples]
        predicted = context_embeddings @ self.positions
        logit_offsets = self.biases - log_noise
        target_grad = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_embeddings)
                + logit_offsets[targets]
            )
            - 1
        ) / len(targets)
        noise_grad = _sigmoid(
            predicted @ noise_embeddings.T + logit_offsets[noise_samples]
        ) / len(targets)
        predicted_grad = (
            target_grad[:, None] * target_embeddings + noise_grad @ noise_embeddings
        )
        scored_symbols = np.concatenate([targets, noise_samples])
        return LogBilinearNetwork(
            _sum_by_symbol(
                contexts.ravel(), predicted_grad @ self.positions.T, self.inputs.shape
            ),
            context_embeddings.T @ predicted_grad,
            _sum_by_symbol(
                scored_symbols,
                np.vstack([target_grad[:, None] * predicted, noise_grad.T @ predicted]),
                self.outputs.shape,
            ),
            np.bincount(
                scored_symbols,
                np.append(target_grad, noise_grad.sum(axis=0)),
                len(logit_offsets),
            ).astype(logit_offsets.dtype),
        )


def _group_identical_rows(matrix: np.ndarray) -> list[np.ndarray]:
    """Return one array of row indices for each distinct row."""
    order = np.lexsort(matrix.T) if matrix.size else np.arange(len(matrix))
    return np.split(
        order, np.flatnonzero(np.diff(matrix[order], axis=0).any(axis=1)) + 1
    )


def _factorize(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct symbols and each input's index into them, without running a sort."""
    is_present = np.bincount(symbols) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1)[symbols]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_symbol(
    symbols: np.ndarray, vectors: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    sums = np.zeros(shape[0] * shape[1], vectors.dtype)
    np.add.at(
        sums,
        np.arange(len(sums)).reshape(shape).take(symbols, axis=0).ravel(),
        vectors.ravel(),
    )
    return sums.reshape(shape)
