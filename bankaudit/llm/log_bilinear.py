"""A log-bilinear language model trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A symbol's
score is the dot product of its embedding with that vector, plus a bias. Training only discriminates observed symbols
from unigram noise, so it needs no sum over the vocabulary; scoring computes that sum to normalise the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from bankaudit.llm.arrays import concat_ranges

TOKENS_PER_STEP = 1024
TOKENS_PER_NOISE_DRAW = 64
NUM_NOISE_SAMPLES = 16
LEARNING_RATE = 0.15

# Block sizes chosen to fit in the CPU cache.
_CONTEXTS_PER_PRODUCT = 128
_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class LogBilinearModel:
    """`state` holds the weights and AdaGrad's squared-gradient sums as two flat rows, so models can be averaged.

    Scores are relative to `frequencies`, so an untrained model is the unigram model.
    """

    frequencies: np.ndarray
    context: int
    width: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, width: int, seed: int
    ) -> LogBilinearModel:
        num_params = (2 * len(frequencies) + 1 + context * width) * width + len(
            frequencies
        )
        model = cls(
            frequencies,
            context,
            width,
            np.array([np.zeros(num_params), np.ones(num_params)], np.float32),
        )
        input_emb, position_weights, _ = model._unflatten(model.state[0])
        input_emb[:] = np.random.default_rng(seed).normal(
            0, width**-0.5, input_emb.shape
        )
        position_weights[:] = np.tile(np.eye(width), (context, 1)) / context**0.5
        return model

    def contexts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each symbol's context, nearest first. Positions before the start of a text get a padding symbol."""
        positions = concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
        lags = range(1, self.context + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), len(self.frequencies))
                for lag in lags
            ],
            1,
        )

    def train(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch in random order. A few tokens are repeated to fill the last noise-sharing group."""
        num_draws = -(-len(symbols) // TOKENS_PER_NOISE_DRAW)
        order = np.resize(
            rng.permutation(len(symbols)), (num_draws, TOKENS_PER_NOISE_DRAW)
        )
        noise = rng.choice(
            len(self.frequencies), (num_draws, NUM_NOISE_SAMPLES), p=self.frequencies
        )
        weights, squared_grad_sums = self.state
        draws_per_step = TOKENS_PER_STEP // TOKENS_PER_NOISE_DRAW
        for start in range(0, num_draws, draws_per_step):
            indices = order[start : start + draws_per_step].ravel()
            gradient = self.gradient(
                contexts.take(indices, axis=0),
                symbols[indices],
                noise[start : start + draws_per_step],
            )
            squared_grad_sums += gradient**2
            weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE objective. Each row of `noise` is shared by an equal-sized group of tokens."""
        _, position_weights, output_emb = self._unflatten(self.state[0])
        context_emb, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, self.width + 1)
        target_emb = output_emb.take(symbols, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        target_error = _sigmoid(
            log_noise_ratio - np.einsum("ij,ij->i", predicted, target_emb)
        )[:, None]
        noise_error = _sigmoid(grouped @ noise_emb.mT - log_noise_ratio)

        grad_predicted = (
            target_error * target_emb
            - (noise_error @ noise_emb).reshape(predicted.shape)
        )[:, :-1]
        gradient = np.zeros_like(self.state[0])
        grad_inputs, grad_positions, grad_outputs = self._unflatten(gradient)
        _add_to_rows(grad_outputs, symbols, target_error * predicted)
        _add_to_rows(grad_outputs, noise, -(noise_error.mT @ grouped))
        _add_to_rows(grad_inputs, contexts, grad_predicted @ position_weights.T)
        grad_positions[:] = context_emb.T @ grad_predicted
        return gradient

    def scores(self, contexts: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of every symbol given each context."""
        return self._predict(contexts)[1] @ self._outputs_with_frequencies().T

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's probability. Each distinct context is normalised only once."""
        keys = np.zeros(len(contexts), np.int64)
        for column in contexts.T:
            keys, unique_keys = pd.factorize(
                keys * (len(self.frequencies) + 1) + column
            )
        unique_indices = np.empty(len(unique_keys), np.int64)
        unique_indices[keys] = np.arange(len(keys))
        _, predicted = self._predict(contexts[unique_indices])
        output_emb = self._outputs_with_frequencies()

        normalisers, target_scores = [], []
        for block in np.array_split(
            predicted, 1 + len(predicted) // _CONTEXTS_PER_PRODUCT
        ):
            scores = output_emb @ block.T
            max_scores = scores.max(axis=0)
            scores -= max_scores
            normalisers.append(
                max_scores + np.log(np.exp(scores, out=scores).sum(axis=0))
            )
        for rows, targets in np.array_split(
            np.stack([keys, symbols]), 1 + len(keys) // _TOKENS_PER_PRODUCT, axis=1
        ):
            target_scores.append(
                np.einsum(
                    "ij,ij->i",
                    predicted.take(rows, axis=0),
                    output_emb.take(targets, axis=0),
                )
            )
        return (
            np.concatenate(target_scores, dtype=np.float64)
            - np.concatenate(normalisers)[keys]
        )

    def _outputs_with_frequencies(self) -> np.ndarray:
        output_emb = self._unflatten(self.state[0])[2].copy()
        output_emb[:, -1] += np.log(self.frequencies)
        return output_emb

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        input_emb, position_weights, _ = self._unflatten(self.state[0])
        context_emb = input_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.width + 1), self.state.dtype)
        predicted[:, :-1] = context_emb @ position_weights
        return context_emb, predicted

    def _unflatten(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, the stacked position matrices, and the output embeddings with biases."""
        num_input_rows = len(self.frequencies) + 1
        input_params = flat[
            : (num_input_rows + self.context * self.width) * self.width
        ].reshape(-1, self.width)
        return (
            input_params[:num_input_rows],
            input_params[num_input_rows:],
            flat[input_params.size :].reshape(-1, self.width + 1),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())
