"""A small causal self-attention network in numpy, which predicts the class of the next token.

It is one layer of masked, scaled dot-product attention with a residual connection, between an embedding and a
softmax. Many windows are computed at once using batched matrix multiplication.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from math import gcd, log, prod
from typing import NamedTuple

import numpy as np

LOG2_E = 1 / log(2)
# Softmax denominators within this factor of 1 are numerically safe in float32.
MAX_SOFTMAX_SUM = 1e20
# At this block size, BLAS multiplies narrow matrices without copying them first, which is twice as fast.
ROWS_PER_MATMUL = 768


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. `width` must be even. Consecutive scoring windows of a text share `overlap` tokens."""

    context: int = 16
    overlap: int = 4
    width: int = 16
    embeddings: int = 2048
    classes: int = 64

    def shapes(self) -> list[tuple[int, ...]]:
        projection_shape = (self.width, self.width)
        return [
            (self.embeddings, self.width),
            (self.context, self.width),
            projection_shape,
            projection_shape,
            projection_shape,
            (self.width, self.classes),
            (self.classes,),
        ]

    def unpack(self, params: np.ndarray) -> "Weights":
        """Return the weights as views into the flat parameter vector used by the optimiser and Spark."""
        ends = np.cumsum([prod(shape) for shape in self.shapes()])
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(params, ends[:-1]), self.shapes())
            )
        )

    def initial_weights(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return random initial weights that predict the class priors regardless of context."""
        n_params = sum(prod(shape) for shape in self.shapes())
        params = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, n_params)
            .astype(np.float32)
        )
        weights = self.unpack(params)
        weights.output[:], weights.bias[:] = 0, np.log(np.maximum(class_priors, 1e-12))
        return params


class Weights(NamedTuple):
    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class ForwardPass:
    """The network's activations for a batch of windows, given the embedding index at each position.

    The first `skip` positions of each window serve only as context and produce no predictions.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, skip: int = 0):
        self._weights, self._inputs = weights, inputs
        self._embedded = embedded = weights.embedding.take(inputs, axis=0)
        embedded += weights.position
        # Scores depend on the query and key weights only through their product, so the embeddings can serve as keys.
        self._scaling = embedded.shape[-1] ** -0.5
        self._affinity = self._scaling * weights.query @ weights.key.T
        self._keys = _batch_transpose(embedded).copy()
        self._queries = queries = _project(embedded, LOG2_E * self._affinity)[:, skip:]
        ones, causal_mask = _ones_and_causal_mask(inputs.shape[1], embedded.dtype)
        self._attention, totals = _softmax_terms(
            lambda: queries @ self._keys, ones, causal_mask[skip:]
        )
        self._attention /= totals
        self._attended = self._attention @ embedded
        self._hidden = hidden = _project(self._attended, weights.value)
        hidden += embedded[:, skip:]
        # Apply the bias as a per-class factor on exp(logits) to avoid an extra pass over the widest array.
        self._prior = np.exp(weights.bias)
        self._odds, totals = _softmax_terms(
            lambda: _project(hidden, LOG2_E * weights.output), self._prior[:, None]
        )
        self._totals = totals[..., 0]

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each position."""
        odds = np.maximum(
            self._odds.take(self._places(targets)), np.finfo(self._odds.dtype).tiny
        )
        return np.log(odds) - np.log(self._totals) + self._weights.bias.take(targets)

    def gradient(self, targets: np.ndarray, loss_mask: np.ndarray) -> np.ndarray:
        """Return the flat gradient of the mean cross entropy over the positions selected by `loss_mask`.

        Requires a forward pass without `skip`. Activations are modified in place, so the pass can't be reused.
        """
        weights = self._weights
        embedded = self._embedded
        attention = self._attention
        # The logits' gradient is odds * prior * scale. The two factors are applied to narrower arrays instead.
        odds = self._odds
        scale = loss_mask / (self._totals * int(np.count_nonzero(loss_mask)))
        odds.ravel()[self._places(targets)] -= self._totals / self._prior.take(targets)
        scales = np.repeat(scale, embedded.shape[-1]).reshape(embedded.shape)
        grad_output = _outer_sum(self._hidden * scales, odds) * self._prior
        grad_hidden = _project(odds, (weights.output * self._prior).T)
        grad_hidden *= scales

        grad_value = _outer_sum(self._attended, grad_hidden)
        grad_attended = _project(grad_hidden, weights.value.T)
        grad_scores = grad_attended @ self._keys
        grad_scores -= _project(grad_scores * attention, np.ones_like(attention[0]))
        grad_scores *= attention
        grad_queries = grad_scores @ embedded
        grad_affinity = self._scaling * _outer_sum(embedded, grad_queries)
        grad_hidden += _batch_transpose(attention) @ grad_attended
        grad_hidden += _project(grad_queries, self._affinity.T)
        grad_scores *= 1 / LOG2_E
        grad_hidden += _batch_transpose(grad_scores) @ self._queries

        grads = Weights(
            embedding=_scatter_add(grad_hidden, self._inputs, len(weights.embedding)),
            position=grad_hidden.sum(axis=0),
            query=grad_affinity @ weights.key,
            key=grad_affinity.T @ weights.query,
            value=grad_value,
            output=grad_output,
            bias=(scale.ravel() @ odds.reshape(scale.size, -1)) * self._prior,
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=embedded.dtype)

    def _places(self, targets: np.ndarray) -> np.ndarray:
        """Return the flat index into `_odds` of each position's target class."""
        return (
            np.arange(targets.size).reshape(targets.shape) * self._odds.shape[-1]
            + targets
        )


class Adam:
    """The Adam optimiser, which updates a flat parameter vector in place."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._flat = params
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon keeps the moments of unused embeddings from decaying into subnormals, which are very slow.
        buffer = gradient + 1e-12
        # Moments are stored as decayed sums; their normalisation factors are folded into the learning rate.
        self._mean *= 0.9
        self._mean += buffer
        self._square *= 0.99
        self._square += np.square(buffer, out=buffer)
        np.sqrt(self._square, out=buffer)
        buffer += 1e-5
        np.divide(self._mean, buffer, out=buffer)
        buffer *= (
            self._learning_rate
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        self._flat -= buffer


def _reshape_to_blocks(values: np.ndarray) -> np.ndarray:
    return values.reshape(
        -1, gcd(values.size // values.shape[-1], ROWS_PER_MATMUL), values.shape[-1]
    )


def _project(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_reshape_to_blocks(values) @ np.ascontiguousarray(matrix)).reshape(
        *values.shape[:-1], -1
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_batch_transpose(_reshape_to_blocks(left)) @ _reshape_to_blocks(right)).sum(
        axis=0
    )


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)


def _scatter_add(
    vectors: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum vectors by row index. Numpy scatters one element at a time, so float pairs are viewed as complex numbers."""
    pairs = vectors.view(np.result_type(vectors, 1j))
    sums = np.zeros((n_rows, pairs.shape[-1]), pairs.dtype)
    np.add.at(
        sums.ravel(),
        _flat_indices(sums.shape).take(row_indices, axis=0).ravel(),
        pairs.ravel(),
    )
    return sums.view(vectors.dtype)


@cache
def _ones_and_causal_mask(
    positions: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return np.ones((positions, positions), dtype), np.tri(positions, dtype=dtype)


@cache
def _flat_indices(shape: tuple[int, int]) -> np.ndarray:
    return np.arange(prod(shape)).reshape(shape)


def _softmax_terms(
    compute_logits: Callable[[], np.ndarray],
    sum_weights: np.ndarray,
    mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masked base-2 softmax numerators, up to a factor per row, and their row sums weighted by `sum_weights`.

    Computing every row's maximum would dominate the cost, so it is subtracted only where overflow or underflow is a risk.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        terms = compute_logits()
        np.exp2(terms, out=terms)
        if mask is not None:
            terms *= mask
        totals = _project(terms, sum_weights)
    if 1 / MAX_SOFTMAX_SUM < totals.min() and totals.max() < MAX_SOFTMAX_SUM:
        return terms, totals
    unstable = ~(
        (1 / MAX_SOFTMAX_SUM < totals[..., 0]) & (totals[..., 0] < MAX_SOFTMAX_SUM)
    )
    rows = compute_logits()[unstable]
    if mask is not None:
        rows[mask[unstable.nonzero()[1]] == 0] = -np.inf
    terms[unstable] = rows = np.exp2(rows - rows.max(axis=-1, keepdims=True))
    totals[unstable] = rows @ sum_weights
    return terms, totals
