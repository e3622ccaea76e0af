"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from civitally.llm.words import lengths_to_offsets, concat_ranges

_LEARNING_RATE = 0.15


class Features(NamedTuple):
    """Sparse binary features for ``count`` items: item ``items[i]`` has feature ``slots[i]``."""

    count: int
    items: np.ndarray
    slots: np.ndarray


class Sequences(NamedTuple):
    """A batch of sequences; sequence ``i`` holds the items ``codes[bounds[i]:bounds[i + 1]]``."""

    features: Features
    codes: np.ndarray
    bounds: np.ndarray


class ChainModel(NamedTuple):
    """Emission weights indexed by (label, feature) and transitions by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray


class _Messages(NamedTuple):
    """Unary potentials and scaled forward and backward messages, indexed by (position, label)."""

    potentials: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        joint = self.forward * self.backward
        return joint / (joint @ np.ones((joint.shape[1], 1)))


def marginals(model: ChainModel, sequences: Sequences) -> np.ndarray:
    """Return the marginal probability of each label at each position, given the full sequence."""
    return _forward_backward(model, sequences).marginals()


def fit_chain(
    batches: Iterable[tuple[Sequences, np.ndarray]], n_labels: int, n_features: int
) -> ChainModel:
    """Maximize the conditional likelihood with one AdaGrad step per batch of labelled sequences."""
    model = ChainModel(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
    )
    accumulators = [np.ones_like(param) for param in model]
    # Each position has many features but one transition, so transitions need a higher learning rate.
    rates = _LEARNING_RATE, 4 * _LEARNING_RATE
    for sequences, labels in batches:
        gradients = likelihood_gradient(model, sequences, labels)
        for param, accumulator, rate, gradient in zip(
            model, accumulators, rates, gradients
        ):
            accumulator += gradient * gradient
            param += rate * gradient / np.sqrt(accumulator)
    return model


def likelihood_gradient(
    model: ChainModel, sequences: Sequences, labels: np.ndarray
) -> ChainModel:
    """Return the log-likelihood gradient: observed minus expected feature and transition counts."""
    messages = _forward_backward(model, sequences)
    features = sequences.features
    observed = np.eye(len(model.transitions))[labels]
    weight_grad = np.empty_like(model.weights)
    for row, residuals in zip(weight_grad, (observed - messages.marginals()).T):
        item_residuals = np.bincount(sequences.codes, residuals, features.count)
        row[:] = np.bincount(features.slots, item_residuals[features.items], len(row))

    curr = concat_ranges(
        sequences.bounds[:-1] + 1, np.maximum(np.diff(sequences.bounds) - 1, 0)
    )
    exp_trans = np.exp(model.transitions)
    alpha = messages.forward[curr - 1]
    weighted_beta = (messages.potentials * messages.backward)[curr]
    weighted_beta /= ((alpha @ exp_trans) * weighted_beta).sum(axis=1, keepdims=True)
    return ChainModel(
        weight_grad,
        observed[curr - 1].T @ observed[curr] - exp_trans * (alpha.T @ weighted_beta),
    )


def _forward_backward(model: ChainModel, sequences: Sequences) -> _Messages:
    """Run the forward-backward algorithm on all sequences together, one time step at a time.

    Positions are packed in time-major order with the longest sequences first, so the active
    sequences at each step always form a contiguous slice.
    """
    features = sequences.features
    scores = np.array(
        [
            np.bincount(features.items, row[features.slots], features.count)
            for row in model.weights
        ],
        float,
    )
    item_potentials = np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)

    lengths = np.diff(sequences.bounds)
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_idx = step_offsets[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    packed_codes = np.empty_like(packed_idx)
    packed_codes[packed_idx] = sequences.codes
    potentials = item_potentials.take(packed_codes, axis=0)

    exp_trans = np.exp(model.transitions)
    ones = np.ones_like(model.transitions)
    bounds = step_offsets.tolist()
    steps = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for prev, curr in steps:
        alpha = forward[prev].dot(exp_trans) * potentials[curr]
        forward[curr] = alpha / alpha.dot(ones)
    for prev, curr in reversed(steps):
        beta = (backward[curr] * potentials[curr]).dot(exp_trans.T)
        backward[prev] = beta / beta.dot(ones)
    return _Messages(
        *(array.take(packed_idx, axis=0) for array in (potentials, forward, backward))
    )
