"""A two-layer binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 48
_STEPS, _BATCH_ROWS = 3000, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)


class Network(NamedTuple):
    """A network with standardised inputs, a ReLU hidden layer and one temperature-scaled output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train and calibrate a network on rows that are already shuffled.

    The temperature is fitted on a 20% holdout set, using a network trained on the other rows. The
    returned network is then trained on all rows. With no training rows, it always predicts 0.5.
    """
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_EVERY == 0
    initial_network = _train(features[~is_holdout], labels[~is_holdout])
    temperature = fit_temperature(
        initial_network.logits(features[is_holdout]), labels[is_holdout]
    )
    return _train(features, labels)._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Platt's label smoothing prevents overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    """Compute the gradient of mean log loss plus weight decay for each array in ``layers``."""
    hidden_weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, inputs)
    error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]


def _train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    layers = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), layers)
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _gradients(layers, inputs[batch], labels[batch])
        for layer, (first_moment, second_moment), gradient in zip(
            layers, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            layer -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, layers)
