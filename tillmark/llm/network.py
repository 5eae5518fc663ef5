"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.0003
_CALIBRATION_FRACTION = 0.2
_MAX_Z_SCORE = 8
_TEMPERATURES = np.geomspace(1 / 16, 16, 401)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """Model parameters: input scaling, weights and biases of both layers, and temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled inputs, hidden activations and uncalibrated logits for each row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        scaled = (features - self.centre) / self.scale
        inputs = scaled.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of features."""
        return _sigmoid(self.forward(features)[2] / self.temperature)


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise cross-entropy with Adam, updating the network's parameters in place."""
    moments = [np.zeros((2, *param.shape)) for param in network.layers]
    hidden_weights, _, output_weights, _ = network.layers
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden, logits = network.forward(features[batch_idx])
        error = (_sigmoid(logits) - labels[batch_idx]) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * output_weights,
            error.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.layers, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    The labels are smoothed as in Platt scaling, so that a small, perfectly classified sample does
    not push every probability to 0 or 1.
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


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 42) -> Network:
    """Train on 80% of the rows and calibrate on the rest. With no rows, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    layers = (
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    shuffled_idx = rng.permutation(len(labels))
    calibration_idx, train_idx = np.split(
        shuffled_idx, [int(_CALIBRATION_FRACTION * len(labels))]
    )
    network = Network(
        features[train_idx].mean(axis=0), features[train_idx].std(axis=0) + 1e-6, layers
    )
    _train_with_adam(network, features[train_idx], labels[train_idx], rng)
    logits = network.forward(features[calibration_idx])[2]
    return replace(
        network, temperature=fit_temperature(logits, labels[calibration_idx])
    )
