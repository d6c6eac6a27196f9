"""A small two-layer MLP classifier calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH = 128
_STEPS = 3000
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, (features - self.mean) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, seed: int = 0
) -> MLPClassifier:
    """Train on 80% of each class and calibrate the temperature on the held-out 20%.

    If either class is missing, the model predicts the Laplace-smoothed frequency of label 1 for every row.
    """
    n_rows, n_features = features.shape
    if labels.sum() in (0, n_rows):
        odds = (labels.sum() + 1) / (n_rows - labels.sum() + 1)
        bias_only_weights = [
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        ]
        return MLPClassifier(
            np.zeros(n_features), np.ones(n_features), bias_only_weights
        )

    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    is_held_out = rank_in_class % _CALIBRATION_STRIDE == 0
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    model = MLPClassifier(
        mean,
        scale,
        _train(
            (features[~is_held_out] - mean) / scale,
            labels[~is_held_out],
            n_hidden,
            seed,
        ),
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_held_out]), labels[is_held_out]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, with a weak prior centred on 1.

    Without the prior, a perfectly classified set would drive the temperature to zero.
    """
    temperatures = np.exp(np.linspace(-3, 3, 241))
    margins = np.where(labels == 1, logits, -logits)
    losses = [
        np.logaddexp(0, -margins / t).sum() + np.log(t) ** 2 for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _train(
    inputs: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int
) -> list[np.ndarray]:
    """Minimise log loss with Adam, using random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH)
        hidden, logits = _forward(weights, inputs[batch_indices])
        logit_grads = (_sigmoid(logits) - labels[batch_indices]) / _BATCH
        hidden_grads = np.outer(logit_grads, weights[2]) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_grads + _WEIGHT_DECAY * weights[0],
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * weights[2],
            logit_grads.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
