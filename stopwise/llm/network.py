"""A small two-layer neural network with probabilities calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 3000
BATCH_ROWS = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.001

# One in this many examples is held out from training to fit the temperature.
CALIBRATION_SHARE = 6


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward((features - self.centre) / self.scale, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _forward(
    inputs: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    w_hidden, b_hidden, w_out, b_out = weights
    hidden = np.maximum(inputs @ w_hidden + b_hidden, 0)
    return hidden, hidden @ w_out + b_out


def _compute_gradients(
    inputs: np.ndarray, labels: np.ndarray, weights: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    """Return the gradients of the mean log loss with weight decay."""
    w_hidden, _, w_out, _ = weights
    hidden, logits = _forward(inputs, weights)
    d_logits = (_sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, w_out) * (hidden > 0)
    return [
        inputs.T @ d_hidden + WEIGHT_DECAY * w_hidden,
        d_hidden.sum(0),
        hidden.T @ d_logits + WEIGHT_DECAY * w_out,
        d_logits.sum(),
    ]


def _train(
    network: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update the weights in place using Adam, with a learning rate that decays linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in network.weights]
    second_moments = [np.zeros_like(weight) for weight in network.weights]
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        gradients = _compute_gradients(
            (features[batch] - network.centre) / network.scale,
            labels[batch],
            network.weights,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            network.weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence from a few easy examples.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    temperatures = np.geomspace(0.1, 10, 201)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Fit a classifier to already shuffled examples with 0/1 labels. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    w_hidden = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    weights = w_hidden, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)
    if not len(labels):
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), weights)
    network = MLPClassifier(
        features.mean(axis=0, dtype=float), features.std(axis=0) + 1e-3, weights
    )
    is_holdout = np.arange(len(labels)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    _train(network, features[~is_holdout], labels[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )
