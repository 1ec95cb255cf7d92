"""A two-layer MLP binary classifier, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-3
# Every nth row of each class is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class MLPClassifier:
    """A fitted MLP. ``layers`` holds the hidden layer's weights and biases, then the output's."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train and calibrate a classifier on pre-shuffled rows labelled 0 or 1.

    If either class is missing, returns a constant model that predicts the smoothed positive
    rate (0.5 for empty input).
    """
    num_features = features.shape[1]
    num_pos = int(labels.sum())
    if num_pos in (0, len(labels)):
        log_odds = np.log([(num_pos + 1) / (len(labels) - num_pos + 1)])
        constant_params = [
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        ]
        return MLPClassifier(
            np.zeros(num_features), np.ones(num_features), constant_params
        )

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    x_train = features[~is_holdout]
    centre = x_train.mean(axis=0)
    scale = x_train.std(axis=0) + 1e-3
    model = MLPClassifier(
        centre,
        scale,
        _optimize_with_adam((x_train - centre) / scale, labels[~is_holdout], seed),
    )
    if not is_holdout.any():
        return model
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Uses Platt's label smoothing so perfectly separated data cannot drive the temperature to zero.
    """
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    params: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = params
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias[0]


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    weights, _, output_weights, _ = params
    hidden, logits = _forward(params, inputs)
    errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + WEIGHT_DECAY * weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _optimize_with_adam(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = inputs.shape[1]
    params = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(params, inputs[batch], labels[batch])
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params
