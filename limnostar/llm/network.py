"""Two-layer MLP for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from limnostar.llm.optimizer import Adam

_HIDDEN_UNITS = 48
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002
# Hold out every Nth row from training to fit the temperature, provided that yields enough rows.
_CALIBRATION_STRIDE = 5
_MIN_CALIBRATION_ROWS = 20
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)
# Clip z-scores so that no single feature dominates the prediction for an outlier text.
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with standardized inputs, one ReLU hidden layer and a single output."""

    mean: np.ndarray
    spread: np.ndarray
    scales: np.ndarray | float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Standardize, clip and scale the features for the first layer."""
        z_scores = (features - self.mean) / self.spread
        return z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) * self.scales

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        # Unlike matmul, these sums give the same result regardless of a row's position in the batch.
        hidden = np.einsum("ij,jk->ik", self.standardize(features), self.hidden_weights)
        activations = (hidden + self.hidden_bias).clip(min=0)
        return (activations * self.output_weights).sum(axis=1) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray | float = 1.0,
    seed: int = 0,
) -> MlpClassifier:
    """Train and calibrate on pre-shuffled rows. With no rows, the model always predicts 0.5.

    ``scales`` sets each feature's standard deviation at the input to the first layer.
    """
    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == 0
    if is_holdout.sum() < _MIN_CALIBRATION_ROWS:
        return _fit_weights(features, labels, scales, seed)
    model = _fit_weights(features[~is_holdout], labels[~is_holdout], scales, seed)
    temperature = fit_temperature(
        model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimizes log loss.

    Labels are smoothed with one pseudo-error per class, as in Platt scaling. Otherwise, a small
    sample with no errors would produce overconfident probabilities.
    """
    class_counts = np.where(labels == 1, labels.sum(), len(labels) - labels.sum())
    targets = np.abs(labels - 1 / (class_counts + 2))
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, scales: np.ndarray | float, seed: int
) -> MlpClassifier:
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    weights = [
        rng.normal(scale=0.1 / n_features**0.5, size=(n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not n_rows:
        return MlpClassifier(
            np.zeros(n_features), np.ones(n_features), scales, *weights
        )
    std = features.std(axis=0, dtype=float) + 0.01
    model = MlpClassifier(features.mean(axis=0, dtype=float), std, scales, *weights)

    inputs = model.standardize(features)
    optimizer = Adam(weights)
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.integers(n_rows, size=_BATCH_SIZE)
        gradients = _compute_gradients(
            model, inputs[batch_indices], labels[batch_indices]
        )
        optimizer.descend(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return model


def _compute_gradients(
    model: MlpClassifier, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = (inputs @ model.hidden_weights + model.hidden_bias).clip(min=0)
    predicted = _sigmoid(hidden @ model.output_weights + model.output_bias)
    errors = (predicted - labels) / len(labels)
    hidden_errors = np.outer(errors, model.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * model.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_DECAY * model.output_weights,
        errors.sum(keepdims=True),
    ]
