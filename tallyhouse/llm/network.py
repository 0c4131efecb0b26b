"""A two-layer neural network in NumPy, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.training import log_loss, sigmoid

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002
# Hold out every fifth example to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)
# Clip inputs to this many standard deviations from the training mean.
_MAX_DEVIATION = 8


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @staticmethod
    def fit(inputs: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
        """Train on pre-shuffled examples. If either class is missing, the model predicts the smoothed positive rate."""
        rng = np.random.default_rng(0)
        num_features = inputs.shape[1]
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        initial_weights = rng.normal(
            0, num_features**-0.5, (num_features, hidden_units)
        )
        baseline = Network(
            np.zeros(num_features),
            np.ones(num_features),
            initial_weights,
            *np.zeros((2, hidden_units)),
            np.log([prior_odds]),
        )
        train_mask = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE > 0
        if len(np.unique(labels[train_mask])) < 2:
            return baseline
        network = replace(
            baseline,
            centre=inputs[train_mask].mean(axis=0),
            scale=inputs[train_mask].std(axis=0) + 1e-6,
        )
        network._descend(inputs[train_mask], labels[train_mask], rng)
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(inputs[~train_mask]), labels[~train_mask]
            ),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(self._standardised(inputs))[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return ((inputs - self.centre) / self.scale).clip(
            -_MAX_DEVIATION, _MAX_DEVIATION
        )

    def _forward(self, standardised: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = (standardised @ self.hidden_weights + self.hidden_bias).clip(min=0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy in place with Adam (Kingma and Ba, 2015), decaying the learning rate to zero."""
        standardised = self._standardised(inputs)
        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            hidden, logits = self._forward(standardised[batch_indices])
            output_error = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
            hidden_error = np.outer(output_error, self.output_weights) * (hidden > 0)
            gradients = [
                standardised[batch_indices].T @ hidden_error
                + _WEIGHT_DECAY * self.hidden_weights,
                hidden_error.sum(axis=0),
                hidden.T @ output_error + _WEIGHT_DECAY * self.output_weights,
                output_error.sum(),
            ]
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for parameter, first_moment, second_moment, gradient in zip(
                parameters, first_moments, second_moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy (Guo et al., 2017), or 1 if either class is missing.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, targets),
        )
    )
