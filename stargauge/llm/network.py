"""A two-layer network with temperature-calibrated probabilities, fitted on a bounded sample and applied in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

from stargauge.llm.boosting import sigmoid

# Standardised inputs are cut off here, so that one wild component cannot decide alone.
_INPUT_CLIP = 8.0
# The decay rates of Adam's two moving averages.
_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.999
_TEMPERATURE_BOUNDS = (1 / 16, 16.0)


class Layers(NamedTuple):
    """Weights and biases of a hidden layer of rectified units, and of the output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        """The uncalibrated log odds of each row."""
        return self._hidden(x) @ self.output_weights + self.output_bias

    def gradient(self, x: np.ndarray, y: np.ndarray) -> Layers:
        """The slope of the mean logistic loss in every parameter, by backpropagation."""
        hidden = self._hidden(x)
        errors = (sigmoid(hidden @ self.output_weights + self.output_bias) - y) / len(y)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return Layers(
            x.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        )

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.hidden_weights + self.hidden_biases, 0)


@dataclass(frozen=True)
class Network:
    """Trained layers, with the standardisation before them and the ``temperature`` after."""

    centre: np.ndarray
    scale: np.ndarray
    layers: Layers
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        """The log odds of label 1 before calibration."""
        return self.layers.logits(_standardise(x, self.centre, self.scale))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return sigmoid(self.logits(x) / self.temperature)


@dataclass(frozen=True)
class Trainer:
    """Mini-batch Adam with weight decay and a falling learning rate.

    Inputs get Gaussian noise of ``input_noise`` standard deviations, which keeps a few labels from being memorised.
    """

    hidden_units: int = 32
    steps: int = 3000
    batch_rows: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    input_noise: float = 0.5
    seed: int = 0

    def fit(self, x: np.ndarray, y: np.ndarray, is_reserved: np.ndarray) -> Network:
        """Train on the rows that are not reserved, and choose the temperature on those that are.

        Without a row to train on, every probability is one half.
        """
        width = x.shape[1]
        if is_reserved.all():
            blank = Layers(np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
            return Network(np.zeros(width), np.ones(width), blank)
        seen = x[~is_reserved].astype(np.float64)
        centre = seen.mean(axis=0)
        scale = np.where(np.ptp(seen, axis=0) > 0, seen.std(axis=0), 1)
        layers = self._descend(_standardise(seen, centre, scale), y[~is_reserved])
        logits = layers.logits(_standardise(x[is_reserved], centre, scale))
        return Network(centre, scale, layers, fit_temperature(logits, y[is_reserved]))

    def _descend(self, x: np.ndarray, y: np.ndarray) -> Layers:
        rng = np.random.default_rng(self.seed)
        width = x.shape[1]
        units = self.hidden_units
        first = rng.normal(0, width**-0.5, (width, units))
        second = rng.normal(0, units**-0.5, units)
        layers = Layers(first, np.zeros(units), second, np.zeros(1))
        means, squares = (
            [np.zeros_like(values) for values in layers] for _ in range(2)
        )
        for step, rows in enumerate(
            islice(self._batches(len(y), rng), self.steps), start=1
        ):
            slopes = layers.gradient(
                x[rows] + rng.normal(0, self.input_noise, (len(rows), width)), y[rows]
            )
            rate = self.learning_rate * (1 - (step - 1) / self.steps)
            for values, slope, mean, square in zip(layers, slopes, means, squares):
                mean += (1 - _MOMENTUM) * (slope - mean)
                square += (1 - _SQUARED_MOMENTUM) * (slope * slope - square)
                spread = np.sqrt(square / (1 - _SQUARED_MOMENTUM**step)) + 1e-8
                values -= rate * (
                    mean / (1 - _MOMENTUM**step) / spread + self.weight_decay * values
                )
        return layers

    def _batches(self, n_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
        while True:
            yield from np.array_split(
                rng.permutation(n_rows), -(-n_rows // self.batch_rows)
            )


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """What to divide log odds by so that the labels are likeliest (Guo et al., 2017). Without any it is 1.

    Labels are softened by Laplace's rule, so that a few rows without an error do not make the model certain. The
    loss is convex in the inverse temperature, so bisection on its slope finds the minimum.
    """
    if not len(y):
        return 1.0
    targets, (low, high) = (len(y) * y + 1) / (len(y) + 2), _TEMPERATURE_BOUNDS
    for _ in range(50):
        middle = (low * high) ** 0.5
        is_too_sure = logits @ (sigmoid(logits / middle) - targets) > 0
        low, high = (middle, high) if is_too_sure else (low, middle)
    return middle


def _standardise(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return ((x - centre) / scale).clip(-_INPUT_CLIP, _INPUT_CLIP)
