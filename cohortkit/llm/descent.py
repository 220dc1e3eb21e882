"""FTRL and Adam optimisers for training the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# The intercept is a constant feature. A large value lets it converge before the other weights absorb the bias.
_INTERCEPT_VALUE = 4.0

Examples = Callable[[], Iterable[tuple[np.ndarray, int]]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal for logistic regression on sparse rows (McMahan et al., 2013, algorithm 1).

    A coordinate's learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is its sum of squared gradients. Its
    weight stays at zero until its accumulated gradient ``z`` exceeds ``l1`` in magnitude. Each step drops a ``dropout``
    fraction of a row's features, so that features that usually co-occur also learn to classify short rows on their own.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    dropout: float = 0.5
    epochs: int = 6
    seed: int = 0

    def fit(
        self, rows: Sequence[np.ndarray], values: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit weights and intercept. Rows list distinct feature indices; feature ``j`` always has ``values[j]``."""
        rng = np.random.default_rng(self.seed)

        def shuffle_examples() -> Iterable[tuple[np.ndarray, int]]:
            return ((rows[i], labels[i]) for i in rng.permutation(len(rows)))

        return self._descend(shuffle_examples, values, rng)

    def fit_stream(
        self, examples: Examples, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Like :meth:`fit`, but out of core: ``examples`` is called once per epoch to stream the rows."""
        return self._descend(examples, values, np.random.default_rng(self.seed))

    def _descend(
        self, examples: Examples, values: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, float]:
        intercept_idx = len(values)
        values = np.append(values, _INTERCEPT_VALUE)
        z = np.zeros(len(values))
        n = np.zeros(len(values))
        for _ in range(self.epochs):
            for features, label in examples():
                keep_mask = rng.random(len(features) + 1) >= self.dropout
                keep_mask[-1] = True
                active_idx = np.append(features, intercept_idx)[keep_mask]
                row_values = values[active_idx]
                row_z = z[active_idx]
                row_n = n[active_idx]
                weights = self._weights(row_z, row_n)
                gradient = (sigmoid(weights @ row_values) - label) * row_values
                n[active_idx] = updated_n = row_n + gradient**2
                z[active_idx] = (
                    row_z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(row_n)) / self.alpha * weights
                )
        weights = self._weights(z, n)
        return weights[:-1], float(weights[-1]) * _INTERCEPT_VALUE

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.minimum(np.maximum(z, -self.l1), self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Mapping[str, np.ndarray], rate: float, decay: float = 0.0
    ):
        self.parameters = parameters
        self.rate = rate
        self.decay = decay
        self.steps = 0
        self.means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self.squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimisation step using the given gradients."""
        self.steps += 1
        for name, gradient in gradients.items():
            param = self.parameters[name]
            exp_avg = self.means[name]
            exp_avg_sq = self.squares[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**self.steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self.steps)) + 1e-8)
            )
            param -= self.rate * (direction + self.decay * param)
