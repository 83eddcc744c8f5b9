"""Multinomial logistic regression on sparse examples, with probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser (McMahan et al., 2013) with elastic-net penalty."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit and return a weight matrix of shape ``(n_features, n_classes)``.

        Each example is a tuple of unique feature indices, their values and a class label.
        """
        z, grad_sq_sums = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                active_z = z.take(features, axis=0)
                grad_sq_sum = grad_sq_sums.take(features, axis=0)
                weights = self._weights(active_z, grad_sq_sum)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_sq_sums[features] = new_grad_sq_sum = (
                    grad_sq_sum + gradient * gradient
                )
                sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.rate
                z[features] = active_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sums)) / self.rate + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss.

    Applies label smoothing equivalent to one extra example with a uniform label. Otherwise a
    perfectly classified sample would drive the temperature to zero and every confidence to one.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def log_loss(temperature: float) -> float:
        return -(
            targets * np.log(softmax(logits.astype(float) / temperature) + 1e-300)
        ).sum()

    return float(min(np.geomspace(0.02, 50, 200), key=log_loss))
