"""Numerical utilities shared by the lightweight models."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each column of logits to probabilities, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates ``weights`` in place."""

    def __init__(
        self, weights: np.ndarray, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._weights = weights
        self._decay, self._square_decay = beta1, beta2
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Take one descent step, changing each weight by at most roughly ``learning_rate``."""
        self._steps += 1
        self._mean += (1 - self._decay) * (gradient - self._mean)
        self._square += (1 - self._square_decay) * (gradient * gradient - self._square)
        gradient_rms = (
            np.sqrt(self._square / (1 - self._square_decay**self._steps)) + 1e-7
        )
        self._weights -= (
            learning_rate / (1 - self._decay**self._steps) * self._mean / gradient_rms
        )


class HashIndex:
    """An index over a small set of 64-bit hashes, optimized for large batches of lookups that mostly miss."""

    _BITS = 18

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._maybe = np.zeros(2**self._BITS, bool)
        self._maybe[self._slots(hashes)] = True

    def __len__(self) -> int:
        return len(self._order)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in ``hashes`` and its position in the array the index was built from."""
        candidates = np.flatnonzero(self._maybe[self._slots(hashes)])
        ranks = np.searchsorted(self._sorted[:-1], hashes[candidates])
        is_match = self._sorted[ranks] == hashes[candidates]
        return candidates[is_match], self._order[ranks[is_match]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._BITS)).view(np.int64)
