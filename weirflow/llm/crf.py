"""A linear-chain conditional random field (CRF), with training and decoding vectorized across sequences.

Tokens from all sequences are concatenated. ``features`` holds feature IDs and has shape (templates, tokens). Score
arrays have shape (labels, tokens).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from weirflow.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    time_major_order,
)
from weirflow.llm.support.learning import Adam, softmax

# Decoding takes roughly this many time steps, regardless of sequence length.
SEGMENT_LENGTH = 256


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights indexed by (feature, label) and transition weights by (label, next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        num_iterations: int = 60,
        l2_penalty: float = 0.1,
    ) -> Crf:
        """Maximize the label likelihood with L2 regularization. ``shape`` is (number of features, number of labels)."""
        active_features, compact_ids = np.unique(features, return_inverse=True)
        weights = np.zeros((len(active_features) + shape[1], shape[1]), np.float32)
        compact_model = cls(
            weights[: len(active_features)], weights[len(active_features) :]
        )
        optimizer = Adam(weights)
        for _ in range(num_iterations if len(labels) else 0):
            optimizer.step(
                np.vstack(compact_model.gradient(compact_ids, labels, lengths))
                + l2_penalty * weights,
                0.25,
            )
        emissions = np.zeros(shape, np.float32)
        emissions[active_features] = compact_model.emissions
        return cls(emissions, compact_model.transitions)

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the emission and transition gradients of the negative log-likelihood using forward-backward."""
        order, steps = _steps(lengths)
        emission_factors = softmax(self._scores(features, order))
        transition_factors = np.exp(self.transitions)
        forward = emission_factors.copy()
        backward = np.ones_like(emission_factors)
        for prev, curr in steps:
            forward[:, curr] *= transition_factors.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)

        transition_grad = np.zeros_like(transition_factors)
        gold_labels = labels[order]
        for prev, curr in reversed(steps):
            weighted_backward = emission_factors[:, curr] * backward[:, curr]
            unnormalized_backward = transition_factors @ weighted_backward
            normalizer = (forward[:, prev] * unnormalized_backward).sum(axis=0)
            backward[:, prev] = unnormalized_backward / normalizer
            transition_grad += transition_factors * (
                (forward[:, prev] / normalizer) @ weighted_backward.T
            )
            np.subtract.at(transition_grad, (gold_labels[prev], gold_labels[curr]), 1)

        score_grad = forward * backward
        score_grad[gold_labels, np.arange(len(gold_labels))] -= 1
        feature_ids = features[:, order].ravel()
        emission_grads = [
            np.bincount(feature_ids, np.tile(row, len(features)), len(self.emissions))
            for row in score_grad
        ]
        return np.column_stack(emission_grads), transition_grad

    def decode(
        self, features: np.ndarray, lengths: np.ndarray, stretch: int = SEGMENT_LENGTH
    ) -> np.ndarray:
        """Return each sequence's most likely label path using the Viterbi algorithm. Ties go to the lower label.

        Long sequences are split into segments of at most ``stretch`` tokens and decoded in parallel. Each pass then
        propagates across segment boundaries until it converges, so the result matches decoding the whole sequence
        (Maleki et al. 2014).
        """
        segment_counts = -(-lengths // stretch)
        segment_starts = stretch * concat_ranges(0, segment_counts)
        segment_lengths = np.minimum(
            np.repeat(lengths, segment_counts) - segment_starts, stretch
        )
        boundaries = lengths_to_offsets(segment_lengths)[:-1][segment_starts > 0]
        order, steps = _steps(segment_lengths)
        inverse_order = np.empty_like(order)
        has_predecessor = np.ones(len(order) + 1, bool)
        inverse_order[order], has_predecessor[lengths_to_offsets(lengths)] = (
            np.arange(len(order)),
            False,
        )

        best_scores = self._scores(features, order)
        for prev, curr in steps:
            best_scores[:, curr] += self._arriving(best_scores[:, prev])
        stale_indices = boundaries
        while len(stale_indices):
            scores = self._scores(
                features[:, stale_indices], np.arange(len(stale_indices))
            )
            scores += self._arriving(best_scores[:, inverse_order[stale_indices - 1]])
            next_indices = (
                stale_indices[
                    (scores != best_scores[:, inverse_order[stale_indices]]).any(axis=0)
                ]
                + 1
            )
            best_scores[:, inverse_order[stale_indices]] = scores
            stale_indices = next_indices[has_predecessor[next_indices]]

        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = self._leading_to(path[curr], best_scores[:, prev])
        labels = path[inverse_order]
        stale_indices = boundaries - 1
        while len(stale_indices):
            new_labels = self._leading_to(
                labels[stale_indices + 1], best_scores[:, inverse_order[stale_indices]]
            )
            changed_indices = stale_indices[new_labels != labels[stale_indices]]
            labels[stale_indices] = new_labels
            stale_indices = changed_indices[has_predecessor[changed_indices]] - 1
        return labels

    def _arriving(self, best_scores: np.ndarray) -> np.ndarray:
        """Return the best incoming score for each label of the next tokens, given the current Viterbi scores."""
        incoming_scores = (best_scores[:, None] + self.transitions[:, :, None]).max(
            axis=0
        )
        # Only relative scores matter, so normalize them to avoid losing precision on very long sequences.
        return incoming_scores - incoming_scores[0]

    def _leading_to(
        self, next_labels: np.ndarray, best_scores: np.ndarray
    ) -> np.ndarray:
        return (best_scores + self.transitions.take(next_labels, axis=1)).argmax(axis=0)

    def _scores(self, features: np.ndarray, order: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.emissions.take(feature_ids, axis=0)
        return scores.take(order, axis=0).T.copy()


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the time-major token order and the (previous, current) token slices for each time step after the first."""
    order, offsets = time_major_order(lengths)
    bounds = offsets.tolist()
    triples = zip(bounds, bounds[1:], bounds[2:], strict=False)
    return order, [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in triples
    ]
