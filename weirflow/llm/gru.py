"""A NumPy gated recurrent unit (GRU) network for next-symbol prediction.

The output layer is a class-factored softmax: one softmax over classes, then one over the members of the symbol's class.
With as many members per class as classes, a prediction costs twice the square root of the vocabulary size. Symbol ``s``
is member ``s % classes`` of class ``s // classes``. Hidden state arrays have one column per sequence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from weirflow.llm.support.arrays import slice_by_weight, find_runs, time_major_order
from weirflow.llm.support.learning import Adam, sigmoid, softmax

# Truncation length for backpropagation through time. The hidden state carries over between windows.
WINDOW = 16

_MAX_LANES = 512
_MIN_UPDATES = 96
_PREDICTIONS_AT_ONCE = 4096


@dataclass(frozen=True)
class GruShape:
    """Network dimensions. ``end`` is the end-of-sequence symbol, which is also the first input of the next sequence."""

    hidden: int
    classes: int
    end: int

    def parts(self) -> list[tuple[int, ...]]:
        """Return the shapes of the weight arrays, in the order ``Gru`` unpacks them."""
        hidden, classes = self.hidden, self.classes
        recurrent = [
            (classes * classes, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        return [
            *recurrent,
            (classes, hidden),
            (classes, 1),
            (classes, classes, hidden),
            (classes, classes, 1),
        ]


class Gru:
    """A GRU network whose weight arrays are views into the flat ``weights`` vector."""

    def __init__(self, shape: GruShape, weights: np.ndarray) -> None:
        self.shape, self.weights = shape, weights
        chunks = np.split(
            weights, np.cumsum([math.prod(dims) for dims in shape.parts()])[:-1]
        )
        views = [
            chunk.reshape(dims)
            for chunk, dims in zip(chunks, shape.parts(), strict=True)
        ]
        self.embedding, self.from_input, self.from_state, self.bias = views[:4]
        self.to_class, self.class_bias, self.to_member, self.member_bias = views[4:]

    @classmethod
    def untrained(cls, shape: GruShape, frequencies: np.ndarray, seed: int = 0) -> Gru:
        """Initialize a network with random weights and output biases that approximate the given symbol frequencies."""
        size = sum(math.prod(dims) for dims in shape.parts())
        network = cls(
            shape, np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        )
        by_class = frequencies.reshape(shape.classes, shape.classes, 1) + 1e-9
        network.class_bias[:] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given the preceding symbols in its sequence.

        ``symbols`` holds concatenated sequences of the given ``lengths``, each terminated by the end symbol.
        """
        order, step_offsets = time_major_order(lengths)
        inputs = np.roll(symbols, 1)[order]
        targets = symbols[order]
        state = np.zeros((self.shape.hidden, len(lengths)), self.weights.dtype)
        log_probs = np.empty(len(symbols), self.weights.dtype)
        for window in slice_by_weight(np.diff(step_offsets), _PREDICTIONS_AT_ONCE):
            span = slice(step_offsets[window.start], step_offsets[window.stop])
            bounds = (
                step_offsets[window.start : window.stop + 1] - span.start
            ).tolist()
            input_proj = (
                self.from_input @ self.embedding.take(inputs[span], axis=0).T
                + self.bias
            )
            states = []
            for start, stop in zip(bounds, bounds[1:], strict=False):
                state = self._advance(
                    input_proj[:, start:stop], state[:, : stop - start]
                )[0]
                states.append(state)
            log_probs[order[span]] = self._predict(
                np.concatenate(states, axis=1).T, targets[span]
            )[0]
        return log_probs

    def train(self, symbols: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Train for one epoch with truncated backpropagation, splitting the stream into a batch of sequences."""
        batch_size = min(max(len(symbols) // (WINDOW * _MIN_UPDATES), 1), _MAX_LANES)
        steps = math.ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(stream, (batch_size, steps)).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.shape.hidden, batch_size), self.weights.dtype)
        for start in range(0, steps, WINDOW):
            _, gradient, state = self.backpropagate(
                inputs[start:][:WINDOW], targets[start:][:WINDOW], state
            )
            # Smaller batches give noisier gradients, so scale down the learning rate.
            optimizer.step(gradient, learning_rate * (batch_size / _MAX_LANES) ** 0.25)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient w.r.t. ``weights`` and the final state for a (steps, batch) window."""
        hidden = self.shape.hidden
        embedded = self.embedding.take(inputs, axis=0)
        state_mask = (inputs != self.shape.end).astype(self.weights.dtype)
        cache, states = [], np.empty_like(embedded)
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            state, *activations = self._advance(
                self.from_input @ embedded[step].T + self.bias, prev_state
            )
            cache.append((prev_state, *activations))
            states[step] = state.T

        grads = Gru(self.shape, np.zeros_like(self.weights))
        log_probs, d_states = self._predict(
            states.reshape(-1, hidden), targets.ravel(), grads
        )
        d_states = d_states.reshape(states.shape)
        d_state = np.zeros_like(state)
        d_embedded = np.empty_like(states)
        for step, (prev_state, gates, state_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state += d_states[step].T
            d_carry = d_state * gates[:hidden]
            d_candidate = (d_state - d_carry) * (1 - candidate * candidate)
            d_proj = np.concatenate(
                [
                    d_state * (prev_state - candidate),
                    d_candidate * state_proj,
                    d_candidate,
                ]
            )
            d_proj[: 2 * hidden] *= gates * (1 - gates)
            grads.from_input += d_proj @ embedded[step]
            grads.bias += d_proj.sum(axis=1, keepdims=True)
            np.matmul(d_proj.T, self.from_input, out=d_embedded[step])
            d_proj[2 * hidden :] *= gates[hidden:]
            grads.from_state += d_proj @ prev_state.T
            d_state = (d_carry + self.from_state.T @ d_proj) * state_mask[step]
        flat_indices = inputs.astype(np.int64)[..., None] * hidden + np.arange(hidden)
        grads.embedding.flat = np.bincount(
            flat_indices.ravel(), d_embedded.ravel(), self.embedding.size
        )
        return -float(log_probs.mean()), grads.weights / targets.size, state

    def _advance(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step.

        Returns the next state, the update and reset gates, the candidate's recurrent term, and the candidate state.
        """
        hidden = self.shape.hidden
        recurrent = self.from_state @ state
        gates = sigmoid(input_proj[: 2 * hidden] + recurrent[: 2 * hidden])
        state_proj = recurrent[2 * hidden :]
        candidate = np.tanh(input_proj[2 * hidden :] + gates[hidden:] * state_proj)
        return (
            candidate + gates[:hidden] * (state - candidate),
            gates,
            state_proj,
            candidate,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Gru | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target given its row of ``states``.

        If ``grads`` is provided, also return the gradient of the summed loss w.r.t. the states, and write the output
        layer's gradients into ``grads``.
        """
        order = np.argsort(targets, kind="stable")
        rows = np.arange(len(order))
        inverse_order = np.empty_like(order)
        inverse_order[order] = rows
        states, (classes, members) = states[order], np.divmod(
            targets[order], self.shape.classes
        )
        blocks = [
            (classes[start], slice(start, start + count))
            for start, count in zip(*find_runs(classes), strict=True)
        ]

        class_probs = softmax(self.to_class @ states.T + self.class_bias)
        member_probs = softmax(
            np.hstack(
                [
                    self.to_member[c] @ states[span].T + self.member_bias[c]
                    for c, span in blocks
                ]
            )
        )
        log_probs = np.log(
            np.maximum(class_probs[classes, rows] * member_probs[members, rows], 1e-37)
        )
        if grads is None:
            return log_probs[inverse_order], None

        class_probs[classes, rows] -= 1
        member_probs[members, rows] -= 1
        grads.to_class[:], grads.class_bias[:, 0] = (
            class_probs @ states,
            class_probs.sum(axis=1),
        )
        d_states = class_probs.T @ self.to_class
        for c, span in blocks:
            grads.to_member[c], grads.member_bias[c, :, 0] = member_probs[
                :, span
            ] @ states[span], member_probs[:, span].sum(1)
            d_states[span] += member_probs[:, span].T @ self.to_member[c]
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)
