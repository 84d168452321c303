"""A GRU language model over symbol ids, with a class-factored softmax.

Symbol ``s`` is member ``s % width`` of class ``s // width``, so P(s) = P(class) * P(member | class).
This replaces a softmax over the full vocabulary with two small ones. Documents are concatenated into
one array, each terminated by the ``END`` symbol, which resets the hidden state to zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

END = 0

_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Architecture:
    """Network dimensions: hidden state size, number of output classes and symbols per class."""

    hidden: int = 16
    classes: int = 32
    width: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.width

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (3, self.symbols, self.hidden),
            (3, self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.width, self.hidden + 1),
        ]


class Network:
    """A GRU whose layers are views of one flat weight vector, used for serialization, averaging and updates.

    ``inputs`` and ``recurrent`` hold the weights of the update gate, the reset gate and the candidate
    state, in that order. The last column of each output layer is its bias.
    """

    def __init__(
        self, architecture: Architecture, weights: np.ndarray | None = None
    ) -> None:
        end_offsets = np.cumsum([math.prod(shape) for shape in architecture.shapes])
        self.architecture = architecture
        self.weights = (
            np.zeros(end_offsets[-1], np.float32) if weights is None else weights
        )
        layers = zip(
            np.split(self.weights, end_offsets[:-1]), architecture.shapes, strict=True
        )
        self.inputs, self.recurrent, self.to_class, self.to_member = (
            layer.reshape(shape) for layer, shape in layers
        )

    def __reduce__(self) -> tuple:
        return Network, (self.architecture, self.weights)

    @classmethod
    def from_frequencies(
        cls, architecture: Architecture, counts: np.ndarray, seed: int = 0
    ) -> Network:
        """Initialize an untrained network that predicts the unigram distribution given by ``counts``."""
        network = cls(architecture)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.3, network.inputs.shape)
        network.inputs[0] += 1
        network.recurrent[:] = rng.normal(
            0, 0.5 / math.sqrt(architecture.hidden), network.recurrent.shape
        )
        counts_by_class = (
            counts.reshape(architecture.classes, architecture.width) + 0.01
        )
        network.to_class[:, -1] = np.log(
            counts_by_class.sum(axis=1) / counts_by_class.sum()
        )
        network.to_member[:, :, -1] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood, carrying the hidden state through the whole document.

        Documents are batched longest first and scored one window at a time. Finished documents are
        dropped from the batch.
        """
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        state = np.zeros((len(order), self.architecture.hidden), self.weights.dtype)
        totals = np.zeros(len(order))
        pos = 0
        while active := np.count_nonzero(lengths > pos):
            steps = (
                pos
                + np.arange(
                    max(
                        1,
                        min(_SCORING_BATCH_SIZE // active, lengths[active // 2] - pos),
                    )
                )[:, None]
            )
            indices = starts[:active] + np.minimum(steps, lengths[:active] - 1)
            states = np.empty((*indices.shape, self.architecture.hidden), state.dtype)
            state = state[:active]
            for step, input_ids in enumerate(symbols[indices - 1]):
                state = states[step] = self._advance(state, input_ids)[0]
            log_p = self._predict(
                states.reshape(indices.size, -1), symbols[indices].ravel()
            )[0].reshape(indices.shape)
            totals[order[:active]] += log_p.sum(
                axis=0, where=steps < lengths[:active], dtype=np.float64
            )
            pos += len(steps)
        return totals

    def gradient(
        self, state: np.ndarray, input_ids: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run truncated backpropagation through time over one window of shape (steps, batch size).

        Returns the gradient of the mean negative log-likelihood and the final hidden state.
        """
        hidden_size = self.architecture.hidden
        carry_mask = (input_ids != END).astype(state.dtype)[..., None]
        states = np.empty((*input_ids.shape, hidden_size), state.dtype)
        activations = []
        for step, symbols in enumerate(input_ids):
            prev_state = state * carry_mask[step]
            state, *gates = self._advance(prev_state, symbols)
            states[step] = state
            activations.append((prev_state, *gates))

        grads = Network(self.architecture, np.zeros_like(self.weights))
        grad_output = self._predict(
            states.reshape(-1, hidden_size), targets.ravel(), grads
        )[1].reshape(states.shape)
        grad_inputs = np.empty((3, *states.shape), state.dtype)
        recurrent_transposed = self.recurrent.transpose(0, 2, 1).copy()
        grad_state = np.zeros_like(state)
        for step in reversed(range(len(activations))):
            prev_state, update, reset, hidden_proj, candidate = activations[step]
            grad_state += grad_output[step]
            grad_carry = grad_state * update
            grad_candidate = grad_state - grad_carry
            grad_gates = np.empty((3, *state.shape), state.dtype)
            np.multiply(
                grad_candidate * update, prev_state - candidate, out=grad_gates[0]
            )
            np.multiply(
                grad_candidate, 1 - candidate * candidate, out=grad_inputs[2, step]
            )
            np.multiply(grad_inputs[2, step], reset, out=grad_gates[2])
            np.multiply(grad_gates[2] * hidden_proj, 1 - reset, out=grad_gates[1])
            grad_inputs[:2, step] = grad_gates[:2]
            grads.recurrent += prev_state.T @ grad_gates
            grad_state = (
                grad_carry + (grad_gates @ recurrent_transposed).sum(axis=0)
            ) * carry_mask[step]
        flat_indices = (
            input_ids.reshape(-1, 1).astype(np.intp) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for gate in range(3):
            np.add.at(
                grads.inputs[gate].reshape(-1),
                flat_indices,
                grad_inputs[gate].reshape(-1),
            )
        return grads.weights / targets.size, state

    def _advance(
        self, state: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step, returning the next state and the activations needed for backpropagation."""
        gates = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        update, reset, candidate = gates
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        return (
            candidate + update * (state - candidate),
            update,
            reset,
            hidden_proj[2],
            candidate,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probabilities of ``targets`` and, if ``grads`` is given, the gradient for ``states``.

        The output layer gradients are written to ``grads`` in place.
        """
        classes, members = np.divmod(targets, self.architecture.width)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        features = np.ones((len(order), self.architecture.hidden + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        class_slices = list(_runs_by_class(classes))

        class_scores = self.to_class @ features.T
        member_scores = np.empty((self.architecture.width, len(order)), states.dtype)
        for class_id, rows in class_slices:
            np.matmul(
                self.to_member[class_id], features[rows].T, out=member_scores[:, rows]
            )
        training = grads is not None
        log_p = _softmax(class_scores, classes[order], training) + _softmax(
            member_scores, members[order], training
        )
        if not training:
            return log_p[inverse_order], None

        grads.to_class[:] = class_scores @ features
        grad_features = class_scores.T @ self.to_class[:, :-1]
        for class_id, rows in class_slices:
            grads.to_member[class_id] = member_scores[:, rows] @ features[rows]
            grad_features[rows] += (
                member_scores[:, rows].T @ self.to_member[class_id, :, :-1]
            )
        return log_p[inverse_order], grad_features.take(inverse_order, axis=0)


class Trainer:
    """Trains a copy of a network with the Adam optimizer."""

    def __init__(self, network: Network, learning_rate: float) -> None:
        self.network = Network(network.architecture, network.weights.copy())
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._steps = 0

    def learn(self, symbols: np.ndarray, window: int, updates: int) -> None:
        """Train for one epoch over ``symbols`` in at most ``updates`` optimizer steps.

        The symbols are split into a batch of sequences, and the last one is padded by wrapping around
        to the start. Each sequence's hidden state is carried across windows.
        """
        batch_size = math.ceil(len(symbols) / (window * updates))
        shape = (batch_size, math.ceil(len(symbols) / batch_size))
        input_ids, targets = (
            np.resize(sequence, shape).T.copy()
            for sequence in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((batch_size, self.network.architecture.hidden), np.float32)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            grad, state = self.network.gradient(state, input_ids[steps], targets[steps])
            self._step(grad / max(1.0, float(np.linalg.norm(grad))))

    def _step(self, grad: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.99**self._steps)
            / (1 - 0.9**self._steps)
        )
        self.network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def _runs_by_class(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    start = 0
    for class_id, count in enumerate(np.bincount(classes).tolist()):
        if count:
            yield class_id, slice(start, start + count)
        start += count


def _softmax(
    logits: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log-softmax of each column at its target row.

    Always overwrites ``logits``. If ``compute_gradient`` is set, it holds the cross-entropy gradient on return.
    """
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_gradient:
        logits *= 1 / sum_exp
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(sum_exp)
