"""A GRU network with a class-factored softmax, for training and inference within a single task.

The network predicts *units*: first the class of the next unit, then its slot in that class, so a
step costs two small softmaxes instead of one large one. Sequences are processed in batches, one
window of time steps at a time, and the hidden state is carried from each window into the next.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardflow.llm.batches import lengths_to_offsets

# End-of-document unit. As an input, it starts the next document and resets the hidden state.
END_UNIT = 0
UNIT_DTYPE = np.dtype("<u2")

BPTT_STEPS = 16
MAX_BATCH_SIZE = 512
MIN_UPDATES = 128
MAX_GRADIENT_NORM = 1.0

_MAX_SAFE_LOGIT = 70


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    restarted: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    admitted: np.ndarray
    candidate: np.ndarray
    change: np.ndarray
    after: np.ndarray


class GRUNetwork(NamedTuple):
    """GRU weights. The first axis of ``inputs`` and ``recurrent`` is update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    slot_weights: np.ndarray
    slot_biases: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, hidden: int, seed: int) -> GRUNetwork:
        """Initialize a network to predict in proportion to ``priors``, shaped (classes, slots)."""
        rng = np.random.default_rng(seed)
        weights = (
            rng.normal(0, 0.3, (3, priors.size, hidden)),
            rng.normal(0, 0.5 * hidden**-0.5, (3, hidden, hidden)),
            np.zeros((len(priors), hidden)),
            np.log(priors.sum(axis=1) / priors.sum()),
            np.zeros((*priors.shape, hidden)),
            np.log(priors / priors.sum(axis=1, keepdims=True)),
        )
        # Bias the update gates to a range of timescales so part of the state has a long memory.
        weights[0][0] -= np.linspace(0, 3, hidden)
        return cls(*(array.astype(np.float32) for array in weights))

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self])

    def with_flat(self, params: np.ndarray) -> GRUNetwork:
        """Return a network of the same shape whose weights are views of ``params``."""
        parts = np.split(params, np.cumsum([array.size for array in self])[:-1])
        return GRUNetwork(
            *(part.reshape(array.shape) for part, array in zip(parts, self))
        )

    def log_likelihoods(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Return each document's natural log-likelihood. Documents must end in ``END_UNIT``."""
        lengths = np.array([len(units) for units in documents])
        batch_size = int(np.clip(lengths.sum() // lengths.max(), 1, MAX_BATCH_SIZE))
        row_heap = [(0, row) for row in range(batch_size)]
        doc_slices = {}
        for index in np.argsort(-lengths, kind="stable").tolist():
            offset, row = row_heap[0]
            doc_slices[index] = (row, slice(offset, offset + len(documents[index])))
            heapq.heapreplace(row_heap, (offset + len(documents[index]), row))
        batch = np.full((batch_size, max(row_heap)[0]), END_UNIT, UNIT_DTYPE)
        for index, doc_slice in doc_slices.items():
            batch[doc_slice] = documents[index]

        log_probs = np.empty(batch.shape, self.inputs.dtype)
        state = self._blank_state(batch_size)
        for window, inputs, targets in _iter_bptt_windows(batch):
            states = np.stack([step.after for step in self._advance(inputs, state)])
            log_probs[:, window] = self._predict(states, targets)[0].T
            state = states[-1]
        return np.array(
            [
                log_probs[doc_slices[i]].sum(dtype=np.float64)
                for i in range(len(documents))
            ]
        )

    def trained(self, units: np.ndarray, learning_rate: float) -> GRUNetwork:
        """Return a copy trained with Adam for one epoch over concatenated documents."""
        batch_size = int(
            np.clip(len(units) // (BPTT_STEPS * MIN_UPDATES), 1, MAX_BATCH_SIZE)
        )
        # Smaller batches give noisier gradients, so scale the learning rate down.
        learning_rate *= (batch_size / MAX_BATCH_SIZE) ** 0.25
        batch = np.resize(units, (batch_size, -(-len(units) // batch_size)))
        params = self.flat()
        network = self.with_flat(params)
        state = self._blank_state(batch_size)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step, (window, inputs, targets) in enumerate(_iter_bptt_windows(batch), 1):
            _, grads, state = network.gradients(inputs, targets, state)
            grad = grads.flat() / targets.size
            grad /= max(1.0, float(np.linalg.norm(grad)) / MAX_GRADIENT_NORM)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            step_size = (
                learning_rate * (1 - window.start / batch.shape[1]) / (1 - 0.9**step)
            )
            params -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
        return network

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, GRUNetwork, np.ndarray]:
        """Return one window's loss, gradients (truncated at ``state``) and final hidden state."""
        steps = list(self._advance(inputs, state))
        grads = GRUNetwork(*map(np.zeros_like, self))
        log_probs, d_outputs = self._predict(
            np.stack([s.after for s in steps]), targets, grads
        )

        d_gates = np.empty((3, *d_outputs.shape), d_outputs.dtype)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        d_state = np.zeros_like(state)
        for t, step in reversed(list(enumerate(steps))):
            d_update, d_reset, d_hidden_proj = d_step_gates = d_gates[:, t]
            d_state += d_outputs[t]
            d_activation = d_state * step.update
            d_state -= d_activation
            d_candidate = d_activation * (1 - step.candidate * step.candidate)
            np.multiply(d_state, step.change, out=d_update)
            np.multiply(d_candidate, step.reset, out=d_hidden_proj)
            np.multiply(d_candidate - d_hidden_proj, step.admitted, out=d_reset)
            grads.recurrent[:] += step.before.T @ d_step_gates
            for d_state_from_gate in d_step_gates @ recurrent_transposed:
                d_state += d_state_from_gate
            d_state[step.restarted] = 0
            # The candidate's input projection bypasses the reset gate.
            d_step_gates[2] = d_candidate

        order = np.argsort(inputs.ravel(), kind="stable")
        counts = np.bincount(inputs.ravel())
        seen_units = np.flatnonzero(counts)
        d_sorted = d_gates.reshape(3, inputs.size, -1).take(order, axis=1)
        grads.inputs[:, seen_units] = np.add.reduceat(
            d_sorted, (counts.cumsum() - counts)[seen_units], axis=1
        )
        return -float(log_probs.sum()), grads, steps[-1].after

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((batch_size, self.inputs.shape[-1]), self.inputs.dtype)

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> Iterator[_StepCache]:
        # Both gates are sigmoids, computed as (1 + tanh(x / 2)) / 2 by halving the weights.
        scales = np.array([0.5, 0.5, 1], self.inputs.dtype)[:, None, None]
        embeddings = scales * self.inputs
        recurrent = scales * self.recurrent
        for units in inputs:
            (restarted,) = (units == END_UNIT).nonzero()
            prev_state = state.copy()
            prev_state[restarted] = 0
            input_proj = embeddings.take(units, axis=1)
            hidden_proj = prev_state @ recurrent
            gates = input_proj[:2]
            candidate = input_proj[2]
            gated_hidden = hidden_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates
            gated_hidden *= reset
            candidate += gated_hidden
            np.tanh(candidate, out=candidate)
            delta = candidate - prev_state
            delta *= update
            state = prev_state + delta
            yield _StepCache(
                restarted,
                prev_state,
                update,
                reset,
                gated_hidden,
                candidate,
                delta,
                state,
            )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: GRUNetwork | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, if ``grads`` is given, the state gradients.

        The output layer gradients are written to ``grads`` in place.
        """
        # Sort by unit so that the tokens of each class form a contiguous block.
        order = np.argsort(targets.ravel(), kind="stable")
        inverse_order = np.empty(targets.shape, np.int64)
        inverse_order.ravel()[order] = np.arange(len(order))
        sorted_states = states.reshape(targets.size, -1).take(order, axis=0)
        classes, slots = np.divmod(targets.take(order), self.slot_biases.shape[1])
        blocks = [
            slice(*ends)
            for ends in pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        ]

        class_logits = self.class_weights @ sorted_states.T
        class_logits += self.class_biases[:, None]
        slot_logits = np.empty(
            (self.slot_biases.shape[1], len(sorted_states)), sorted_states.dtype
        )
        for block, weights in zip(blocks, self.slot_weights):
            np.matmul(weights, sorted_states[block].T, out=slot_logits[:, block])
        slot_logits += self.slot_biases[: len(blocks)].T.repeat(
            np.bincount(classes), axis=1
        )
        options = {
            "may_overflow": self._may_overflow(),
            "to_gradient": grads is not None,
        }
        log_probs = _softmax(class_logits, classes, **options) + _softmax(
            slot_logits, slots, **options
        )
        if grads is None:
            return log_probs[inverse_order], None

        ones = np.ones(len(sorted_states), sorted_states.dtype)
        grads.class_weights[:] = class_logits @ sorted_states
        grads.class_biases[:] = class_logits @ ones
        d_states = class_logits.T @ self.class_weights
        for class_id, block in enumerate(blocks):
            grads.slot_weights[class_id] = slot_logits[:, block] @ sorted_states[block]
            grads.slot_biases[class_id] = slot_logits[:, block] @ ones[block]
            d_states[block] += slot_logits[:, block].T @ self.slot_weights[class_id]
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)

    def _may_overflow(self) -> bool:
        """Check whether ``exp`` may overflow. States lie in [-1, 1], so weights bound the logits."""
        layers = [
            (self.class_weights, self.class_biases),
            (self.slot_weights, self.slot_biases),
        ]
        return any(
            (np.abs(w).sum(axis=-1) + np.abs(b)).max() > _MAX_SAFE_LOGIT
            for w, b in layers
        )


def _iter_bptt_windows(
    batch: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each BPTT window with its inputs and targets, both shaped (steps, batch size)."""
    inputs = np.insert(batch[:, :-1], 0, END_UNIT, axis=1)
    for start in range(0, batch.shape[1], BPTT_STEPS):
        window = slice(start, start + BPTT_STEPS)
        yield window, inputs[:, window].T.copy(), batch[:, window].T.copy()


def _softmax(
    logits: np.ndarray, targets: np.ndarray, may_overflow: bool, to_gradient: bool
) -> np.ndarray:
    """Return the log probability of each column's target.

    Overwrites ``logits`` in place; with ``to_gradient``, it then holds the gradient of the loss.
    """
    if may_overflow:
        logits -= logits.max(axis=0)
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    target_logits = logits.take(target_indices)
    exp_sums = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    if to_gradient:
        logits *= 1 / exp_sums
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums)
