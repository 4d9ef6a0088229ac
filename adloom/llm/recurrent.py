"""A gated recurrent unit (GRU) layer over symbols, with backpropagation through time and an Adam optimizer.

Sequences are batched to amortize NumPy call overhead. Symbols have shape (steps, batch) and hidden
states (steps, batch, hidden_size). The gate order is reset, update, candidate.
"""

from collections.abc import Sequence

import numpy as np

Layer = Sequence[np.ndarray]


def init_layer(
    vocab_size: int, hidden_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Initialize the symbol embeddings and the recurrent weights for the three gates."""
    embeddings = rng.normal(0, 0.1, (3, vocab_size, hidden_size))
    # Spread the update gate biases over short and long timescales, so some units retain state from the start.
    embeddings[1] += np.linspace(-1, 3, hidden_size)
    weights = rng.normal(0, 0.5 / np.sqrt(hidden_size), (3, hidden_size, hidden_size))
    return [embeddings.astype(np.float32), weights.astype(np.float32)]


def advance(
    layer: Layer,
    symbols: np.ndarray,
    state: np.ndarray,
    restart_mask: np.ndarray | None = None,
    tape: list | None = None,
) -> np.ndarray:
    """Run the forward pass and return the hidden state after each symbol.

    Where ``restart_mask`` is true, that sequence's state is zeroed before the step. If ``tape`` is given,
    the activations needed by ``backpropagate`` are appended to it.
    """
    embeddings, weights = layer
    states = np.empty((len(symbols), *state.shape), state.dtype)
    for step, step_symbols in enumerate(symbols):
        step_mask = (
            None
            if restart_mask is None or not restart_mask[step].any()
            else restart_mask[step]
        )
        if step_mask is not None:
            state = state.copy()
            state[step_mask] = 0
        gate_inputs = embeddings.take(step_symbols, axis=1)
        gates = state @ weights
        sigmoid_gates = gates[:2]
        sigmoid_gates += gate_inputs[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate = gates[0] * gates[2]
        candidate += gate_inputs[2]
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append((state, gates, candidate, step_mask))
        state = np.subtract(state, candidate, out=states[step])
        state *= gates[1]
        state += candidate
    return states


def project_hidden_states(
    layer: Layer, symbols: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Run the forward pass from a zero state and multiply each hidden state by ``projection``.

    The result has shape (outputs, steps, batch). This is for inference only: intermediate states are not
    stored, so the working set stays in the CPU cache.
    """
    # sigmoid(x) = (1 + tanh(x / 2)) / 2. Halve the parameters once instead of the gates at every step.
    embeddings = np.concatenate([layer[0][:2] / 2, layer[0][2:]])
    weights = layer[1] / 2
    state = np.zeros((symbols.shape[1], projection.shape[1]), weights.dtype)
    gate_inputs, gates = np.empty((2, 3, *state.shape), state.dtype)
    sigmoid_gates, (reset, update, candidate) = gates[:2], gates
    outputs = np.empty((len(projection), *symbols.shape), state.dtype)
    for step, step_symbols in enumerate(symbols):
        embeddings.take(step_symbols, axis=1, out=gate_inputs, mode="clip")
        np.matmul(state, weights, out=gates)
        sigmoid_gates += gate_inputs[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        candidate *= reset
        candidate += gate_inputs[2]
        np.tanh(candidate, out=candidate)
        state -= candidate
        state *= update
        state *= 0.5
        state += candidate
        np.matmul(projection, state.T, out=outputs[:, step])
    return outputs


def backpropagate(
    layer: Layer, symbols: np.ndarray, tape: list, grad_states: np.ndarray
) -> list[np.ndarray]:
    """Return the layer's gradients, given the loss gradient with respect to each state from ``advance``."""
    embeddings, weights = layer
    weights_t = np.ascontiguousarray(weights.transpose(0, 2, 1))
    grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_weights = np.zeros_like(weights)
    grad_hidden = np.zeros_like(grad_states[0])
    for step in reversed(range(len(tape))):
        prev_state, (reset, update, recurrent_term), candidate, step_mask = tape[step]
        grad_hidden += grad_states[step]
        grad_candidate = grad_hidden * (1 - update)
        grad_preactivation = np.multiply(
            grad_candidate, 1 - candidate * candidate, out=grad_inputs[2, step]
        )
        grad_gates = np.empty((3, *prev_state.shape), prev_state.dtype)
        np.multiply(grad_preactivation, reset, out=grad_gates[2])
        np.multiply(grad_gates[2] * recurrent_term, 1 - reset, out=grad_gates[0])
        np.multiply(grad_candidate * update, prev_state - candidate, out=grad_gates[1])
        grad_inputs[:2, step] = grad_gates[:2]
        grad_weights += prev_state.T @ grad_gates
        grad_hidden *= update
        grad_hidden += (grad_gates @ weights_t).sum(axis=0)
        if step_mask is not None:
            grad_hidden[step_mask] = 0
    hidden_size = embeddings.shape[2]
    flat_indices = (
        symbols.astype(np.intp).reshape(-1, 1) * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_embeddings = np.zeros_like(embeddings)
    for gate in range(3):
        np.add.at(
            grad_embeddings[gate].reshape(-1), flat_indices, grad_inputs[gate].ravel()
        )
    return [grad_embeddings, grad_weights]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column of ``logits``, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / (np.ones(len(logits), logits.dtype) @ logits)
    return logits


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``parameters`` in place.

    Moments are stored as decaying sums instead of moving averages, which saves passes over the parameters.
    This scales both the first moment and the square root of the second by ten, so the factors cancel.
    """

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float = 1e-6):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._epsilon, self._steps = epsilon, 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            # The tiny constants keep zero-gradient entries from decaying into denormals, which are very slow.
            buffer = np.square(gradient)
            buffer += 1e-18
            second_moment *= 0.99
            second_moment += buffer
            first_moment *= 0.9
            first_moment += gradient
            first_moment += 1e-19
            np.sqrt(second_moment, out=buffer)
            buffer += 10 * self._epsilon
            np.divide(first_moment, buffer, out=buffer)
            buffer *= step_size
            param -= buffer
