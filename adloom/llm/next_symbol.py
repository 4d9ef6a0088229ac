"""A recurrent network that predicts the next symbol with a class-factored softmax.

Symbol ids are assigned by descending frequency, and each class is a contiguous id range. Frequent symbols
are in small classes, so predicting one is much cheaper than a full softmax.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from adloom.llm.batches import Ragged
from adloom.llm.recurrent import Adam, advance, backpropagate, init_layer, softmax

_POSITIONS_AT_ONCE = 1 << 14
_SCORING_BATCH_SIZE = 2048
_TRAINING_BATCH_SIZE_RANGE = (8, 512)
_UPDATES_PER_BATCH = 64


@dataclass(frozen=True)
class SymbolNetwork:
    """``parameters`` holds the recurrent layer, the class weights and biases, then the symbol weights and biases.

    Class i covers symbol ids from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``. The id after the
    last symbol is the start-of-sequence input.
    """

    bounds: np.ndarray
    parameters: list[np.ndarray]

    @classmethod
    def start(
        cls, frequencies: np.ndarray, classes: int, width: int, seed: int
    ) -> "SymbolNetwork":
        """Initialize an untrained network that predicts each symbol in proportion to its frequency."""
        sqrt_cumsum = np.sqrt(frequencies).cumsum()
        bounds = np.union1d(
            np.searchsorted(
                sqrt_cumsum, np.arange(classes) / classes * sqrt_cumsum[-1]
            ),
            [len(sqrt_cumsum)],
        )
        class_totals = np.add.reduceat(frequencies, bounds[:-1])
        output_params = [
            values.astype(np.float32)
            for mass in (class_totals, frequencies)
            for values in (np.zeros((len(mass), width)), np.log(mass)[:, None])
        ]
        return cls(
            bounds,
            [
                *init_layer(len(sqrt_cumsum) + 1, width, np.random.default_rng(seed)),
                *output_params,
            ],
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.parameters])

    def with_values(self, flat: np.ndarray) -> "SymbolNetwork":
        parts = np.split(
            flat.astype(np.float32),
            np.cumsum([values.size for values in self.parameters[:-1]]),
        )
        return replace(
            self,
            parameters=[
                new.reshape(old.shape) for new, old in zip(parts, self.parameters)
            ],
        )

    def log_likelihood(self, sequences: Ragged) -> np.ndarray:
        """Return the natural log-likelihood of each full sequence, carrying the hidden state across windows."""
        lengths = sequences.lengths
        totals = np.zeros(len(sequences))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(sequences), _SCORING_BATCH_SIZE):
            active_ids = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            offset = 0
            state = np.zeros(
                (len(active_ids), self.parameters[1].shape[1]), self.parameters[1].dtype
            )
            while len(active_ids := active_ids[lengths[active_ids] > offset]):
                window_size = min(
                    _POSITIONS_AT_ONCE // len(active_ids),
                    lengths[active_ids[0]] - offset,
                )
                steps = offset + np.arange(window_size)[:, None]
                indices = sequences.offsets[active_ids] + steps
                inputs = np.where(
                    steps > 0,
                    sequences.values.take(indices - 1, mode="clip"),
                    self.bounds[-1],
                )
                states = advance(self.parameters[:2], inputs, state[: len(active_ids)])
                targets = sequences.values.take(indices, mode="clip")
                totals[active_ids] += self._log_probabilities(
                    states, targets, steps < lengths[active_ids]
                ).sum(axis=0)
                state, offset = states[-1], offset + window_size
        return totals

    def gradients(
        self, before: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the gradients of the mean loss over one window, and the final hidden state."""
        tape = []
        order = np.argsort(targets, axis=None, kind="stable")
        states = advance(
            self.parameters[:2], before, state, before == self.bounds[-1], tape
        )
        sorted_states = states.reshape(targets.size, -1).take(order, axis=0)
        sorted_grads = np.zeros_like(sorted_states)
        output_grads = [np.zeros_like(x) for x in self.parameters[2:]]
        for param_offset, rows, positions, labels, logit_grads in self._choices(
            sorted_states, targets.ravel()[order]
        ):
            logit_grads[labels, np.arange(len(labels))] -= 1
            output_grads[param_offset][rows] = logit_grads @ sorted_states[positions]
            output_grads[param_offset + 1][rows] = logit_grads @ np.ones(
                (len(labels), 1), logit_grads.dtype
            )
            sorted_grads[positions] += (
                logit_grads.T @ self.parameters[2 + param_offset][rows]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        state_grads = sorted_grads.take(inverse_order, axis=0).reshape(states.shape)
        layer_grads = backpropagate(self.parameters[:2], before, tape, state_grads)
        return [
            gradient / targets.size for gradient in (*layer_grads, *output_grads)
        ], states[-1]

    def _log_probabilities(
        self, states: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target where ``mask`` is true, and 0 elsewhere."""
        indices = np.flatnonzero(mask)
        order = indices[np.argsort(targets.take(indices), kind="stable")]
        sorted_states = states.reshape(targets.size, -1).take(order, axis=0)
        log_probs = np.zeros(len(order))
        result = np.zeros(targets.size)
        for _, _, positions, labels, probabilities in self._choices(
            sorted_states, targets.take(order)
        ):
            log_probs[positions] += np.log(
                np.maximum(probabilities[labels, np.arange(len(labels))], 1e-37)
            )
        result[order] = log_probs
        return result.reshape(targets.shape)

    def _choices(self, states: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Yield the softmaxes needed for the sorted ``targets``: first over the classes, then within each class.

        Each item is (parameter offset, parameter rows, target positions, labels, probabilities).
        """
        class_offsets = np.searchsorted(targets, self.bounds)
        class_labels = np.repeat(
            np.arange(len(class_offsets) - 1), np.diff(class_offsets)
        )
        heads = [(0, slice(None), slice(None), class_labels)]
        for low, high, start, end in zip(
            self.bounds, self.bounds[1:], class_offsets, class_offsets[1:]
        ):
            if end > start and high - low > 1:
                heads.append(
                    (2, slice(low, high), slice(start, end), targets[start:end] - low)
                )
        for param_offset, rows, positions, labels in heads:
            logits = self.parameters[2 + param_offset][rows] @ states[positions].T
            logits += self.parameters[3 + param_offset][rows]
            yield param_offset, rows, positions, labels, softmax(logits)


class Trainer:
    """Trains a copy of ``network``. Gradients are truncated at window boundaries, but the hidden state carries over."""

    def __init__(self, network: SymbolNetwork, window_size: int, learning_rate: float):
        self.network = network.with_values(network.flattened())
        self._optimizer = Adam(self.network.parameters, 1e-4)
        self._window = window_size
        self._rate = learning_rate

    def learn(self, sequences: Ragged) -> int:
        """Train for one pass over the sequences, concatenated and split into parallel streams. Return the symbol count.

        The last stream is padded by wrapping around to the start, so no symbol is dropped.
        """
        num_symbols = len(sequences.values)
        start_symbol = self.network.bounds[-1]
        inputs = np.roll(sequences.values, 1)
        inputs[sequences.offsets[:-1]] = start_symbol
        batch_size = int(
            np.clip(
                num_symbols // (self._window * _UPDATES_PER_BATCH),
                *_TRAINING_BATCH_SIZE_RANGE,
            )
        )
        num_steps = -(-num_symbols // batch_size)
        inputs, targets = (
            np.resize(values, (batch_size, num_steps)).T.copy()
            for values in (inputs, sequences.values)
        )
        state = np.zeros((batch_size, self.network.parameters[1].shape[1]), np.float32)
        for offset in range(0, num_steps, self._window):
            window = slice(offset, offset + self._window)
            gradients, state = self.network.gradients(
                inputs[window], targets[window], state
            )
            self._optimizer.step(gradients, self._rate * (1 - 0.9 * offset / num_steps))
        return num_symbols
