"""A GRU language model with a class-factored softmax, trained by truncated backpropagation through time.

A document is a sequence of symbols terminated by ``END``. ``END`` is also the input before a document's first symbol,
and resets the hidden state. Inside the recurrence, arrays have one row per unit and one column per batched sequence.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from scorewarden.llm.kernels.text import lengths_to_offsets, ragged_range

END = 0
SCORED_AT_ONCE = 1 << 14
PREDICTED_AT_ONCE = 1 << 10
MAX_UNSHIFTED_LOGIT = 70
MAX_LANES = 512
# Short streams use a smaller batch size so that they still produce roughly this many updates.
LEAST_UPDATES = 100
ADAM_DECAYS = (0.9, 0.99)


class Network:
    """Model weights, stored in the single vector ``flat`` and exposed as named views.

    Class c starts at symbol ``class_bounds[c]``. ``output`` has one row per symbol, followed by one row per class.
    """

    def __init__(
        self, class_bounds: np.ndarray, units: int, flat: np.ndarray | None = None
    ):
        self.class_bounds = class_bounds
        self.units = units
        self.n_symbols = class_bounds[-1]
        self.class_of = np.repeat(
            np.arange(len(class_bounds) - 1, dtype=np.uint16), np.diff(class_bounds)
        )
        n_outputs = self.n_symbols + len(class_bounds) - 1
        gate_shape = (3 * units, units)
        shapes = [
            (self.n_symbols, units),
            gate_shape,
            gate_shape,
            (3 * units, 1),
            (n_outputs, units),
            (n_outputs, 1),
        ]
        offsets = lengths_to_offsets([n_rows * n_cols for n_rows, n_cols in shapes])
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, offsets[1:-1]), shapes)
        )
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.gate_bias,
            self.output,
            self.output_bias,
        ) = views

    def __reduce__(self) -> tuple:
        return Network, (self.class_bounds, self.units, self.flat)

    def with_weights(self, flat: np.ndarray | None) -> "Network":
        """Return a network of the same shape with a copy of ``flat`` as its weights, or zeros if it is None."""
        return Network(self.class_bounds, self.units, flat)


def initialize_network(
    counts: np.ndarray, n_classes: int, units: int, seed: int
) -> Network:
    """Initialize a network that predicts the unigram distribution regardless of context.

    Classes are contiguous symbol ranges with equal sums of square-root counts, which keeps frequent classes small.
    """
    counts = np.maximum(counts, 1).astype(float)
    sqrt_counts = np.sqrt(counts)
    starts = np.unique(
        np.floor(
            (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * n_classes
        ),
        return_index=True,
    )[1]
    network = Network(np.append(starts, len(counts)), units)
    rng = np.random.default_rng(seed)
    for weights in (network.embedding, network.input, network.recurrent):
        weights[:] = rng.normal(0, units**-0.5, weights.shape)
    # Spread the update gate biases so that the units range from short-term to long-term memory.
    network.gate_bias[:units, 0] = np.linspace(-1, 3, units)
    network.output_bias[:, 0] = np.log(
        np.append(counts, np.add.reduceat(counts, starts)) / counts.sum()
    )
    return network


def log_likelihoods(
    network: Network, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log of each document's probability.

    Documents of similar length are batched and scored window by window. Each has its own hidden state and is dropped
    from the batch when it ends.
    """
    inputs = np.roll(symbols, 1)
    totals = np.zeros(len(offsets) - 1)
    length_order = np.argsort(-np.diff(offsets))
    for start in range(0, len(length_order), MAX_LANES):
        _add_log_likelihoods(
            network,
            inputs,
            symbols,
            offsets,
            length_order[start : start + MAX_LANES],
            totals,
        )
    return totals


def _add_log_likelihoods(
    network: Network,
    inputs: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    totals: np.ndarray,
) -> None:
    state, steps_done = np.zeros((network.units, len(doc_indices)), np.float32), 0
    while len(doc_indices):
        starts = offsets[doc_indices] + steps_done
        ends = offsets[doc_indices + 1]
        n_steps = np.clip(SCORED_AT_ONCE // len(doc_indices), 1, (ends - starts).max())
        positions = starts + np.arange(n_steps)[:, None]
        in_bounds, positions = positions < ends, np.minimum(positions, ends - 1)
        states = np.stack(
            [step[-1] for step in _forward_steps(network, inputs[positions], state)]
        )
        log_probs = _target_log_probs(network, states, symbols[positions], None)
        totals[doc_indices] += np.sum(log_probs, axis=0, dtype=float, where=in_bounds)
        active = starts + n_steps < ends
        doc_indices, state, steps_done = (
            doc_indices[active],
            states[-1].compress(active, axis=1),
            steps_done + n_steps,
        )


def backpropagate(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Return the gradient of a window's summed negative log-likelihood, and the final hidden state.

    Backpropagation is truncated at the window's initial state.
    """
    units = network.units
    gradient = network.with_weights(None)
    steps = list(_forward_steps(network, inputs, state))
    d_states = _target_log_probs(
        network, np.stack([step[-1] for step in steps]), targets, gradient
    )
    d_embedded = np.empty((units, *inputs.shape))
    d_state = np.zeros_like(state)
    d_input_weights = 0
    d_gates = np.empty((3 * units, state.shape[1]), np.float32)
    d_update_preact, d_reset_preact, d_candidate_preact = np.split(d_gates, 3)
    for t in reversed(range(len(steps))):
        embedded, prev_state, update, reset, hidden_proj, candidate, gated_delta, _ = (
            steps[t]
        )
        d_state += d_states[t]
        d_candidate = d_state * (1 - update)
        np.multiply(d_candidate, gated_delta, out=d_update_preact)
        np.multiply(d_candidate, 1 - candidate * candidate, out=d_candidate_preact)
        np.multiply(d_candidate_preact * hidden_proj, 1 - reset, out=d_reset_preact)
        d_input_weights += d_gates @ embedded
        d_embedded[:, t] = network.input.T @ d_gates
        d_candidate_preact *= reset
        gradient.recurrent += d_gates @ prev_state.T
        d_state -= d_candidate
        d_state += network.recurrent.T @ d_gates
        _reset_ended_sequences(d_state, inputs[t] == END)
    gradient.input[:], gradient.gate_bias[:] = (
        d_input_weights[:, :-1],
        d_input_weights[:, -1:],
    )
    symbols = inputs.ravel().astype(np.intp)
    for unit, d_unit in enumerate(d_embedded):
        gradient.embedding[:, unit] = np.bincount(
            symbols, d_unit.ravel(), network.n_symbols
        )
    return gradient, steps[-1][-1]


class Trainer:
    """Trains a copy of a network with the Adam optimizer."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = network.with_weights(network.flat)
        self.learning_rate = learning_rate
        self.window = window
        self.mean, self.square = np.zeros((2, len(network.flat)), np.float32)
        self.n_updates = self.n_symbols = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over complete documents, split into a batch of equal-length sequences.

        The last sequence is padded by wrapping around to the start of the stream.
        """
        batch_size = np.clip(
            len(symbols) // (self.window * LEAST_UPDATES), 1, MAX_LANES
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.units, batch_size), np.float32)
        for start in range(0, len(inputs), self.window):
            window = slice(start, start + self.window)
            gradient, state = backpropagate(
                self.network, inputs[window], targets[window], state
            )
            self._update(gradient.flat / int(batch_size * self.window))
        self.n_symbols += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        self.n_updates += 1
        gradient /= max(1.0, np.linalg.norm(gradient))
        beta1, beta2 = ADAM_DECAYS
        # The 1e-20 terms keep the moments of unused weights from decaying to denormal floats, which are slow.
        self.mean += (1 - beta1) * (gradient + 1e-20 - self.mean)
        self.square += (1 - beta2) * (gradient * gradient + 1e-20 - self.square)
        step_size = (
            self.learning_rate
            * (1 - beta2**self.n_updates) ** 0.5
            / (1 - beta1**self.n_updates)
        )
        self.network.flat -= step_size * self.mean / (np.sqrt(self.square) + 1e-6)


def _forward_steps(
    network: Network, inputs: np.ndarray, state: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each time step, yield the activations needed for backpropagation, with the new hidden state last."""
    units = network.units
    weights = np.hstack([network.input, network.gate_bias])
    end_mask = inputs == END
    for embedded, ended, any_ended in zip(
        _add_bias_column(network.embedding).take(inputs, axis=0),
        end_mask,
        end_mask.any(axis=1),
    ):
        prev_state = _reset_ended_sequences(state.copy(), ended) if any_ended else state
        input_proj = weights @ embedded.T
        hidden_proj = network.recurrent @ prev_state
        # Compute the sigmoid in place via tanh, which is faster.
        gates = input_proj[: 2 * units]
        candidate = input_proj[2 * units :]
        gates += hidden_proj[: 2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update = gates[:units]
        reset = gates[units:]
        hidden_proj = hidden_proj[2 * units :]
        hidden_proj *= reset
        candidate += hidden_proj
        np.tanh(candidate, out=candidate)
        gated_delta = prev_state - candidate
        gated_delta *= update
        state = candidate + gated_delta
        yield embedded, prev_state, update, reset, hidden_proj, candidate, gated_delta, state


def _reset_ended_sequences(batch: np.ndarray, ended: np.ndarray) -> np.ndarray:
    batch[:, np.flatnonzero(ended)] = 0
    return batch


def _add_bias_column(rows: np.ndarray) -> np.ndarray:
    """Append a column of ones so that a matrix product also adds the bias."""
    augmented = np.ones((*rows.shape[:-1], rows.shape[-1] + 1), np.float32)
    augmented[..., :-1] = rows
    return augmented


def _target_log_probs(
    network: Network, states: np.ndarray, targets: np.ndarray, gradient: Network | None
) -> np.ndarray:
    """Return each target's log probability: log P(class) + log P(symbol | class).

    If ``gradient`` is given, populate its output layer and return the gradients of the hidden states instead.
    """
    classes = network.class_of.take(targets.ravel())
    order = np.argsort(classes, kind="stable")
    classes = classes.take(order).astype(np.intp)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    rows = (
        _add_bias_column(states.transpose(0, 2, 1))
        .reshape(len(order), -1)
        .take(order, axis=0)
    )
    softmax = _Softmax(
        np.hstack([network.output, network.output_bias]),
        rows,
        learns=gradient is not None,
    )

    offsets = np.append(np.arange(0, len(rows), PREDICTED_AT_ONCE), len(rows))
    class_ranges = np.tile(
        [network.n_symbols, len(network.output)], (len(offsets) - 1, 1)
    )
    log_probs = softmax.choose(offsets, class_ranges, network.n_symbols + classes)
    offsets = np.searchsorted(classes, np.arange(len(network.class_bounds)))
    symbol_ranges = np.column_stack(
        [network.class_bounds[:-1], network.class_bounds[1:]]
    )
    log_probs += softmax.choose(offsets, symbol_ranges, targets.take(order))

    if not gradient:
        return log_probs.take(inverse_order).reshape(targets.shape)
    gradient.output[:], gradient.output_bias[:] = (
        softmax.slopes[:, :-1],
        softmax.slopes[:, -1:],
    )
    return (
        softmax.errors.take(inverse_order, axis=0)
        .reshape(*targets.shape, -1)
        .transpose(0, 2, 1)
    )


class _Softmax:
    """Softmax layers over ``rows`` of hidden states.

    If ``learns`` is set, weight gradients accumulate in ``slopes`` and hidden state gradients in ``errors``.
    """

    def __init__(self, weights: np.ndarray, rows: np.ndarray, learns: bool):
        self.rows = rows
        self.columns = rows.T.copy()
        self.learns = learns
        # Use base-2 logits because exp2 is the fastest exponential.
        self.forward = weights * math.log2(math.e)
        self.backward = weights[:, :-1]
        # Hidden states lie in [-1, 1], so with small weights the exponential of a logit stays within float32 range.
        self.needs_shift = (
            np.abs(weights) @ np.ones_like(weights[0])
        ).max() > MAX_UNSHIFTED_LOGIT
        self.slopes = np.zeros_like(weights)
        self.errors = np.zeros((len(rows), rows.shape[1] - 1), np.float32)

    def choose(
        self, offsets: np.ndarray, outputs: np.ndarray, chosen: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each row's ``chosen`` output.

        ``offsets`` splits the rows into segments, each normalized over its own range in ``outputs``.
        """
        lengths = np.diff(offsets)
        target_indices = (chosen - outputs[:, 0].repeat(lengths)) * lengths.repeat(
            lengths
        ) + ragged_range(0 * lengths, lengths)
        target_logits = np.zeros(len(chosen), np.float32)
        exp_sums = np.ones(len(chosen), np.float32)
        for (start, end), (output_start, output_end) in zip(
            pairwise(offsets.tolist()), outputs.tolist()
        ):
            if end == start or output_end - output_start == 1:
                continue
            scores = self.forward[output_start:output_end] @ self.columns[:, start:end]
            if self.needs_shift:
                scores -= scores.max(axis=0)
            target_logits[start:end] = scores.take(target_indices[start:end])
            normalizer = np.add.reduce(
                np.exp2(scores, out=scores), out=exp_sums[start:end]
            )
            if self.learns:
                scores *= 1 / normalizer
                scores.ravel()[target_indices[start:end]] -= 1
                self.slopes[output_start:output_end] += scores @ self.rows[start:end]
                self.errors[start:end] += (
                    scores.T @ self.backward[output_start:output_end]
                )
        return target_logits * math.log(2) - np.log(exp_sums)
