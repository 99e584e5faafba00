"""A small gated recurrent unit (GRU) network with a class-factored softmax, in NumPy.

Its inputs and targets are *symbols*. The first `classes * class_words` symbols are words: the
network predicts the class, then the word within that class (Goodman, "Classes for fast maximum
entropy training", 2001). Each remaining symbol is its own class, and the caller distinguishes the
words within it. Arrays have shape (step, feature, batch), with one sequence per batch element.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from tripframe.llm.softmax import grouped_log_softmax

# End-of-sequence symbol. It is also the input that precedes the first word of a text.
END = 0

_SCORING_BATCH_SIZE = 8192
_ADAM_DECAYS, _ADAM_FLOOR = (0.9, 0.99), 1e-6


@dataclass(frozen=True)
class NetworkShape:
    """Hidden size and vocabulary dimensions of the network."""

    hidden: int = 16
    classes: int = 16
    class_words: int = 32
    rare_classes: int = 48

    @property
    def words(self) -> int:
        """The number of symbols that represent a single word."""
        return self.classes * self.class_words

    @property
    def symbols(self) -> int:
        """The total number of symbols."""
        return self.words + self.rare_classes


class _Parameters(NamedTuple):
    """Views into one flat array. Biases are a last column, multiplied by a constant input of 1."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_word: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from the forward pass over one window, saved for the backward pass."""

    inputs: np.ndarray
    carries: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


def _parameter_shapes(shape: NetworkShape) -> list[tuple[int, ...]]:
    hidden = shape.hidden
    return [
        (shape.symbols, hidden),
        (3 * hidden, hidden + 1),
        (3 * hidden, hidden),
        (shape.classes + shape.rare_classes, hidden + 1),
        (shape.classes, shape.class_words, hidden + 1),
    ]


def _parameter_views(flat_params: np.ndarray, shape: NetworkShape) -> _Parameters:
    param_shapes = _parameter_shapes(shape)
    chunks = np.split(flat_params, np.cumsum([prod(dims) for dims in param_shapes]))
    return _Parameters(
        *(chunk.reshape(dims) for chunk, dims in zip(chunks, param_shapes))
    )


def init_weights(
    shape: NetworkShape, symbol_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return initial weights that predict the unigram distribution regardless of context."""
    size = sum(map(prod, _parameter_shapes(shape)))
    flat_params = (
        np.random.default_rng(seed)
        .normal(0, shape.hidden**-0.5, size)
        .astype(np.float32)
    )
    params = _parameter_views(flat_params, shape)
    counts = np.maximum(symbol_counts, 1e-9)
    word_counts = counts[: shape.words].reshape(shape.classes, shape.class_words)
    class_counts = np.append(word_counts.sum(axis=1), counts[shape.words :])
    params.to_class[:], params.to_word[:] = 0, 0
    params.to_class[:, -1] = np.log(class_counts / class_counts.sum())
    params.to_word[:, :, -1] = np.log(
        word_counts / word_counts.sum(axis=1, keepdims=True)
    )
    # Spread the update gate biases so that initial memory timescales range from one word to dozens.
    params.from_input[: shape.hidden, -1] = np.linspace(-1, 3, shape.hidden)
    return flat_params


class Network:
    """GRU language model backed by a flat `weights` array, which training updates in place."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights
        self.own = _parameter_views(weights, shape)
        word_classes = np.arange(shape.words) // shape.class_words
        rare_classes = shape.classes + np.arange(shape.rare_classes)
        self.class_of = np.append(word_classes, rare_classes).astype(np.int16)
        self.moments = np.zeros((2, len(weights)), weights.dtype)
        self.updates = 0

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text `symbols[offsets[i]:offsets[i + 1]]`.

        Each text is one batch element, whose hidden state carries across windows until it ends.
        """
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        state = np.zeros((self.shape.hidden, len(starts)), self.weights.dtype)
        totals, window_start = np.zeros(len(starts)), 0
        while batch_size := np.count_nonzero(lengths > window_start):
            steps = min(
                max(_SCORING_BATCH_SIZE // batch_size, 1),
                lengths[batch_size // 2] - window_start,
            )
            positions = window_start + np.arange(steps)[:, None]
            indices = starts[:batch_size] + positions
            input_ids = np.where(
                positions > 0, symbols.take(indices - 1, mode="clip"), END
            )
            states = self._read(input_ids, state[:, :batch_size]).states
            log_probs = self._predict(states, symbols.take(indices, mode="clip"))[0]
            in_bounds = positions < lengths[:batch_size]
            totals[longest_first[:batch_size]] += log_probs.sum(
                axis=0, where=in_bounds, dtype=np.float64
            )
            state = states[-1]
            window_start = window_start + steps
        return totals

    def train(
        self,
        symbols: np.ndarray,
        batch_size: int,
        bptt_steps: int,
        learning_rate: float,
    ) -> None:
        """Train for one epoch on concatenated texts, split into `batch_size` parallel segments.

        The hidden state carries through each segment, but backpropagation through time is
        truncated to `bptt_steps` steps.
        """
        segment_length = -(-len(symbols) // batch_size)
        starts = (
            np.linspace(0, len(symbols) - segment_length, batch_size)
            .round()
            .astype(np.intp)
        )
        state = np.zeros((self.shape.hidden, batch_size), self.weights.dtype)
        for window_start in range(0, segment_length, bptt_steps):
            indices = (
                starts
                + np.arange(
                    window_start, min(window_start + bptt_steps, segment_length)
                )[:, None]
            )
            gradient, state = self.gradient(
                symbols[indices - 1], symbols[indices], state
            )
            self._climb(gradient / indices.size, learning_rate)

    def gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's log-likelihood and the final hidden state."""
        hidden = self.shape.hidden
        flat_grads = np.zeros_like(self.weights)
        grads = _parameter_views(flat_grads, self.shape)
        cache = self._read(input_ids, state)
        d_outputs = self._predict(cache.states, targets, grads)[1]

        d_input_proj = np.empty_like(cache.gates)
        d_state_proj = np.empty_like(cache.gates)
        d_next = np.zeros_like(state)
        for step in reversed(range(len(input_ids))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden, -1)
            d_update, d_reset, d_candidate = d_input_proj[step].reshape(3, hidden, -1)
            d_state = d_outputs[step] + d_next
            d_carry = d_state * update
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_carry, cache.before[step] - cache.states[step], out=d_update)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_state_proj[step, 2 * hidden :]
            )
            np.multiply(d_candidate_proj * cache.recalled[step], 1 - reset, out=d_reset)
            d_state_proj[step, : 2 * hidden] = d_input_proj[step, : 2 * hidden]
            d_next = (
                d_carry + self.own.from_state.T @ d_state_proj[step]
            ) * cache.carries[step]

        grads.from_state[:] = (d_state_proj @ cache.before.mT).sum(axis=0)
        grads.from_input[:] = (d_input_proj @ cache.inputs).sum(axis=0)
        d_embeddings = self.own.from_input[:, :hidden].T @ d_input_proj
        symbols = input_ids.ravel().astype(np.intp)
        for feature in range(hidden):
            d_feature = d_embeddings[:, feature].ravel()
            grads.embeddings[:, feature] = np.bincount(
                symbols, d_feature, self.shape.symbols
            )
        return flat_grads, cache.states[-1]

    def _climb(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam ascent step (Kingma and Ba, 2015), whose size is bounded for any gradient."""
        self.updates += 1
        bias_corrected = []
        for moment, decay, value in zip(
            self.moments, _ADAM_DECAYS, (gradient, gradient**2)
        ):
            moment += (1 - decay) * (value - moment)
            bias_corrected.append(moment / (1 - decay**self.updates))
        self.weights += (
            learning_rate
            * bias_corrected[0]
            / (np.sqrt(bias_corrected[1]) + _ADAM_FLOOR)
        )

    def _read(self, input_ids: np.ndarray, state: np.ndarray) -> _ForwardCache:
        """Run the forward pass over a window, resetting the hidden state where a new text begins."""
        hidden = self.shape.hidden
        dtype = self.weights.dtype
        embedding_table = np.column_stack(
            [self.own.embeddings, np.ones(self.shape.symbols, dtype)]
        )
        inputs = embedding_table.take(input_ids, axis=0)
        carry_mask = (input_ids != END).astype(dtype)
        # Compute the update and reset sigmoids as 0.5 + 0.5 * tanh(0.5 * x), which cannot overflow.
        half = np.array(0.5, dtype)
        gate_scale = np.array([[0.5], [0.5], [1]], dtype).repeat(hidden, 0)
        gates = (gate_scale * self.own.from_input) @ inputs.mT
        state_weights = gate_scale * self.own.from_state
        prev_states, candidate_projs, states = np.empty(
            (3, len(input_ids), *state.shape), dtype
        )
        # A long text takes thousands of small steps, so preallocate buffers and update in place.
        state_proj = np.empty_like(gates[0])
        sigmoid_proj = state_proj[: 2 * hidden]
        candidate_proj = state_proj[2 * hidden :]
        gate_views = zip(gates[:, : 2 * hidden], *np.split(gates, 3, axis=1))
        for step, (sigmoid_gates, update, reset, candidate) in enumerate(gate_views):
            state = np.multiply(state, carry_mask[step], out=prev_states[step])
            np.dot(state_weights, state, out=state_proj)
            candidate_projs[step] = candidate_proj
            sigmoid_gates += sigmoid_proj
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= half
            sigmoid_gates += half
            candidate_proj *= reset
            candidate += candidate_proj
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=states[step])
            state *= update
            state += candidate
        return _ForwardCache(
            inputs, carry_mask, prev_states, gates, candidate_projs, states
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: _Parameters | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability and, given `grads` to fill, the gradient at `states`."""
        steps, hidden, batch_size = states.shape
        features = np.ones((steps, batch_size, hidden + 1), states.dtype)
        features[:, :, :hidden] = states.mT
        features = features.reshape(-1, hidden + 1)
        symbols = targets.ravel()
        classes = self.class_of[symbols]

        weights = self.own.to_class[None]
        d_weights = grads and grads.to_class[None]
        log_probs, d_features = grouped_log_softmax(
            weights, [0, len(classes)], features, classes, d_weights
        )

        order = classes.argsort(kind="stable")
        class_offsets = (
            classes.take(order).searchsorted(np.arange(self.shape.classes + 1)).tolist()
        )
        word_rows = order[: class_offsets[-1]]
        word_features = features.take(word_rows, axis=0)
        word_targets = symbols.take(word_rows) % self.shape.class_words
        d_weights = grads and grads.to_word
        word_log_probs, d_word_features = grouped_log_softmax(
            self.own.to_word, class_offsets, word_features, word_targets, d_weights
        )
        log_probs[word_rows] += word_log_probs
        if grads:
            d_features[word_rows] = d_features.take(word_rows, axis=0) + d_word_features
        d_states = grads and d_features.reshape(steps, batch_size, hidden).mT
        return log_probs.reshape(steps, batch_size), d_states
