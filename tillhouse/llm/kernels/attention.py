"""A small causal self-attention language model in NumPy: forward pass, gradients and context windows.

A single masked attention head with a residual connection attends to the preceding tokens. Its output
reweights the corpus's subword frequencies by class, which gives a normalized distribution over the whole
vocabulary at the cost of a softmax over a few classes (Goodman, 2001). With a single head, the key
projection can be absorbed into the query projection, so the embeddings serve as keys.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.kernels.adam import Adam
from tillhouse.llm.kernels.texts import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
)

# Clip logits to this magnitude for numerical stability, instead of computing each row's maximum.
_MAX_EXPONENT = 20.0
_BITS_PER_UNIT = np.float32(2**23 / np.log(2))
_BITS_OF_ONE = np.float32(1).view(np.int32)

_WARM_UP_STEPS = 10
_TOKENS_PER_BATCH = 4096


class Architecture(NamedTuple):
    """Model dimensions.

    Attributes:
        window: the context length in tokens.
        overlap: the number of tokens repeated from the previous window as unscored context.
        n_embeddings: the embedding table size. The most frequent subwords get their own row; the rest share the last eighth.
    """

    width: int = 16
    window: int = 16
    overlap: int = 4
    n_embeddings: int = 1024
    n_classes: int = 64


class Lexicon(NamedTuple):
    """Lookup tables for each subword's embedding index, class and log corpus frequency, and each class's frequency."""

    embedding_of: np.ndarray
    class_of: np.ndarray
    log_frequency: np.ndarray
    class_frequency: np.ndarray


class Windows(NamedTuple):
    """Input tokens, next-token targets and the mask of scored positions, with one row per window."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray

    def batches(self, order: np.ndarray) -> Iterator["Windows"]:
        """Yield the rows in the given order, in mini-batches small enough to fit in the CPU cache."""
        batch_size = max(_TOKENS_PER_BATCH // self.inputs.shape[1], 1)
        for start in range(0, len(order), batch_size):
            yield Windows(
                *(
                    column.take(order[start : start + batch_size], axis=0)
                    for column in self
                )
            )


class AttentionActivations(NamedTuple):
    """Attention layer activations, from the embedding indices (`rows`) to the output hidden `state`."""

    rows: np.ndarray
    x: np.ndarray
    query: np.ndarray
    value: np.ndarray
    attention: np.ndarray
    state: np.ndarray


class OutputActivations(NamedTuple):
    """Output layer activations. `gains` is each token's log ratio of predicted probability to unigram frequency."""

    gains: np.ndarray
    odds: np.ndarray
    total: np.ndarray
    classes: np.ndarray
    target_cells: np.ndarray


def context_windows(
    ids: np.ndarray, offsets: np.ndarray, window: int, overlap: int
) -> Windows:
    """Split EOS-terminated texts into context windows, so that every token is scored exactly once.

    Each text's first token is predicted from EOS. Apart from that, no scored token attends to another text.
    """
    stride, sizes = window - overlap, np.diff(offsets)
    n_windows = np.maximum(-(-(sizes - overlap) // stride), 1)
    text_indices = offsets_to_segment_ids(sizes_to_offsets(n_windows))
    starts = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
    padded = np.concatenate([ids[-1:], ids, np.repeat(ids[-1:], window)])
    tokens = np.lib.stride_tricks.sliding_window_view(padded, window + 1)[
        offsets[text_indices] + starts
    ]
    positions = np.arange(window)
    loss_mask = (positions >= np.minimum(starts * window, overlap)[:, None]) & (
        positions < (sizes[text_indices] - starts)[:, None]
    )
    return Windows(tokens[:, :-1].copy(), tokens[:, 1:].copy(), loss_mask)


class Network:
    """The language model. Each layer's weight matrix is a view into a single flat weight vector."""

    def __init__(
        self,
        architecture: Architecture,
        lexicon: Lexicon,
        weights: np.ndarray | None = None,
    ) -> None:
        self.shape, self.lexicon = architecture, lexicon
        self._layout = {
            "embedding": (architecture.n_embeddings, architecture.width),
            "query": (architecture.width, architecture.width),
            "value": (architecture.width, architecture.width),
            "position": (architecture.window, architecture.window),
            "output": (architecture.width, architecture.n_classes),
        }
        self.weights = self._initial_weights() if weights is None else weights.copy()
        self.layers = self._split(self.weights)
        self._mask = np.tri(architecture.window, dtype=self.weights.dtype)
        self._embedding_cells = np.arange(
            architecture.n_embeddings * architecture.width
        ).reshape(-1, architecture.width)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        windows = context_windows(ids, offsets, self.shape.window, self.shape.overlap)
        tables, log_ratios = self._tables(), []
        for batch in windows.batches(np.arange(len(windows.scored))):
            scored_indices = np.flatnonzero(batch.scored)
            state = self._attend(batch.inputs, tables).state.take(
                scored_indices, axis=0
            )
            log_ratios.append(
                self._predict(state, batch.targets.take(scored_indices)).gains
            )
        return sum_segments(
            np.concatenate(log_ratios) + self.lexicon.log_frequency.take(ids), offsets
        )

    def learn(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        optimizer: Adam,
        learning_rate: float,
    ) -> None:
        """Train for one epoch on shuffled windows of the given texts."""
        windows = context_windows(ids, offsets, self.shape.window, 0)
        for batch in windows.batches(
            np.random.default_rng(optimizer.n_steps).permutation(len(windows.scored))
        ):
            optimizer.step(
                self.loss_and_gradient(batch)[1],
                learning_rate * min((optimizer.n_steps + 1) / _WARM_UP_STEPS, 1),
            )

    def loss_and_gradient(self, batch: Windows) -> tuple[float, np.ndarray]:
        """Return the scored tokens' mean cross-entropy minus the unigram baseline, and its gradient."""
        layers = self.layers
        gradient = np.zeros_like(self.weights)
        width = self.shape.width
        grads = self._split(gradient)
        class_frequency = self.lexicon.class_frequency
        embedding_indices, x, query, value, attention, state = self._attend(
            batch.inputs, self._tables()
        )
        log_ratios, exp_logits, normalizer, classes, target_indices = self._predict(
            state, batch.targets.ravel()
        )
        token_weight = batch.scored.ravel() / x.dtype.type(
            np.count_nonzero(batch.scored)
        )

        # The logit gradient is `scale * exp_logits * class_frequency`. Apply the two factors to the smaller matrices.
        np.subtract.at(
            exp_logits.ravel(),
            target_indices,
            normalizer / class_frequency.take(classes),
        )
        scale = (token_weight / normalizer).repeat(width).reshape(state.shape)
        grads["output"][:] = (state * scale).T @ exp_logits * class_frequency
        d_x = exp_logits @ (layers["output"] * class_frequency).T
        d_x *= scale

        d_state = d_x.reshape(x.shape)
        d_scores = d_state @ value.mT
        d_scores -= self._row_sums(d_scores * attention)
        d_scores *= attention
        grads["position"][:] = d_scores.sum(axis=0)

        # Concatenate the query and value gradients to backpropagate through both projections in one matmul.
        d_projected = np.empty((len(state), 2 * width), x.dtype)
        np.matmul(d_scores, x, out=d_projected[:, :width].reshape(x.shape))
        np.matmul(attention.mT, d_state, out=d_projected[:, width:].reshape(x.shape))
        grads["query"][:], grads["value"][:] = np.hsplit(
            x.reshape(state.shape).T @ d_projected, 2
        )
        d_x += d_projected @ np.hstack([layers["query"], layers["value"]]).T
        d_x += (d_scores.mT @ query).reshape(state.shape)
        np.add.at(
            grads["embedding"].ravel(),
            self._embedding_cells.take(embedding_indices, axis=0).ravel(),
            d_x.ravel(),
        )
        return -float(log_ratios @ token_weight), gradient

    def _tables(self) -> list[np.ndarray]:
        """Precompute the embedding, query and value tables, which have fewer rows than a batch has tokens."""
        embedding = self.layers["embedding"]
        return [
            embedding,
            embedding @ self.layers["query"],
            embedding @ self.layers["value"],
        ]

    def _attend(
        self, inputs: np.ndarray, tables: list[np.ndarray]
    ) -> AttentionActivations:
        embedding_indices = self.lexicon.embedding_of.take(inputs)
        x, query, value = (table.take(embedding_indices, axis=0) for table in tables)
        attention = _exp_matmul(query, x.mT)
        attention *= np.exp(self.layers["position"]) * self._mask
        attention /= self._row_sums(attention)
        state = attention @ value
        state += x
        return AttentionActivations(
            embedding_indices,
            x,
            query,
            value,
            attention,
            state.reshape(-1, self.shape.width),
        )

    def _predict(self, state: np.ndarray, targets: np.ndarray) -> OutputActivations:
        exp_logits = _exp_matmul(state, self.layers["output"])
        classes = self.lexicon.class_of.take(targets)
        normalizer = exp_logits @ self.lexicon.class_frequency
        target_indices = np.arange(0, exp_logits.size, self.shape.n_classes) + classes
        return OutputActivations(
            np.log(exp_logits.take(target_indices) / normalizer),
            exp_logits,
            normalizer,
            classes,
            target_indices,
        )

    def _row_sums(self, scores: np.ndarray) -> np.ndarray:
        """Sum along the last axis. Multiplying by a vector of ones is much faster than `sum` for short rows."""
        return (scores.reshape(-1, self.shape.window) @ self._mask[-1]).reshape(
            len(scores), -1, 1
        )

    def _split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        parts = np.split(
            vector,
            np.cumsum([rows * columns for rows, columns in self._layout.values()])[:-1],
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._layout.items(), parts, strict=True)
        }

    def _initial_weights(self) -> np.ndarray:
        """Initialize small random weights, with a recency bias and a zero output layer that preserves unigram frequencies."""
        n_weights = sum(rows * columns for rows, columns in self._layout.values())
        weights = (
            np.random.default_rng(0)
            .normal(0, 0.7 * self.shape.width**-0.5, n_weights)
            .astype(np.float32)
        )
        layers = self._split(weights)
        positions = np.arange(self.shape.window)
        layers["position"][:] = -np.log1p(np.abs(positions[:, None] - positions))
        layers["output"][:] = 0
        return weights


def _exp_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `exp(left @ right)` up to a constant factor, which cancels in a softmax.

    For float32, approximate the exponential by writing the float's bits directly (Schraudolph, 1999). This
    is several times faster and accurate to within 3%, and the resulting softmax still sums to exactly 1.
    """
    if left.dtype != np.float32:
        return np.exp((left @ right).clip(-_MAX_EXPONENT, _MAX_EXPONENT))
    result = left @ (right * _BITS_PER_UNIT)
    limit = _MAX_EXPONENT * _BITS_PER_UNIT
    scaled = result.ravel()
    bits = scaled.view(np.int32)
    bits[:] = scaled.clip(-limit, limit, out=scaled)
    bits += _BITS_OF_ONE
    return scaled.reshape(result.shape)
