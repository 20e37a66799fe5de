"""A small causal self-attention model in NumPy, with manual backpropagation.

Inputs are the sum of symbol and position embeddings. They pass through one masked attention head
with a residual connection and a ReLU. A two-level softmax then predicts the next symbol: first its
group, then the symbol within that group (Goodman, 2001). This costs less than the square root of a
full softmax, which makes it feasible to train on and score every token of a corpus.

The model is narrow enough to be memory-bound rather than compute-bound. Attention therefore runs on
one tile of windows at a time, and the softmax on one group, so that each fits in a core's cache.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_TOKENS_PER_STEP = 8192
_TOKENS_PER_TILE = 2816
_SCORING_BATCH_TOKENS = 8 * _TOKENS_PER_TILE
# Logits are clipped to this magnitude, which is much cheaper than subtracting their maximum.
_MAX_LOGIT = 30
_BITS_PER_LOGIT = np.float32(2**23 / np.log(2))
_BITS_OF_ONE = np.float32(2**23 * 126.96)


@dataclass(frozen=True)
class ModelConfig:
    """Vocabulary size (``symbols``), embedding size (``width``) and window length (``context``).

    When scoring, each window repeats the previous one's last ``overlap`` tokens as context only.
    """

    symbols: int = 1024
    width: int = 16
    context: int = 16
    overlap: int = 4

    def __post_init__(self):
        if not 0 <= self.overlap < self.context or not 2 <= self.symbols < 1 << 16:
            raise ValueError("Windows must advance, and symbols must fit in two bytes")


def exact_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits, out=logits)


def rough_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` in place to within 3%, which is enough for stochastic gradients.

    Writes the exponent bits directly (Schraudolph, 1999), which is four times faster.
    """
    flat = logits.reshape(-1)
    flat *= _BITS_PER_LOGIT
    flat += _BITS_OF_ONE
    flat.view(np.int32)[:] = flat
    return logits


class Windows(NamedTuple):
    """Input windows, next-symbol targets for their trailing positions, and a loss mask."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray

    @classmethod
    def cut(
        cls, symbols: np.ndarray, lengths: np.ndarray, config: ModelConfig, overlap: int
    ) -> "Windows":
        """Split texts into windows so each symbol is an unmasked target exactly once, in order.

        Every text must end with the same symbol, which is also used to left-pad its context.
        """
        stride = config.context - overlap
        left_pad = config.overlap - overlap
        counts = -(-(left_pad + lengths) // stride)
        text_ids = parent_indices(counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * stride - left_pad
        padding = np.full(config.context + 1, symbols[-1])
        rows = np.lib.stride_tricks.sliding_window_view(
            np.r_[padding, symbols, padding], len(padding)
        )
        rows = rows[lengths_to_offsets(lengths)[text_ids] + starts + stride]
        first_windows = lengths_to_offsets(counts)[:-1]
        rows[first_windows, : config.overlap + 1] = symbols[-1]
        loss_mask = np.arange(stride) < (lengths[text_ids] - starts)[:, None]
        loss_mask[first_windows, :left_pad] = False
        return cls(rows[:, :-1].copy(), rows[:, -stride:].copy(), loss_mask)

    def take(self, indices: np.ndarray) -> "Windows":
        return Windows(*(array.take(indices, axis=0) for array in self))

    def split(self, batch_tokens: int) -> list["Windows"]:
        """Split into consecutive batches of about ``batch_tokens`` input tokens each."""
        return [
            Windows(*(array[tile] for array in self))
            for tile in _tiles(self.inputs, batch_tokens)
        ]


class AttentionModel:
    """A language model whose symbol ids, by descending frequency, form contiguous softmax groups.

    ``weights`` is a flat concatenation of all layers, so models can be averaged as plain vectors.
    """

    def __init__(
        self, config: ModelConfig, group_sizes: np.ndarray, weights: np.ndarray
    ):
        self.shape = config
        self.group_sizes = group_sizes
        self.weights = weights
        self.group_of = parent_indices(group_sizes).astype(np.uint8)
        # Each group's logit table has one row per group, followed by one row per member symbol.
        groups = np.arange(len(group_sizes))
        group_members = np.split(
            len(groups) + np.arange(config.symbols), np.cumsum(group_sizes)[:-1]
        )
        self.table_outputs = np.concatenate(
            [np.r_[groups, members] for members in group_members]
        )
        self.tables = _offsets_to_slices(lengths_to_offsets(len(groups) + group_sizes))
        self.table_row_of = concat_ranges(
            np.full_like(group_sizes, len(groups)), group_sizes
        )
        self.levels = np.eye(2, dtype=weights.dtype).repeat(
            [len(groups), max(group_sizes)], axis=1
        )
        self.causal_mask = np.tri(config.context, dtype=weights.dtype)
        self.layers = self._split(weights)

    @classmethod
    def untrained(
        cls, config: ModelConfig, frequencies: np.ndarray, seed: int
    ) -> "AttentionModel":
        """Initialize a model that predicts the unigram distribution regardless of context.

        Groups are balanced by the sum of square-root frequencies, which minimizes logits per token.
        """
        probs = frequencies / frequencies.sum()
        _, group_sizes = np.unique(
            np.cumsum(np.sqrt(probs)).astype(int), return_counts=True
        )
        num_weights = sum(map(prod, _layer_shapes(config, len(group_sizes)).values()))
        weights = np.random.default_rng(seed).normal(0, config.width**-0.5, num_weights)
        model = cls(config, group_sizes, weights.astype(np.float32))
        group_probs = np.bincount(model.group_of, probs)
        outputs = model.layers["outputs"]
        outputs[:, :-1] = 0
        outputs[:, -1] = np.log(np.r_[group_probs, probs / group_probs[model.group_of]])
        return model

    def with_weights(self, weights: np.ndarray) -> "AttentionModel":
        return AttentionModel(self.shape, self.group_sizes, weights)

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text."""
        windows = Windows.cut(symbols, lengths, self.shape, self.shape.overlap)
        return np.concatenate(
            [
                _BatchPass(self, batch, exact_exp).log_probabilities()
                for batch in windows.split(_SCORING_BATCH_TOKENS)
            ]
        )

    def gradient(self, windows: Windows, exp: Callable = exact_exp) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over unmasked targets."""
        grads = np.zeros_like(self.weights)
        _BatchPass(self, windows, exp).add_slopes(self._split(grads))
        return grads

    def _split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        layers, start = {}, 0
        for name, shape in _layer_shapes(self.shape, len(self.group_sizes)).items():
            layers[name] = vector[start : (start := start + prod(shape))].reshape(shape)
        return layers


class Trainer:
    """Trains a model in place with RMSProp.

    The batch size starts small so that small datasets still get many steps. The learning rate decays.
    """

    def __init__(self, model: AttentionModel, learning_rate: float, seed: int):
        self._model = model
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._mean_square = np.zeros_like(model.weights)
        self._steps = 0

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        config = self._model.shape
        windows = Windows.cut(symbols, lengths, config, overlap=0)
        remaining = self._random.permutation(len(windows.inputs))
        while len(remaining):
            self._steps += 1
            batch_size = -(
                -min(256 + self._steps**2 // 2, _TOKENS_PER_STEP) // config.context
            )
            grads = self._model.gradient(
                windows.take(remaining[:batch_size]), rough_exp
            )
            remaining = remaining[batch_size:]
            self._mean_square += max(0.02, 1 / self._steps) * (
                grads**2 + 1e-2 - self._mean_square
            )
            learning_rate = self._learning_rate / (1 + self._steps / 100) ** 0.5
            self._model.weights -= learning_rate * grads / np.sqrt(self._mean_square)


class _BatchPass:
    """Forward and backward passes for one batch of windows."""

    def __init__(self, model: AttentionModel, windows: Windows, exp: Callable):
        self._model = model
        self._windows = windows
        self._exp = exp
        self._tiles = _tiles(windows.inputs, _TOKENS_PER_TILE)
        self._hidden = np.empty(
            (*windows.targets.shape, model.shape.width), model.weights.dtype
        )
        self._softmax = _TwoLevelSoftmax(model, windows, exp)

    def log_probabilities(self) -> np.ndarray:
        for tile in self._tiles:
            self._attend(tile)
        log_probs = self._softmax.log_probabilities(_flatten_batch(self._hidden))
        return log_probs[self._windows.counted.ravel()].astype(np.float64)

    def add_slopes(self, grads: dict[str, np.ndarray]) -> None:
        heads = [self._attend(tile) for tile in self._tiles]
        d_hidden = self._softmax.backward(_flatten_batch(self._hidden), grads).reshape(
            self._hidden.shape
        )
        for tile in reversed(self._tiles):
            heads.pop().backward(d_hidden[tile], grads)

    def _attend(self, tile: slice) -> "_Head":
        return _Head(
            self._model, self._windows.inputs[tile], self._hidden[tile], self._exp
        )


class _Head:
    """Masked attention over a tile of windows. Writes one ``hidden`` row per target position."""

    def __init__(
        self,
        model: AttentionModel,
        inputs: np.ndarray,
        hidden: np.ndarray,
        exp: Callable,
    ):
        self._layers = layers = model.layers
        self._inputs = inputs
        self._hidden = hidden
        self._asking = slice(-hidden.shape[1], None)

        self._vectors = embeddings = layers["symbols"].take(inputs, axis=0)
        embeddings += layers["places"]
        self._turned = np.ascontiguousarray(embeddings.mT)
        self._askers = np.ascontiguousarray(embeddings[:, self._asking])
        self._queries = _batch_matmul(self._askers, layers["query_key"])
        self._attention = attention = exp(_clip_logits(self._queries @ self._turned))
        attention *= model.causal_mask[self._asking]
        attention /= _row_sums(attention)
        self._gathered = attention @ embeddings
        pre_activation = _batch_matmul(self._gathered, layers["value"])
        pre_activation += self._askers
        np.maximum(pre_activation, 0, out=hidden)
        # Fix the last hidden unit at 1 so its output weights act as the softmax biases.
        hidden[..., -1] = 1

    def backward(self, d_hidden: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        layers, attention = self._layers, self._attention
        d_hidden *= (self._hidden > 0).astype(d_hidden.dtype)
        d_hidden[..., -1] = 0

        d_context = _batch_matmul(d_hidden, layers["value"].T)
        d_logits = d_context @ self._turned
        d_logits -= _row_sums(d_logits * attention)
        d_logits *= attention
        d_queries = d_logits @ self._vectors
        grads["value"] += _flatten_batch(self._gathered).T @ _flatten_batch(d_hidden)
        grads["query_key"] += _flatten_batch(self._askers).T @ _flatten_batch(d_queries)

        d_hidden += _batch_matmul(d_queries, layers["query_key"].T)
        d_embeddings = attention.mT @ d_context
        d_embeddings += d_logits.mT @ self._queries
        d_embeddings[:, self._asking] += d_hidden
        grads["places"] += d_embeddings.sum(axis=0)
        _scatter_add_rows(
            grads["symbols"], self._inputs.ravel(), _flatten_batch(d_embeddings)
        )


class _TwoLevelSoftmax:
    """Hierarchical softmax that sorts tokens by target group to need only one matmul per group.

    The product is the group's logit table for both levels, with one column per token. Masked
    tokens are sorted last and excluded from every table.
    """

    def __init__(self, model: AttentionModel, windows: Windows, exp: Callable):
        self._model = model
        self._exp = exp
        self._groups = len(model.group_sizes)
        self._outputs = model.layers["outputs"].take(model.table_outputs, axis=0)
        targets = windows.targets.ravel()
        positions = np.arange(windows.targets.size)
        groups = model.group_of.take(targets)
        groups[~windows.counted.ravel()] = self._groups
        self._order = np.argsort(groups, kind="stable")
        self._sorted_place = np.empty_like(positions)
        self._sorted_place[self._order] = positions
        counts = np.bincount(groups, minlength=self._groups + 1)
        offsets = lengths_to_offsets(counts)
        *self._columns, self._uncounted = _offsets_to_slices(offsets)
        rows = model.table_row_of.take(targets.take(self._order))
        self._target_cells = (
            rows * counts.repeat(counts) + positions - offsets[:-1].repeat(counts)
        )

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        numerators, normalizers = np.ones((2, 2, len(hidden)), hidden.dtype)
        for group, (rows, cols) in enumerate(zip(self._model.tables, self._columns)):
            inputs = hidden.take(self._order[cols], axis=0)
            exp_logits, normalizers[:, cols] = self._table(self._outputs[rows], inputs)
            numerators[0, cols], numerators[1, cols] = exp_logits[
                group
            ], exp_logits.take(self._target_cells[cols])
        return np.log(numerators / normalizers).sum(axis=0).take(self._sorted_place)

    def backward(self, hidden: np.ndarray, grads: dict[str, np.ndarray]) -> np.ndarray:
        """Accumulate both levels' gradients in ``grads`` and return the gradient for ``hidden``."""
        d_hidden = np.empty_like(hidden)
        d_weights = np.empty_like(self._outputs)
        d_hidden[self._uncounted] = 0
        for group, (rows, cols) in enumerate(zip(self._model.tables, self._columns)):
            weights = self._outputs[rows]
            inputs = hidden.take(self._order[cols], axis=0)
            d_logits, normalizers = self._table(weights, inputs)
            np.reciprocal(normalizers, out=normalizers)
            d_logits[: self._groups] *= normalizers[0]
            d_logits[self._groups :] *= normalizers[1]
            d_logits[group] -= 1
            d_logits.ravel()[self._target_cells[cols]] -= 1
            np.matmul(d_logits, inputs, d_weights[rows])
            np.matmul(d_logits.T, weights, d_hidden[cols])
        _scatter_add_rows(grads["outputs"], self._model.table_outputs, d_weights)
        return d_hidden.take(self._sorted_place, axis=0)

    def _table(
        self, weights: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a group's exponentiated logits and each token's normalizers for both levels."""
        exp_logits = self._exp(_clip_logits(weights @ inputs.T.copy()))
        return exp_logits, self._model.levels[:, : len(exp_logits)] @ exp_logits


def _layer_shapes(config: ModelConfig, num_groups: int) -> dict[str, tuple[int, int]]:
    row_counts = {
        "symbols": config.symbols,
        "places": config.context,
        "query_key": config.width,
        "value": config.width,
        "outputs": num_groups + config.symbols,
    }
    return {name: (count, config.width) for name, count in row_counts.items()}


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))


def _tiles(inputs: np.ndarray, tokens_per_tile: int) -> list[slice]:
    step = -(-tokens_per_tile // inputs.shape[1])
    return [slice(start, start + step) for start in range(0, len(inputs), step)]


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add rows at indices that may repeat. A complex view adds two elements per operation."""
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape).take(indices, axis=0)
    np.add.at(table.ravel(), flat_indices.ravel(), rows.ravel())


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    return logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _batch_matmul(batch: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten_batch(batch) @ np.ascontiguousarray(matrix)).reshape(batch.shape)


def _row_sums(batch: np.ndarray) -> np.ndarray:
    """Return row sums repeated to the input shape. One matmul is much faster than many short sums."""
    length = batch.shape[-1]
    return (
        np.dot(_flatten_batch(batch), np.ones(length, batch.dtype))
        .repeat(length)
        .reshape(batch.shape)
    )
