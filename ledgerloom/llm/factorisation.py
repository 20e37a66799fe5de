"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a weight and a short vector of latent factors, and two features interact through
the inner product of their vectors. The pairwise terms add up to (square of the sum - sum of the
squares) / 2, so the cost of a row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_SIZE = 64
_EPOCHS = 4
_MIN_STEPS = 300
_LEARNING_RATE = 0.1
_REGULARIZATION = 0.02


class SparseRows(NamedTuple):
    """Sparse rows as concatenated feature indices and values. Every row has at least one feature."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def sums(self, per_feature: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_feature, lengths_to_offsets(self.lengths)[:-1], axis=-1
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.features[indices], self.values[indices], self.lengths[rows]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model whose ``table`` has one column per feature: its weight, then its latent factors.

    A feature present in every row serves as the bias term.
    """

    table: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, targets: np.ndarray, width: int, rank: int, seed: int
    ) -> "FactorisationMachine":
        """Minimize the log loss with AdaGrad. Parameters of unseen features stay at zero."""
        rng = np.random.default_rng(seed)
        model = cls(np.zeros((1 + rank, width), np.float32))
        if not len(targets):
            return model
        seen = np.unique(rows.features)
        model.table[1:, seen] = rng.normal(0, 0.01, (rank, len(seen)))
        grad_sq_sums = np.ones_like(model.table)

        n_batches = -(-len(targets) // _BATCH_SIZE)
        for _ in range(max(_EPOCHS, _MIN_STEPS // n_batches)):
            for batch in np.array_split(rng.permutation(len(targets)), n_batches):
                active, grads = model.gradient(rows.take(batch), targets[batch])
                grads += _REGULARIZATION * model.table[:, active]
                grad_sq_sums[:, active] += grads**2
                model.table[:, active] -= (
                    _LEARNING_RATE * grads / np.sqrt(grad_sq_sums[:, active])
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the gradient of the summed log loss for their columns."""
        probabilities, terms, sums = self._forward(rows)
        grads = np.repeat(sums, rows.lengths, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat(probabilities - targets, rows.lengths) * rows.values
        active, inverse = np.unique(rows.features, return_inverse=True)
        return active, np.stack([np.bincount(inverse, grad) for grad in grads])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms).astype(np.float64)
        logits = sums[0] + (sums[1:] ** 2 - rows.sums(terms[1:] ** 2)).sum(axis=0) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
