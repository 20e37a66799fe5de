"""SetSketch (Ertl, 2021): mergeable like HyperLogLog and locality-sensitive like MinHash.

Every element draws an exponentially distributed value for each register. A register stores only the
minimum, quantized on a logarithmic scale and clipped to one byte. The sketch of a union is therefore
the element-wise maximum of the sketches, and the probability that two sets match in a register is
at least their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    parent_indices,
    mix64,
)

NUM_REGISTERS = 256

# With these parameters, a one-byte register covers cardinalities from 1 to 100 million.
_BASE = 1.1
_RATE = 20
_MAX_REGISTER_VALUE = 255

_MAX_POINTS_PER_BATCH = 32
_SEARCH_STEPS = 16
# Log-likelihood ratio cutoff, giving a false negative rate of about 1 in 50 million.
_UNLIKELY = 15
# Maximum probability that a pair exactly at the threshold matches in no band.
_BAND_MISS_PROBABILITY = 1e-5


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit elements. An empty set gives all zeros.

    Each element generates its values in ascending order, with exponential spacings, and assigns
    each to a random register. It stops once they exceed all register minima of its set, which in a
    large set happens after the first value.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_indices = parent_indices(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = min(num_drawn // 2 + 1, _MAX_POINTS_PER_BATCH)
        draw_indices = np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[
            :, None
        ]
        bits = mix64(elements + draw_indices * GOLDEN_RATIO_64)
        points = np.log(((bits >> 12).view(np.int64) + 0.5) * 2.0**-52) * (
            -1 / (_RATE * NUM_REGISTERS)
        )
        # Accumulate spacings into points. Looping over a few long rows is much faster than ``cumsum``.
        for row in points:
            row += last_points
            last_points = row
        register_indices = set_indices * NUM_REGISTERS + (
            bits & (NUM_REGISTERS - 1)
        ).view(np.int64)
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = last_points[active]
        num_drawn += batch_size
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(_BASE)), 0, _MAX_REGISTER_VALUE
    ).astype(np.uint8)


def decode_registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary_array(column, np.uint8)[0].reshape(-1, NUM_REGISTERS)


def band_width(threshold: float) -> int:
    """Return the largest LSH band width at which sets this similar almost certainly match in a band."""

    def miss_probability(width: int) -> float:
        return (1 - threshold**width) ** (NUM_REGISTERS // width)

    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if miss_probability(width) <= _BAND_MISS_PROBABILITY
        ),
        default=1,
    )


class JointEstimate:
    """Maximum-likelihood Jaccard similarity estimator for pairs of sketched sets with known sizes.

    It takes into account which side is higher wherever two registers differ, so it is more
    informative than the fraction of equal registers. The arguments are broadcast against each other.
    """

    def __init__(
        self,
        registers: np.ndarray,
        other_registers: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ):
        self._higher = np.count_nonzero(registers > other_registers, axis=-1)
        self._lower = np.count_nonzero(registers < other_registers, axis=-1)
        self._share = size / (size + other_size)
        self._most = np.minimum(size, other_size) / np.maximum(size, other_size)

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarity. Bisection works as the log-likelihood is concave."""
        estimate, step = self._most / 2, self._most / 4
        for _ in range(_SEARCH_STEPS):
            is_increasing = self._log_likelihood(
                estimate + step / 64
            ) > self._log_likelihood(estimate)
            estimate = estimate + np.where(is_increasing, step, -step)
            step = step / 2
        return estimate

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out reaching the threshold."""
        estimate = self.similarity()
        constrained_estimate = np.minimum(np.maximum(estimate, threshold), self._most)
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(
            constrained_estimate
        )
        return (self._most >= threshold - 1e-12) & (log_ratio <= _UNLIKELY)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def probability_higher(
            size_fraction: np.ndarray, other_fraction: np.ndarray
        ) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - other_fraction * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_higher = probability_higher(self._share, 1 - self._share)
        p_lower = probability_higher(1 - self._share, self._share)
        num_equal = NUM_REGISTERS - self._higher - self._lower
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + num_equal * np.log1p(-p_higher - p_lower)
        )
