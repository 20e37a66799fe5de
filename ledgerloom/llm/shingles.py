"""Convert texts to sets of hashed word shingles."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.arrays import lengths_to_offsets, parent_indices, run_starts, mix64
from ledgerloom.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the shingle size in ``words`` and the Jaccard similarity ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    def links(self, intersection_size, size, other_size):
        """Check whether two sets meet the threshold, using integer arithmetic on ints, arrays or columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return (numerator + denominator) * intersection_size >= numerator * (
            size + other_size
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct ``shingle_size``-word shingles, and the set sizes.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text without words yields none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    remaining = words.remaining()
    row_indices = parent_indices(words.counts)
    starts = np.flatnonzero(
        remaining >= np.minimum(words.counts, shingle_size)[row_indices]
    )
    remaining = remaining[starts]
    row_indices = row_indices[starts]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        next_hashes = hashes.take(starts + offset, mode="clip") * (offset < remaining)
        shingles = mix64(shingles ^ next_hashes)

    for text_shingles in _split_by_sizes(
        shingles, np.bincount(row_indices, minlength=len(texts))
    ):
        text_shingles.sort()
    unique_indices = run_starts(row_indices, shingles)
    return shingles[unique_indices], np.bincount(
        row_indices[unique_indices], minlength=len(texts)
    )


def fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return a 128-bit hash of each shingle set."""
    return pa.array(
        map(xxhash.xxh3_128_digest, _split_by_sizes(shingles, sizes)), pa.binary()
    )


def _split_by_sizes(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(values, lengths_to_offsets(sizes)[1:-1])
