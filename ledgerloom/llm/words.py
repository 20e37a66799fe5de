"""Tokenize text into words on ASCII whitespace. Null text contains no words."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_count,
    replace,
)

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    lengths_to_offsets,
    run_starts,
    mix64,
)

BLOCK_BYTES = 1 << 20

_CONTROL_WHITESPACE_PATTERN = r"[\x09-\x0D]"
_REPEATED_WHITESPACE_PATTERN = r"\s(?=\s)"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are too rare to benefit from vectorized hashing.
_SHORT_WORD_BYTES = 48


def word_count(text: Column) -> Column:
    """Count words from their separators, because Spark copies every regex match to count it."""
    space = lit(" ")
    num_spaces = octet_length(text) - octet_length(replace(text, space))
    num_tokens = 1 + num_spaces + regexp_count(text, lit(_CONTROL_WHITESPACE_PATTERN))
    num_empty = regexp_count(
        concat(space, text, space), lit(_REPEATED_WHITESPACE_PATTERN)
    )
    return coalesce(num_tokens - num_empty, lit(0)).cast("bigint")


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``size`` bytes of ``column`` each, to limit memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block_starts = run_starts(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch[start:end]
        _release_freed_memory()


def hash_strings(strings: pa.Array) -> np.ndarray:
    content, lengths = from_binary_array(strings, np.uint8)
    return _hash_spans(content, lengths_to_offsets(lengths)[:-1], lengths)


class Words:
    """A batch of texts tokenized into a flat sequence of words.

    ``counts`` holds the words per text, ``sizes`` the bytes per text, and ``lengths`` the bytes per
    word. ``lower`` lowercases ASCII letters. Characters in ``cut_before`` start a new word when
    they follow an ASCII letter.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        lower: bool = False,
        cut_before: bytes = b"",
    ):
        texts = pc.ascii_lower(texts) if lower else texts
        self.content, self.sizes = from_binary_array(texts, np.uint8)
        self._in_word = (self.content != 0x20) & (
            self.content - np.uint8(0x09) > 0x0D - 0x09
        )
        text_offsets = lengths_to_offsets(self.sizes)
        same_word = np.zeros(len(self.content) + 1, bool)
        same_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        same_word[text_offsets] = False
        if cut_before:
            is_letter = (self.content | 0x20) - np.uint8(ord("a")) < 26
            after_letters = (
                np.flatnonzero(same_word[1:-1] & is_letter[:-1] & ~is_letter[1:]) + 1
            )
            same_word[after_letters] = ~np.isin(
                self.content[after_letters], list(cut_before)
            )
        self._starts = np.flatnonzero(self._in_word & ~same_word[:-1])
        self.lengths = np.flatnonzero(self._in_word & ~same_word[1:]) + 1 - self._starts
        self.counts = np.diff(np.searchsorted(self._starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return _hash_spans(self.content, self._starts, self.lengths)

    def strings(self) -> pa.StringArray:
        offsets = pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32))
        data = pa.py_buffer(self.content[self._in_word])
        return pa.StringArray.from_buffers(len(self.lengths), offsets, data)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.lengths)
        )


def _release_freed_memory() -> None:
    """Return freed memory to the OS, since Arrow and libc cannot reuse what the other retains."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=1)
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(
        hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(
            content[starts[i] : starts[i] + lengths[i]]
        )
    return hashes
