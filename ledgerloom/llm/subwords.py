"""Subword tokenization with a per-word cache.

Tokenizing a word takes microseconds and a corpus repeats the same words many times, so each worker
caches the token ids of words it has seen. The output matches the underlying tokenizer's as long as
no token spans whitespace.
"""

import base64
import gc
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerloom.llm.words import Words, hash_strings

# The concatenated token ids of a batch of strings, and the token count per string.
Encoded = tuple[np.ndarray, np.ndarray]
TextEncoder = Callable[[pa.Array], Encoded]

# Cache capacity, about 70 MB per worker.
_REMEMBERED_WORDS = 1_500_000
_CACHE_RETAIN_FRACTION = 0.75
_WORDS_PER_CALL = 256
_MARKER_BYTES = b".,;:!?)*#$%&"
_PROBE_TEXT = "It's  a\tprobe,\n 12 words (or fewer)!"


def vocabulary_path(name: str) -> str:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SharedVocabulary:
    """A vocabulary file that is broadcast to executors and loaded once per worker."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], object]
    ):
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )
        self._open_with = loader

    def opened(self):
        cache = self._shared.value
        if "opened" not in cache:
            # A reused worker may still hold an earlier job's encoder in a reference cycle.
            gc.collect()
            cache["opened"] = self._open_with(cache["content"])
        return cache["opened"]


class WordEncoder:
    """A word encoder backed by a bounded cache with least-frequently-used (LFU) eviction."""

    def __init__(
        self,
        tokenize: Callable[[pa.StringArray], Encoded],
        vocabulary_size: int,
        capacity: int,
    ):
        self._tokenize = tokenize
        self._capacity = capacity
        self._id_type = np.min_scalar_type(vocabulary_size)
        # A sentinel (the empty word with the maximum hash) keeps every binary search in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entry_of_hash = np.zeros(1, np.int32)
        self._words = pa.array([""])
        self._uses = np.zeros(1, np.int32)
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, self._id_type)

    def encode(self, words: pa.DictionaryArray, word_counts: np.ndarray) -> Encoded:
        """Encode texts given their flattened ``words`` and the number of words in each text."""
        entries = self._entries(words.dictionary)
        self._uses[entries] += 1
        starts = self._offsets[entries]
        token_counts = self._offsets[entries + 1] - starts
        encoded_dictionary = to_binary_array(
            self._ids[concat_ranges(starts, token_counts)], token_counts
        )
        ids, lengths = from_binary_array(
            encoded_dictionary.take(words.indices), self._id_type
        )
        if (
            _cache_cost(len(self._words), self._words.nbytes + self._ids.nbytes)
            > self._capacity
        ):
            self._forget_rare_words()
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)]
        )

    def _entries(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, tokenizing and inserting any cache misses."""
        hashes = hash_strings(distinct_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        distinct_words = distinct_words.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entry_of_hash[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct_words))
        if len(misses):
            ids, lengths = self._tokenize(distinct_words.take(misses))
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entry_of_hash = np.insert(
                self._entry_of_hash, positions[misses], entries[misses]
            )
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
            self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids.astype(self._id_type)])
        entries_in_input_order = np.empty_like(entries)
        entries_in_input_order[order] = entries
        return entries_in_input_order

    def _forget_rare_words(self) -> None:
        """Evict the words used by the fewest calls, oldest first, then halve the usage counts."""
        token_counts = np.diff(self._offsets)
        costs = _cache_cost(
            1,
            pc.binary_length(self._words).to_numpy()
            + token_counts * self._ids.itemsize,
        )
        usage_order = np.argsort(self._uses, kind="stable")[::-1]
        keep_mask = np.zeros(len(token_counts), bool)
        keep_mask[usage_order] = (
            np.cumsum(costs[usage_order]) <= self._capacity * _CACHE_RETAIN_FRACTION
        )
        keep_mask[0] = True
        hash_keep_mask = keep_mask[self._entry_of_hash]
        self._hashes = self._hashes[hash_keep_mask]
        self._entry_of_hash = (
            np.cumsum(keep_mask, dtype=np.int32)[self._entry_of_hash[hash_keep_mask]]
            - 1
        )
        self._words = self._words.filter(keep_mask)
        self._uses = self._uses[keep_mask] // 2
        self._offsets = lengths_to_offsets(token_counts[keep_mask])
        self._ids = self._ids[np.repeat(keep_mask, token_counts)]


def open_tokenizer(content: bytes) -> TextEncoder:
    """Load a text encoder from a ``tokenizers`` JSON file. The encoder adds no special tokens.

    Per-word encoding requires a tokenizer that discards whitespace and splits letters from
    punctuation. Probe strings check this; other tokenizers fall back to encoding full texts.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> Encoded:
        strings = texts.fill_null("").to_pylist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, np.int32), np.array(list(map(len, encodings)))

    def encode_per_word(texts: pa.Array) -> Encoded:
        words = Words(texts, cut_before=_MARKER_BYTES)
        return encoder.encode(words.strings().dictionary_encode(), words.counts)

    encoder = WordEncoder(
        _WordTokenizer(tokenizer), tokenizer.get_vocab_size(), _REMEMBERED_WORDS
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array(
        [
            _PROBE_TEXT,
            *(f"word{marker}s" for marker in _MARKER_BYTES.decode()),
            *added_tokens,
        ]
    )
    outputs_match = np.array_equal(
        encode_per_word(probe)[0], encode_full_texts(probe)[0]
    )
    return encode_per_word if outputs_match else encode_full_texts


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``tiktoken`` rank file into a token-to-rank mapping."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def open_ranks(content: bytes) -> WordEncoder:
    """Load a byte-level BPE encoder from a ``tiktoken`` rank file. Words get a leading space."""
    ranks = read_ranks(content)
    # BPE merging takes quadratic time, so very long words are split into chunks.
    encoding = tiktoken.Encoding(
        "words", pat_str=" ?[^ ]{1,128}", mergeable_ranks=ranks, special_tokens={}
    )
    is_word_start = np.zeros(max(ranks.values()) + 1, bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )

    def tokenize(words: pa.StringArray) -> Encoded:
        joined = (
            pc.binary_join(to_list_array(words, [len(words)]), " ")[0]
            .as_buffer()
            .to_pybytes()
        )
        ids = encoding.encode_to_numpy(
            " " + joined.decode(errors="replace"), disallowed_special=()
        )
        return ids, np.diff(np.flatnonzero(is_word_start[ids]), append=len(ids))

    # This tokenizer is fast, so a small cache is enough.
    return WordEncoder(tokenize, len(is_word_start), _REMEMBERED_WORDS // 5)


def append_eos(encoded: Encoded, eos_id: int, kind: np.typing.DTypeLike) -> Encoded:
    ids, lengths = encoded
    return (
        np.insert(ids.astype(kind, copy=False), np.cumsum(lengths), eos_id),
        lengths + 1,
    )


def _cache_cost(words: int, size: int | np.ndarray) -> float | np.ndarray:
    """Return the cache capacity used by ``words`` entries with ``size`` bytes of text and ids."""
    return words + size / 256


class _WordTokenizer:
    """Tokenizes individual words using the cheapest call that preserves word boundaries.

    An alphabetic word is a single pre-token whose last token has the end-of-word suffix, so many
    can be batched into one string. Words containing only a-z also skip normalization.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(tokenizer.get_vocab_size()), word_end_ids)

    def __call__(self, words: pa.StringArray) -> Encoded:
        is_ascii_lower = np.asarray(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        strings = words.to_numpy(zero_copy_only=False)
        results = []
        for mask, tokenize in (
            (is_ascii_lower, partial(self._as_one_string, self._model_alone)),
            (is_alpha & ~is_ascii_lower, partial(self._as_one_string, self._tokenizer)),
            (~is_alpha, self._one_by_one),
        ):
            num_batches = mask.sum() // _WORDS_PER_CALL + 1
            for batch_indices in np.array_split(np.flatnonzero(mask), num_batches):
                ids, word_indices = tokenize(strings[batch_indices].tolist())
                results.append([ids, batch_indices[word_indices]])
        ids, word_indices = np.hstack(results)
        return ids[np.argsort(word_indices, kind="stable")], np.bincount(
            word_indices, minlength=len(words)
        )

    def _as_one_string(
        self, tokenizer: Tokenizer, words: list[str]
    ) -> tuple[np.ndarray, ...]:
        (encoding,) = tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.fromiter(encoding.ids, np.int32)
        is_word_end = self._ends_word[ids]
        if is_word_end.sum() != len(words):
            return self._one_by_one(words)
        return ids, np.cumsum(is_word_end) - is_word_end

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Return the token ids and the word index of each token."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.fromiter(encoding.ids, np.int32), np.fromiter(
            encoding.word_ids, np.int32
        )
