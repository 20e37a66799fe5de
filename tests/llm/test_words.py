"""Test word splitting and hashing."""

import random

import pyarrow as pa

from ledgerloom.llm.words import Words, iter_blocks, hash_strings, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


def test_word_splitting_matches_regex_and_respects_text_boundaries():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aB é\n\x08\x0e", k=rng.randrange(9))) for _ in range(2000)
    ]
    texts = pa.array(["cut off", *texts, *EDGE_CASE_TEXTS])[1:]
    for lower in (False, True):
        expected = [split_words(text, lower) for text in texts.to_pylist()]
        words = Words(texts, lower)
        assert list(words.counts) == list(map(len, expected))
        assert words.strings().to_pylist() == sum(expected, [])
        assert list(words.hashes()) == list(hash_strings(words.strings()))


def test_word_count_splits_on_ascii_whitespace(spark):
    rng = random.Random(0)
    characters = "aé  \t\n\x0b\x0c\r\x08\x0e\x1c\x85\xa0\u2028"
    texts = ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(2000)]
    docs = documents(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS, None])))
    for text, count in docs.select("text", word_count(docs.text)).collect():
        assert count == len(split_words(text))


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(60)
        for suffix_len in range(20)
        for char in "ab\x00"
    }
    assert len(set(hash_strings(pa.array(words)))) == len(words)


def test_iter_blocks_preserves_rows_and_order():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    blocks = list(iter_blocks([batch[:0], batch], size=100))
    assert len(blocks) > 3 and pa.concat_batches(blocks) == batch
