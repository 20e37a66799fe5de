"""Test the token store against tokenizing each text individually."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from ledgerloom.llm import queries, subwords, token_store
from ledgerloom.llm.arrays import from_binary_array
from ledgerloom.llm.subwords import vocabulary_path
from ledgerloom.llm.token_store import read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, random_words


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 500)
    path = vocabulary_path(name)
    rng = random.Random(0)
    encode = subwords.open_tokenizer(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"   \n\t\x0b\xa0 aAé́ΣİßΩ1'.,!#~😀漢\x00",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=30)) for _ in range(30)] for _ in range(30)
    ]
    for texts in [[None], *batches, EDGE_CASE_TEXTS]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encode(pa.array(texts, pa.string()))
        assert (list(ids), list(lengths)) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_full_cache_keeps_frequent_words_and_evicts_rare_ones():
    tokenized = []

    def tokenize(words):
        tokenized.extend(words.to_pylist())
        return words.cast(pa.int32()).to_numpy(), np.ones(len(words), int)

    encoder = subwords.WordEncoder(tokenize, vocabulary_size=2000, capacity=100)
    for first_rare_id in [*range(100, 1100, 20), 100]:
        token_ids = [7, *range(first_rare_id, first_rare_id + 20)]
        words = pa.array(map(str, token_ids)).dictionary_encode()
        assert list(encoder.encode(words, np.array([len(token_ids)]))[0]) == token_ids
    assert tokenized.count("7") == 1
    assert tokenized.count("100") == 2


def test_consecutive_duplicate_texts_are_encoded_once():
    encoded = []

    def encode(texts):
        encoded.extend(texts.to_pylist())
        return from_binary_array(texts, np.uint8)

    texts = pa.array(["ab", "ab", "ab", None, "", "c", "ab"])
    ids, lengths = token_store._encode_runs(encode, texts, 2)
    assert encoded == ["ab", "", "c", "ab"]
    assert list(lengths) == [3, 3, 3, 1, 1, 2, 3]
    assert list(ids) == [*[97, 98, 2] * 3, 2, 2, 99, 2, 97, 98, 2]


def test_rows_round_trip_in_id_order_with_matching_checksums(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *(" ".join(random_words(n, n)) for n in (*range(100), 40_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(random.Random(0).sample(range(-99, 999), len(texts)), texts))
    rows += [rows[3], (rows[3][0], "same id"), (None, "no id")]
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in rows
    ]

    actual = (
        queries.stored_token_digests(documents(spark, rows)).orderBy("start").collect()
    )
    assert [row.doc_id for row in actual] == [*sorted(n for n, _ in rows[:-1]), None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert sorted_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sorted_rows(
        (n, len(ids), zlib.crc32(np.array(ids, "<u4"))) for n, ids in expected
    )


def test_indexes_and_bloom_filters_skip_most_rows_in_point_lookups(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    docs = documents(
        spark, [(2 * n, " ".join(random_words(n, 30))) for n in range(6000)]
    )
    write_tokens(
        docs, output_dir, vocabulary_path("word_bpe_49k.json"), 2, 65_536, 1000
    )
    files = [orc.ORCFile(path) for path in Path(output_dir).glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(output_dir).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert count_scanned_rows(5001) == 0
    assert read_tokens(spark, output_dir).filter("doc_id = 5000").first().ids[-1] == 2
