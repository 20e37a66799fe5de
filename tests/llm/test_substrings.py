"""Test repeated passage removal against a reference that indexes every word n-gram."""

import math
import random

import pytest

from ledgerloom.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    split_words,
)


def reference_passage_removal(rows, ngram_size):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_ids[ngram] = min(min_ids.get(ngram, math.inf), sort_key(doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_ids[ngram] < sort_key(doc_id)
        ]
        removed = {i + offset for i in starts for offset in range(ngram_size)}
        remaining = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, len(split_words(text)), len(removed), sorted(removed), " ".join(
            remaining
        )


def run_passage_removal(spark, rows, *args):
    return sorted_rows(
        (*row[:3], [i for span in row.removed for i in range(*span)], row.text)
        for row in remove_repeated_passages(documents(spark, rows), *args).collect()
    )


@pytest.mark.parametrize(
    "window, first_length, block_bytes",
    [(13, 4, 3000), (16, 2, 1 << 22), (3, 4, 50_000)],
)
def test_removes_exactly_the_words_in_repeated_ngrams(
    spark, window, first_length, block_bytes
):
    rng = random.Random(0)
    shared_words = random_words("shared", 60)

    def make_passage(seed):
        start = rng.randrange(40)
        excerpt = shared_words[start : start + rng.choice([window - 1, window, 25])]
        return rng.choice(
            [
                excerpt,
                random_words(seed, 20),
                random_words(seed, 30, 2),
                ["la"] * 14,
                ["LA"] * 9,
            ]
        )

    texts = [
        "\n ".join(make_passage(n) + make_passage(-n) + make_passage(n / 7))
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 30_000) + shared_words),
        " ".join(random_words("own", 20) * 3),
    ]
    rows = list(zip(rng.sample(range(-200, 900), len(texts)), texts))
    rows += [
        rows[-1],
        (None, texts[0]),
        *[(None, " ".join(random_words("nobody's", 20)))] * 2,
    ]
    actual = run_passage_removal(spark, rows, window, first_length, block_bytes)
    assert actual == sorted_rows(reference_passage_removal(rows, window))


@pytest.mark.parametrize(
    "texts", [[], [None], [" ".join(random_words(n, 30)) for n in range(9)]]
)
def test_search_terminates_without_repeated_passages(spark, texts):
    rows = list(enumerate(texts))
    assert run_passage_removal(spark, rows) == sorted_rows(
        reference_passage_removal(rows, 13)
    )
    assert not spark.catalog.listTables()


def test_texts_are_never_shuffled(spark, capsys):
    remove_repeated_passages(documents(spark, [(1, "a b")])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
