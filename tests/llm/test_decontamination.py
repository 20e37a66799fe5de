"""Test contamination detection against a brute-force sliding-window search on synthetic items."""

import random
import re
from itertools import batched, combinations

import pytest

from ledgerloom.llm.decontamination import OverlapConfig, drop_leaks, find_leaks
from ledgerloom.operators.frames import from_rows
from ledgerloom.operators.lookups import BROADCAST_CONFIG_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sorted_rows,
    random_words,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(from_rows(spark, items, "item_id bigint, text string"))


def reference_contamination(text, items):
    def tokenize(text):
        return re.findall(r"\w+", (text or "").lower())

    doc_words = tokenize(text)
    leaked_positions = set()
    matched_ids = []
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        window_size = min(13, len(item_words))
        for item_start in range(
            len(item_words) - window_size + 1 if window_size >= 6 else 0
        ):
            for doc_start in range(len(doc_words) - window_size + 1):
                pairs = zip(
                    doc_words[doc_start : doc_start + window_size],
                    item_words[item_start:],
                )
                if sum(left != right for left, right in pairs) <= 2 * (
                    window_size == 13
                ):
                    leaked_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.append(item_id)
    span_bounds = sorted(leaked_positions ^ {i + 1 for i in leaked_positions})
    return (
        bool(matched_ids),
        min(matched_ids, default=None),
        len(leaked_positions),
        list(batched(span_bounds, 2)),
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_finds_leaks_with_up_to_two_substitutions(spark, settings, broadcast_bytes):
    settings(BROADCAST_CONFIG_KEY, broadcast_bytes)
    rng = random.Random(0)
    items = [random_words(f"item {length}", length) for length in (13, 30, 8, 5)] + [
        ["la"] * 14
    ]
    perturbed = [
        replace_words(items[0], positions, "new")
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    embedded = [
        random_words(n, n % 4)
        + replace_words(item, rng.sample(range(30), n % 7), "new")[n % 2 :]
        + random_words(-n, n % 3)
        for n, item in enumerate(items * 20)
    ]
    texts = [
        *map(" ".join, perturbed + embedded),
        ",\n".join(items[1]).upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts.append(" ".join(random_words(0, 20_000) + items[0]))
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean under a leaking id"),
        (None, texts[0]),
    ]
    items = [
        *enumerate(map(" ".join, items)),
        (8, None),
        (9, ""),
        (10, " ".join(items[0])),
    ]

    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    expected = [
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    ]
    results = find_leaks(docs, benchmark).collect()
    actual = [(*row[:4], list(map(tuple, row.leaked))) for row in results]
    assert sorted_rows(actual) == sorted_rows(expected)
    clean_docs = documents(
        spark, [row for row, result in zip(rows, expected) if not result[1]]
    )
    assert sorted_rows(drop_leaks(docs, benchmark).collect()) == sorted_rows(
        clean_docs.collect()
    )


def test_empty_benchmark_flags_no_documents(spark):
    actual = find_leaks(
        documents(spark, [(1, "a b c d e f g")]), make_benchmark_df(spark, [])
    )
    assert actual.collect() == [(1, False, None, 0, [])]


def test_rejects_masks_that_could_miss_a_leak():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))
