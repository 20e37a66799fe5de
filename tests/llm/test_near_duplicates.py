"""Test SetSketch properties, and near-duplicate grouping against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import missed_links, near_duplicates, setsketch
from ledgerloom.llm.arrays import GOLDEN_RATIO_64, mix64
from ledgerloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ledgerloom.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sorted_rows,
    random_words,
    split_words,
)


def sketch(*sets):
    return setsketch.sketch(np.concatenate(sets), np.array(list(map(len, sets))))


def random_hashes(count):
    return np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)


def reference_near_duplicates(rows, similarity):
    def get_shingles(text):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[i : i + similarity.words]) for i in starts}

    sets = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    threshold = Fraction(str(similarity.threshold))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    ]


def test_union_sketch_is_elementwise_max_of_subset_sketches():
    hashes = random_hashes(30_000)
    *subset_sketches, union_sketch = sketch(
        hashes[:0], hashes[:1], hashes[:40], hashes[9:], hashes
    )
    assert not subset_sketches[0].any() and subset_sketches[1].all()
    assert (np.max(subset_sketches, axis=0) == union_sketch).all()
    assert (sketch(*hashes[:40, None]).max(axis=0) == subset_sketches[2]).all()


@pytest.mark.parametrize("size", [1, 7, 300])
def test_registers_store_quantized_minimum(size):
    bits = mix64(
        random_hashes(size)
        + np.arange(5000, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    spacings = -np.log(((bits >> 12) + 0.5) / 2**52) / (20 * 256)
    minima = np.full(256, np.inf)
    np.minimum.at(minima, (bits % 256).ravel(), np.cumsum(spacings, axis=0).ravel())
    assert (
        sketch(random_hashes(size)) == np.floor(1 - np.log(minima) / np.log(1.1))
    ).all()


@pytest.mark.parametrize(
    "shared, only_one, only_other", [(17, 1, 2), (850, 150, 0), (300, 350, 350)]
)
def test_joint_estimate_approximates_jaccard_and_keeps_true_matches(
    shared, only_one, only_other
):
    union_size = shared + only_one + only_other
    hashes = random_hashes(300 * union_size).reshape(300, union_size)
    left = sketch(*hashes[:, : only_one + shared])
    right = sketch(*hashes[:, only_one:])
    sizes = np.full(300, shared + only_one), np.full(300, shared + only_other)
    estimate = setsketch.JointEstimate(left, right, *sizes)
    errors = estimate.similarity() - shared / union_size
    assert abs(errors.mean()) < 0.01
    assert (errors**2).mean() < (
        ((left == right).mean(axis=1) - shared / union_size) ** 2
    ).mean()
    assert estimate.may_reach(shared / union_size).all()
    assert not estimate.may_reach(shared / union_size + 0.3).any()


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 0.85)])
def test_groups_match_all_pairs_reference(spark, monkeypatch, similarity):
    monkeypatch.setattr(missed_links, "_SHINGLES_PER_CHUNK", 10_000)
    rng = random.Random(0)
    variants = [random_words("family", 120)]
    for i in range(250):
        positions = rng.sample(range(120), rng.randint(0, 5))
        variants.append(replace_words(rng.choice(variants), positions, i))
    sliding_windows = [
        random_words("chain", 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    same_prefix = [
        random_words("quote", 70) + random_words(i, rng.randint(3, 30))
        for i in range(120)
    ]
    boundary_cases = [
        random_words("edge", similarity.words - 1 + size) for size in (100, 85, 80, 63)
    ]
    long_doc = random_words("long", 30_000)
    texts = [
        *variants,
        *sliding_windows,
        *same_prefix,
        *boundary_cases,
        long_doc,
        long_doc[:-900],
        long_doc[:9000],
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "üNÏ",
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    rows += [
        rows[0],
        (None, texts[1]),
        (None, "nobody's"),
        (rows[5][0], "another text"),
    ]

    actual = group_near_duplicates(documents(spark, rows), similarity).collect()
    assert sorted_rows(actual) == sorted_rows(
        reference_near_duplicates(rows, similarity)
    )


def test_missed_link_search_skips_already_compared_texts(spark):
    originals = [random_words(seed, 200) for seed in range(20)]
    near_misses = [
        replace_words(words, range(20, 200, 30), "miss") for words in originals
    ]
    rows = list(enumerate([*map(" ".join, originals + near_misses), *EDGE_CASE_TEXTS]))
    rows += [rows[0], (None, rows[1][1]), (2, "another text")]
    similarity = SimilarityConfig(3, 0.85)

    with patch.object(
        near_duplicates, "missed_links", wraps=missed_links.missed_links
    ) as search_spy:
        actual = group_near_duplicates(documents(spark, rows), similarity).collect()
    assert sorted_rows(actual) == sorted_rows(
        reference_near_duplicates(rows, similarity)
    )
    assert search_spy.call_args.args[0].count() == 0


def test_small_neighbourhood_pairs_are_estimated_in_one_batch():
    shared_hashes, *unique_parts = np.split(random_hashes(2700), range(900, 2700, 90))
    sets = [np.concatenate([shared_hashes, part]) for part in unique_parts]
    sets += [sets[3][10:], sets[3][20:]]
    table = pa.table(
        {
            **dict.fromkeys(["node", "component"], range(len(sets))),
            **dict.fromkeys(["chunk", "other"], [0] * len(sets)),
            "n_shingles": list(map(len, sets)),
            "registers": list(map(bytes, sketch(*sets))),
            "shingles": sets,
        }
    )

    with patch.object(
        setsketch, "JointEstimate", wraps=setsketch.JointEstimate
    ) as estimate_spy:
        edges = missed_links._find_connecting_edges(table, SimilarityConfig(3, 0.85))
    assert edges.to_pydict() == {"a": [20, 21], "b": [3, 3]}
    assert estimate_spy.call_count == 1


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(random_words(0, 100))
    similar_text = " ".join(random_words(0, 99))
    expected = [(1, text), (4, None), (5, ""), (None, "alone"), (1, "same id")]
    docs = documents(
        spark,
        [(2, similar_text), (None, text), (1, text), (3, text.upper()), *expected],
    )
    assert sorted_rows(drop_near_duplicates(docs).collect()) == sorted_rows(
        documents(spark, expected).collect()
    )
