"""Test apportionment against sequential seat allocation, and source mixes against their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from ledgerloom.llm.mixing import (
    MixConfig,
    apportion,
    assign_cyclic_weights,
    mix,
    plan_mix,
)
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, split_words
from tests.support import collect_tuples


def test_apportion_assigns_seats_by_highest_quotient(spark):
    rng, rows, expected = random.Random(0), [], []
    for house in range(150):
        votes = [rng.choice([1, 3, 3, 5, 15, 1000]) for _ in range(rng.randint(1, 9))]
        total_seats, seats = rng.choice([0, 1, 2, 7, 50, 400]), [0] * len(votes)
        for _ in range(total_seats):
            quotients = [Fraction(v, 2 * s + 1) for v, s in zip(votes, seats)]
            seats[quotients.index(max(quotients))] += 1
        rows += [
            (house, i, v, sum(votes), total_seats, len(votes))
            for i, v in enumerate(votes)
        ]
        expected += [(house, i, s) for i, s in enumerate(seats)]
    schema = (
        "house int, party int, votes int, all_votes int, all_seats int, all_parties int"
    )
    allocation_df = apportion(from_rows(spark, rows, schema), ["house"], "party")
    assert collect_tuples(allocation_df, "house", "party", "seats") == expected


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    # Sources are listed in code point order, so their weights are 1, 2, 3, 1, 2 and 3.
    doc_counts = {"": 2000, "Z": 300, "a": 20, "￿": 600, "😀": 400, None: 900}
    rows = [
        (rng.choice([None, rng.randrange(3000)]), "word " * rng.randrange(20), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [(n, text, "") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows)
    config = MixConfig(docs_per_shard=200)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, config).collect()
    assert sorted_rows((row.doc_id, row.size) for row in plan) == sorted_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )

    word_counts = {
        name: sum(row.size for row in plan if row.source == name) for name in doc_counts
    }
    words_per_weight = (
        sum(word_counts.values()) - 3 * word_counts["a"] - 3 * word_counts["Z"]
    ) / 7
    for source, weight in zip(doc_counts, (1, 2, 3) * 2):
        group = [row for row in plan if row.source == source]
        target = min(words_per_weight * weight, 3 * word_counts[source])
        assert group[0][2:4] == pytest.approx((word_counts[source], target))
        assert sum(row.taken for row in group) == pytest.approx(target, rel=0.002)
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            target, rel=0.02
        )
        epochs = int(target // word_counts[source])
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in group
        )
    assert max(Counter((row.source, row.shard) for row in plan).values()) < 500

    mixed_df = mix(docs.repartition(5), weights, config)
    assert mixed_df.columns == docs.columns
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_plan_skips_unweighted_or_empty_sources_and_varies_by_seed(spark):
    rows = [(n, "word " * 1000, "a") for n in range(40)] + [
        (50, "left out", "b"),
        (51, None, "c"),
    ]
    weights = from_rows(
        spark, [("a", 1), ("c", 5), ("unknown", 9)], "source string, weight int"
    )
    plans = [
        dict(
            collect_tuples(
                plan_mix(documents(spark, rows), weights, MixConfig(0.5, seed=seed)),
                "doc_id",
                "taken",
            )
        )
        for seed in (1, 2)
    ]
    assert plans[0] != plans[1]
    assert all(
        plan[50] == plan[51] == 0 and sum(plan.values()) == 20_000 for plan in plans
    )
