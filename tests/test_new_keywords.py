"""Test keyword suggestions and category samples for rule maintenance against plain Python."""

import random
import re
from collections import Counter
from datetime import date

from pyspark.sql.functions import desc

from ledgerloom.operators import new_keywords, rule_audit
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans import categories
from tests.support import run_reference_sql, collect_tuples


def reference_keyword_cover(ledger):
    tokenized = [
        (
            category in ("Uncategorized", "Transfer"),
            set(re.findall("[A-Z]{4,}", narration.upper())),
        )
        for category, narration in ledger
    ]
    excluded_words = set().union(
        *(words for needs_rule, words in tokenized if not needs_rule)
    )
    uncovered = [
        words - excluded_words for needs_rule, words in tokenized if needs_rule
    ]
    steps = []
    while len(steps) < 10 and any(uncovered):
        gains = Counter(word for words in uncovered for word in words)
        best_word = min(gains, key=lambda word: (-gains[word], word))
        uncovered = [words for words in uncovered if best_word not in words]
        steps.append((len(steps) + 1, best_word, gains[best_word], len(uncovered)))
    return steps


def test_keyword_cover_selects_greedily_among_overlapping_words(spark):
    rng = random.Random(0)
    words = ["aß", "Maße", "abc", *(letter * 4 for letter in "abcdefghijklmnop")]
    ledger = [("Fuel", "AAAA bbbb")] + [
        (category, "-".join(rng.choices(words, k=rng.randrange(4))))
        for category in ["Transfer", "Uncategorized"] * 60
    ]
    rows = [(line_id, *row) for line_id, row in enumerate(ledger)]
    ledger_df = from_rows(
        spark, rows, "line_id bigint, category string, narration string"
    )
    assert collect_tuples(
        new_keywords.greedy_keyword_cover(ledger_df)
    ) == reference_keyword_cover(ledger)


def test_keyword_cover_stops_when_no_candidates_remain(spark, awkward_dir):
    ledger = run_reference_sql("build_ledger", awkward_dir).to_pylist()
    expected = reference_keyword_cover(
        [(row["category"], row["narration"]) for row in ledger]
    )
    assert 0 < len(expected) < 10
    assert (
        collect_tuples(categories.greedy_keyword_cover(spark, awkward_dir)) == expected
    )


def test_samples_up_to_ten_distinct_ledger_rows_per_category(spark, awkward_dir):
    sampled = categories.category_samples(spark, awkward_dir).toArrow()
    ledger = run_reference_sql("build_ledger", awkward_dir).select(sampled.column_names)
    counts = Counter(ledger["category"].to_pylist())
    assert Counter(sampled["category"].to_pylist()) == {
        name: min(n, 10) for name, n in counts.items()
    }
    assert len(sampled["line_id"].unique()) == sampled.num_rows
    ledger_rows = ledger.to_pylist()
    assert all(row in ledger_rows for row in sampled.to_pylist())


def test_sampling_is_uniform_and_depends_on_seed_not_row_order(spark):
    rows = [(n, str(n // 100), date(2025, 1, 1), "", 0) for n in range(10_003)]
    ledger_df = from_rows(
        spark,
        rows,
        "line_id bigint, category string, date date, narration string, amount int",
    )
    sampled = collect_tuples(rule_audit.sample_by_category(ledger_df), "line_id")
    positions = [(line_id % 100 + 0.5) / 100 for (line_id,) in sampled[:-3]]
    assert len(sampled) == 1003
    assert abs(sum(positions) / 1000 - 0.5) < 0.03
    assert sampled == collect_tuples(
        rule_audit.sample_by_category(ledger_df.orderBy(desc("line_id"))), "line_id"
    )
    assert sampled != collect_tuples(
        rule_audit.sample_by_category(ledger_df, seed=1), "line_id"
    )
