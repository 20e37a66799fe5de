"""Test keyword rules against a brute-force reference matcher. All narrations are synthetic."""

import json
import random

import pytest

from ledgerloom.operators.categorize import RuleBook, categorize_with_account_rules
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans.categories import categorize_builtin_rules
from ledgerloom.sources.rules import BUILT_IN_KEYWORDS, read_rules, rules_from_mapping
from tests.support import run_reference_sql, collect_tuples

RULE_SCHEMA = "priority int, rule_id bigint, category string, keyword string"

# Thresholds that select each of the three matching strategies for about a hundred rules.
MATCHER_OPTIONS = {
    "expressions": {},
    "automaton": {"inline_up_to": 0},
    "join": {"broadcast_up_to": 0},
}


def random_text(rng, max_length):
    return "".join(rng.choices("abcABsß %_.*'\\é😀", k=rng.randint(0, max_length)))


def random_rules(rng, count):
    keywords = [None, "ab" * 20, *(random_text(rng, 4) for _ in range(count))]
    ids = rng.sample(range(2**62, 2**62 + 1000), len(keywords))
    return [
        (rng.randrange(5), id_, f"C{id_ % 7}", keyword)
        for id_, keyword in zip(ids, keywords)
    ]


def find_matching_rules(rules, text):
    return [
        rule for rule in sorted(rules) if rule[3] and rule[3].upper() in text.upper()
    ]


@pytest.mark.parametrize("search", MATCHER_OPTIONS)
def test_all_matching_strategies_agree_with_reference(spark, search):
    rng = random.Random(0)
    rule_rows = random_rules(rng, 130)
    texts = {random_text(rng, 12) for _ in range(500)} | {
        "x" * 5000 + "ab" * 20,
        "ab" * 19,
        "x",
    }
    rule_book = RuleBook(
        from_rows(spark, rule_rows, RULE_SCHEMA), **MATCHER_OPTIONS[search]
    )
    df = from_rows(spark, [(text,) for text in texts], "narration string")

    expected_matches = {text: find_matching_rules(rule_rows, text) for text in texts}
    assert collect_tuples(rule_book.categorize(df)) == sorted(
        (text, rules[0][2], rules[0][1]) if rules else (text, "Uncategorized", None)
        for text, rules in expected_matches.items()
    )
    assert collect_tuples(rule_book.with_matches(df)) == sorted(
        (text, [rule[1] for rule in rules]) for text, rules in expected_matches.items()
    )


@pytest.mark.parametrize("rules_per_row", [3, 500])
def test_all_account_rules_apply_regardless_of_chunk_size(spark, rules_per_row):
    rng = random.Random(1)
    rules_by_account = {1: random_rules(rng, 40), 2: random_rules(rng, 1), 3: []}
    rows = [
        (line_id, rng.choice([1, 2, 3]), random_text(rng, 8)) for line_id in range(400)
    ]
    result = categorize_with_account_rules(
        from_rows(spark, rows, "line_id bigint, account_id bigint, narration string"),
        from_rows(
            spark,
            [
                (account, *rule)
                for account, rule_rows in rules_by_account.items()
                for rule in rule_rows
            ],
            "account_id bigint, " + RULE_SCHEMA.replace("rule_id", "account_rule_id"),
        ),
        RuleBook(rules_from_mapping(spark, {"Shared": ["a"]})),
        rules_per_row,
    )

    def reference_categorize(account, text):
        for _, rule_id, category, _ in find_matching_rules(
            rules_by_account[account], text
        ):
            return category, "account", rule_id
        return (
            ("Shared", "live", None)
            if "A" in text.upper()
            else ("Uncategorized", "none", None)
        )

    assert collect_tuples(result) == [
        (*row, *reference_categorize(*row[1:])) for row in rows
    ]


def test_builtin_rules_match_literal_substrings_in_priority_order(spark, rules):
    expected = {
        "CURRENT ACCOUNT FEE": "Rent",
        "INTXPD": "Uncategorized",
        "UPI-AMAZON PRIME-a@bank": "Subscriptions",
        "POS 1 AMAZON MUMBAI": "Shopping",
        "upi-swiggy-a@bank": "Food Delivery",
        "UPI-A FRIEND-a@bank-B1-1-Rent Split": "Rent",
        "UPI-A FRIEND-a@bank": "Transfer",
        "CHQ PAID-1-DOMESTIC STAFF SALARY": "Income",
        "CAR EMI": "Loan EMI",
        "CHEMIST": "Uncategorized",
        "": "Uncategorized",
    }
    df = from_rows(spark, [(text,) for text in expected], "narration string")
    assert (
        dict(collect_tuples(rules.categorize(df), "narration", "category")) == expected
    )
    assert (len(BUILT_IN_KEYWORDS), sum(map(len, BUILT_IN_KEYWORDS.values()))) == (
        21,
        78,
    )


def test_builtin_rules_match_reference_on_full_dataset(spark, awkward_dir):
    def reference_categorize(text):
        keyword_pairs = [
            (word, name) for name, words in BUILT_IN_KEYWORDS.items() for word in words
        ]
        return next(
            (name for word, name in keyword_pairs if word in text), "Uncategorized"
        )

    rows = run_reference_sql("tidy_transactions", awkward_dir).to_pylist()
    assert collect_tuples(
        categorize_builtin_rules(spark, awkward_dir), "line_id", "category"
    ) == sorted(
        (row["line_id"], reference_categorize(row["narration"].upper())) for row in rows
    )


@pytest.mark.parametrize(
    "name, text",
    [
        ("rules.yaml", "Loan EMI: [' EMI', NO]\nFuel:\n  - 007\n"),
        ("rules.json", json.dumps({"Loan EMI": [" EMI", "NO"], "Fuel": ["007"]})),
        (
            "rules.csv",
            "keyword,category,priority,rule_id\n EMI,Loan EMI,1,1\nNO,Loan EMI,1,2\n007,Fuel,2,3\n",
        ),
    ],
)
def test_read_rules_preserves_keywords_verbatim(spark, tmp_path, name, text):
    if name.endswith("yaml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    assert collect_tuples(read_rules(spark, str(tmp_path / name))) == [
        (1, 1, "Loan EMI", " EMI"),
        (2, 1, "Loan EMI", "NO"),
        (3, 2, "Fuel", "007"),
    ]


@pytest.mark.parametrize(
    "name, text",
    [
        ("rules.json", '{"Fuel": "PETROL"}'),
        ("rules.csv", "category,keyword\nFuel,PETROL\n"),
        ("rules.csv", "rule_id,priority,category,keyword\n1,high,Fuel,PETROL\n"),
    ],
)
def test_read_rules_rejects_malformed_files(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match=name):
        read_rules(spark, str(tmp_path / name))


@pytest.mark.parametrize("search", ["expressions", "join"])
def test_rule_fingerprint_changes_with_keywords_but_ignores_case(spark, search):
    original, equivalent, different = (
        RuleBook(
            rules_from_mapping(spark, {"Fuel": [keyword]}), **MATCHER_OPTIONS[search]
        ).stamp()
        for keyword in ("PETROL", "petrol", "DIESEL")
    )
    assert original == equivalent != different
