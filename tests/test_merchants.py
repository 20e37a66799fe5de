"""Test merchant and payment field extraction. All narrations, cards and addresses are synthetic."""

import random
import re
import time
from itertools import combinations

from ledgerloom.operators import merchants
from ledgerloom.operators.frames import from_rows
from tests.support import collect_tuples

MERCHANTS = {
    "POS 123456XXXXXX7890 FUEL STOP SEC-15 NEW DELHI": "Fuel Stop Sec-15",
    "POS 123456XXXXXX7890 BOOKS NEW DELHI MUMBAI": "Books New Delhi",
    "POS\xa01\tBOOKS\nNOIDA": "Books",
    "POS 1 TWO\rLINES NOIDA": "Two\rLines",
    "POS 1 TWO\nLINES NOIDA": "Other",
    "POS 1   NOIDA": "",
    "POS 1 NOIDA": "Other",
    "POS 1 BOOKS PUNE": "Other",
    "pos 1 BOOKS MUMBAI": "Other",
    "UPI-FUEL STOP SEC-15-fuel@bank-B1-1-UPI": "Fuel Stop Sec",
    "UPI- K.V.ZED'S 24X7\xa0-k@bank": "K.V.Zed'S 24X7",
    "UPI- -x": "",
    "UPI--x": "Other",
    "UPI-NO SECOND HYPHEN": "Other",
    "NWD-123456XXXXXX7890-B1-CASH": "ATM Withdrawal",
    "ACH D-LOAN CO-EMI-1": "Loan Co",
    "ACH D-LOAN CO": "Loan Co",
    "ACH D--X": "",
    "CHQ PAID-100001-SOCIETY DUES": "Society Dues",
    "CHQ PAID-100003-": "",
    "CHQ PAID 100004": "Cheque Payment",
    "NEFT CR-1-MILLS LTD-SALARY": "Other",
    "": "Other",
}


def make_narrations_df(spark, texts):
    return from_rows(spark, [(text,) for text in texts], "narration string")


def test_extracts_merchant_from_first_matching_pattern(spark):
    assert (
        dict(merchants.with_merchant(make_narrations_df(spark, MERCHANTS)).collect())
        == MERCHANTS
    )


def test_pos_merchant_extraction_matches_reference_regex(spark):
    reference_regex = re.compile(r"POS\s+\S+\s+(.+?)\s+(NEW DELHI|NOIDA)")
    rng = random.Random(0)
    tokens = [" ", " ", " ", "\n", "\t", "\xa0", "A", "1", "NEW", "NOIDA"]
    texts = {
        "POS" + "".join(rng.choices(tokens, k=rng.randint(2, 9))) + city
        for city in [" NEW DELHI", "NOIDA", " DELHI"] * 5000
    }
    expected = {
        text: (
            match[1].strip().title()
            if (match := reference_regex.fullmatch(text))
            else "Other"
        )
        for text in texts
    }
    assert (
        dict(merchants.with_merchant(make_narrations_df(spark, texts)).collect())
        == expected
    )


def test_pos_regex_avoids_catastrophic_backtracking_on_padding(spark):
    padding = " " * 20_000
    texts = [f"POS 1{padding}SHOP{padding}{city}" for city in ("NOIDA", "PUNE")]
    merchants_df = merchants.with_merchant(make_narrations_df(spark, texts))
    start_time = time.monotonic()
    assert collect_tuples(merchants_df, "merchant") == [("Other",), ("Shop",)]
    assert time.monotonic() - start_time < 5


def test_merchant_names_match_python_title_case(spark):
    rng = random.Random(0)
    characters = "aB  .'7$\\\téÉßЖжदु😀"
    names = {"".join(rng.choices(characters, k=rng.randint(1, 9))) for _ in range(3000)}
    expected = {f"UPI-{name}-x": name.strip().title() for name in names}
    assert (
        dict(merchants.with_merchant(make_narrations_df(spark, expected)).collect())
        == expected
    )


def test_payment_fields_are_parsed_relative_to_upi_address(spark):
    expected = {
        "UPI-A-ONE-qr-Pay@Bank-B1-77-rent-may": (
            "upi",
            "pay@bank",
            "B1",
            "77",
            "rent-may",
            None,
        ),
        "UPI-a@b--77-": ("upi", "a@b", "", "77", "", None),
        "UPI-SHOP-a@b-B1": ("upi", "a@b", "B1", None, None, None),
        "UPI-SHOP-123456XXXXXX7890": ("upi", None, None, None, None, None),
        "ECOM PUR/9123456XXXXXX78901/a@b": (
            "ecom",
            None,
            None,
            None,
            None,
            "123456XXXXXX7890",
        ),
        "POST": ("other", None, None, None, None, None),
    }
    rows = merchants.with_payment_fields(make_narrations_df(spark, expected)).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_find_similar_names_returns_all_pairs_at_edit_distance_one(spark):
    def is_one_edit_apart(left, right):
        shorter, longer = sorted([left, right], key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(0)
    names = {"".join(rng.choices("0001😀", k=rng.randint(7, 9))) for _ in range(400)}
    pairs_df = merchants.find_similar_names(
        make_narrations_df(spark, [f"UPI-{name}-x" for name in names])
    )
    eligible_names = sorted(name for name in names if len(name) >= 8)
    expected = [
        pair for pair in combinations(eligible_names, 2) if is_one_edit_apart(*pair)
    ]
    assert len(expected) > 100
    assert collect_tuples(pairs_df, "merchant_a", "merchant_b") == expected
