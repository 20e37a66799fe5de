"""Match upper-cased text against a list of literal keywords.

Each ``contains`` scans the whole text, which makes keyword matching the most expensive step of the
pipeline. A precomputed bitmask of the letters missing from the text acts as a prefilter: most
keywords contain one of those letters and are ruled out without a scan.

These expressions have hundreds of nodes. They take column names and are generated as SQL, since
building them with the Column API would spend about a second on Py4J calls.
"""

from collections.abc import Iterable
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, lit, split

_LETTER_BITS = {
    letter: 1 << position for position, letter in enumerate(ascii_uppercase)
}


def missing_letter_mask(text_col: str) -> Column:
    """Return a bitmask of the letters A to Z that do not occur in the text."""
    bits = [
        f"if(contains({text_col}, '{letter}'), 0, {bit})"
        for letter, bit in _LETTER_BITS.items()
    ]
    return expr(" | ".join(bits))


def first_keyword_match(
    text_col: str, mask_col: str, keywords: Iterable[tuple[int, str]]
) -> Column:
    """Return the index of the first ``(index, keyword)`` pair that matches the text, or null."""
    cases = [
        f"WHEN {_contains_keyword_sql(text_col, mask_col, word)} THEN {index:d}"
        for index, word in keywords
    ]
    return expr(f"CASE {' '.join(cases)} END") if cases else lit(None).cast("int")


def all_keyword_matches(
    text_col: str, mask_col: str, keywords: Iterable[tuple[int, str]]
) -> Column:
    """Return an array of the indices of all matching ``(index, keyword)`` pairs, in input order."""
    exprs = [
        f"if({_contains_keyword_sql(text_col, mask_col, word)}, '{index:d}', NULL)"
        for index, word in keywords
    ]
    matches_csv = expr(f"concat_ws(',', {', '.join(exprs) or 'NULL'})")
    return array_remove(split(matches_csv, ","), "").cast("array<bigint>")


def _contains_keyword_sql(text_col: str, mask_col: str, keyword: str) -> str:
    """Build the SQL predicate for one keyword, hex-encoding it so it cannot terminate the literal."""
    keyword_mask = sum(bit for letter, bit in _LETTER_BITS.items() if letter in keyword)
    literal = f"CAST(X'{keyword.encode().hex()}' AS STRING)"
    return f"({mask_col} & {keyword_mask}) = 0 AND contains({text_col}, {literal})"
