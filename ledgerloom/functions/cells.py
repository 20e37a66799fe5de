"""Parse the raw string cells of a bank export into dates, amounts and clean text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    substring,
    substring_index,
    try_to_date,
    when,
)

from ledgerloom.functions.money import AMOUNT_TYPE

# Null markers that spreadsheets and data tools write to exports, matched against the whole cell.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITESPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

DAY_FIRST = "d/M/yyyy"
MONTH_FIRST = "M/d/yyyy"
COMMON_DATE_FORMATS = (DAY_FIRST, "d-M-yyyy", "d.M.yyyy", "d/M/yy", "yyyy-M-d")

# A Spark date pattern, or a tuple of patterns tried in order.
DateFormat = str | tuple[str, ...]

_DATE_FIELD_PATTERNS = {
    "d": "[0-3]?[0-9]",
    "M": "(?:0?[1-9]|1[0-2])",
    "yy": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
}

_PLAIN_NUMBER_PATTERN = r"^-?[0-9]++\.?[0-9]*+\z"
_GENERAL_NUMBER_PATTERN = (
    r"(?U)^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Allow 15 integer digits; anything larger is a payment reference in the wrong column.
_CELL_AMOUNT_TYPE = "decimal(17, 2)"


def is_missing(cell: Column) -> Column:
    """Return true if the cell is null or exactly matches a missing-value token."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming by a list of characters is slow, so text with visible ASCII at both ends skips it.
    """
    encoded = text.cast("binary")
    starts_visible, ends_visible = (
        substring(encoded, pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(starts_visible & ends_visible, text).otherwise(
        btrim(text, lit(WHITESPACE))
    )


def clean_text(cell: Column) -> Column:
    """Strip surrounding whitespace and replace missing values with an empty string."""
    return when(is_missing(cell), "").otherwise(strip_whitespace(cell))


def as_date_formats(date_format: DateFormat) -> tuple[str, ...]:
    return (date_format,) if isinstance(date_format, str) else date_format


def parse_date(cell: Column, date_format: DateFormat = DAY_FIRST) -> Column:
    """Parse the cell strictly with the first format that yields a valid date, or return null."""
    return coalesce(
        *(_parse_date_with_format(cell, fmt) for fmt in as_date_formats(date_format))
    )


def date_layout(cell: Column, date_format: DateFormat) -> Column:
    """Return the date format that :func:`parse_date` uses for the cell."""
    formats = as_date_formats(date_format)
    return coalesce(
        *(when(_parse_date_with_format(cell, fmt).isNotNull(), fmt) for fmt in formats)
    )


def parse_money(cell: Column) -> Column:
    """Parse the cell as rupees with two decimals; return null if blank, invalid or at least 1e15.

    Commas are allowed anywhere, which covers Indian and Western digit grouping. The first branch
    handles plain numbers. The second handles padding and exponents, and replaces near-zero values
    with 0 first, because rescaling ``1e-999999999`` to two decimal places would stall the task.
    """
    without_commas = replace(cell, lit(","))
    trimmed = btrim(without_commas, lit(WHITESPACE))
    normalized = when(F.abs(trimmed.try_cast("double")) < 1e-3, "0").otherwise(trimmed)
    return (
        when(without_commas.rlike(_PLAIN_NUMBER_PATTERN), without_commas)
        .when(without_commas.rlike(_GENERAL_NUMBER_PATTERN), normalized)
        .try_cast(_CELL_AMOUNT_TYPE)
        .cast(AMOUNT_TYPE)
    )


def clean_money(cell: Column) -> Column:
    """Parse the cell with :func:`parse_money`, replacing null with 0."""
    return coalesce(parse_money(cell), lit(0))


def is_blank_money(cell: Column) -> Column:
    """Return true if the cell is missing or contains only commas and whitespace."""
    return is_missing(cell) | cell.rlike(r"(?U)^[\s,]*+\z")


def _parse_date_with_format(cell: Column, fmt: str) -> Column:
    """Parse the cell with a single date format.

    Simple three-field numeric dates are reordered to ISO and cast, which is twice as fast as the
    general parser.
    """
    separator = next((char for char in "/-." if char in fmt), "/")
    fields = fmt.split(separator)
    if sorted(fields) not in (["M", "d", "yy"], ["M", "d", "yyyy"]):
        return try_to_date(cell, fmt)
    date_parts = dict(
        zip(
            (field[0] for field in fields),
            (
                substring_index(cell, separator, 1),
                substring_index(substring_index(cell, separator, 2), separator, -1),
                substring_index(cell, separator, -1),
            ),
        )
    )
    year = concat(lit("20"), date_parts["y"]) if "yy" in fields else date_parts["y"]
    pattern = re.escape(separator).join(_DATE_FIELD_PATTERNS[field] for field in fields)
    iso = concat_ws("-", year, date_parts["M"], date_parts["d"])
    return when(cell.rlike(rf"^{pattern}\z"), iso.try_cast("date"))
