"""Extract the merchant, payment rail, fields and words from a cleaned narration."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    initcap,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    upper,
    when,
)

# Fallback merchant for narrations with no payee.
UNNAMED_MERCHANT = "Other"

# Cities that card terminals append to the merchant name.
CARD_CITIES = ("NEW DELHI", "GURGAON", "NOIDA", "BENGALURU", "MUMBAI")

# The narration prefix of each payment rail.
RAIL_PREFIXES = {
    "upi": "UPI-",
    "pos": "POS ",
    "ecom": "ECOM PUR/",
    "neft": "NEFT ",
    "ach": "ACH D-",
    "atm": "NWD-",
    "cheque": "CHQ PAID",
    "interest": "INT.PD",
}
OTHER_RAIL = "other"
RAILS = (*RAIL_PREFIXES, OTHER_RAIL)

# Card purchases have the format "POS <masked card> <merchant> <city>". The merchant cannot span
# lines and may be blank. Each whitespace run can match in only one way, so matching takes linear time.
_MERCHANT_PATTERN = r"\s++.*?\S|\s\n*+[^\S\n]"
_CARD_PURCHASE_PATTERN = (
    rf"(?Ud)^POS\s++\S++({_MERCHANT_PATTERN})\s++(?:{'|'.join(CARD_CITIES)})\z"
)
_UNCASED_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def title_case(name: Column) -> Column:
    """Capitalize every run of cased letters: ``K.V.ZED'S 24X7`` becomes ``K.V.Zed'S 24X7``.

    ``initcap`` starts a word only after a space. Unless the name is made of plain words, a space
    is therefore put behind each uncased character and taken out again afterwards.
    """
    spaced = regexp_replace(name, _UNCASED_PATTERN, "$0 ")
    return when(name.rlike(r"^[A-Za-z ]*+\z"), initcap(name)).otherwise(
        regexp_replace(initcap(spaced), f"({_UNCASED_PATTERN}) ", "$1")
    )


def extract_payee(narration: Column) -> Column:
    """Extract the raw counterparty name, or return null if the narration has none."""
    second_field = substring_index(substring_index(narration, "-", 2), "-", -1)
    last_field = substring_index(narration, "-", -1)
    pos_merchant = get(regexp_extract_all(narration, lit(_CARD_PURCHASE_PATTERN)), 0)
    return (
        when(narration.rlike("^(?:UPI-[^-]++-|ACH D-)"), second_field)
        .when(narration.startswith("POS"), pos_merchant)
        .when(narration.startswith("CHQ PAID") & narration.contains("-"), last_field)
    )


def merchant(narration: Column, payee: Column) -> Column:
    """Derive the merchant name for reports from the narration and stripped payee. Never null."""
    return (
        when(payee.isNotNull(), title_case(payee))
        .when(narration.startswith("NWD-"), "ATM Withdrawal")
        .when(narration.startswith("CHQ PAID"), "Cheque Payment")
        .otherwise(UNNAMED_MERCHANT)
    )


def is_named_merchant(merchant_name: Column) -> Column:
    """Return true if the name is neither empty nor ``UNNAMED_MERCHANT``, so it identifies a payee."""
    return ~merchant_name.isin(UNNAMED_MERCHANT, "")


def rail(narration: Column) -> Column:
    """Return the payment rail, one of ``RAILS``."""
    prefix_matches = [
        when(narration.startswith(prefix), name)
        for name, prefix in RAIL_PREFIXES.items()
    ]
    return coalesce(*prefix_matches, lit(OTHER_RAIL))


def extract_upi_fields(narration: Column) -> Column:
    """Extract an array of the UPI address, bank code, payment reference and remark, where present.

    Names may contain hyphens, so parsing starts at the first field with an '@'. Returns null for
    other rails and for narrations without an address.
    """
    from_address = regexp_extract(narration, r"(?s)-([^-@]*+@.*)", 1)
    has_address = narration.startswith("UPI-") & narration.contains("@")
    return when(has_address, split(from_address, "-", 4))


def extract_masked_card(narration: Column) -> Column:
    """Extract the first masked card number from a card or ATM narration, or return null."""
    card_numbers = regexp_extract_all(narration, lit("([0-9]{6}XXXXXX[0-9]{4})"))
    return when(rail(narration).isin("pos", "ecom", "atm"), get(card_numbers, 0))


def words(narration: Column, shortest: int = 4) -> Column:
    """Tokenize the upper-cased narration into distinct A-Z words of at least ``shortest`` letters."""
    tokens = regexp_extract_all(upper(narration), lit(f"[A-Z]{{{shortest},}}"), 0)
    return array_distinct(tokens)
