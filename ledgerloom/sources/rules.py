"""Load keyword rules from the built-in defaults or a hand-edited file."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import from_rows
from ledgerloom.schema import require_columns
from ledgerloom.sources.files import FileSystem, without_wildcards

# The default categories for Indian retail accounts, in order of precedence, with the narration
# keywords that match each. Whitespace in a keyword is significant.
BUILT_IN_KEYWORDS = {
    "Income": ("SALARY", "NEFT CR", "PERFORMANCE BONUS", "FESTIVAL BONUS", "INT.PD"),
    "Rent": ("RENT",),
    "Loan EMI": ("HOMELOAN EMI", "HOME LOAN", " EMI"),
    "Investments": ("MF SIP", "CAMS NPCI"),
    "Insurance": ("HEALTH INS", "CAR INSURANCE", "LIC OF INDIA", "PREMIUM"),
    "Utilities": ("ELECTRICITY", "BSES", "BROADBAND", "POSTPAID", "AIRTEL"),
    "Subscriptions": ("NETFLIX", "AMAZON PRIME", "HOTSTAR", "CULT FITNESS"),
    "Food Delivery": ("SWIGGY", "ZOMATO"),
    "Groceries": (
        "BIGBASKET",
        "BLINKIT",
        "ZEPTO",
        "DMART",
        "KIRANA",
        "PROVISION STORE",
        "GENERAL STORE",
    ),
    "Dining Out": (
        "STARBUCKS",
        "CAFE COFFEE DAY",
        "DOMINOS",
        "HALDIRAM",
        "SPICE GARDEN",
        "COFFEE HOUSE",
        "BARBEQUE NATION",
        "RESTAURANT",
    ),
    "Transport": ("UBER", "OLA CABS", "RAPIDO", "METRO"),
    "Fuel": ("PETROL", "PETROLEUM", "FUEL"),
    "Shopping": (
        "FLIPKART",
        "MYNTRA",
        "AJIO",
        "NYKAA",
        "CROMA",
        "RELIANCE DIGITAL",
        "IKEA",
        "TANISHQ",
        "AMAZON",
    ),
    "Entertainment": ("BOOKMYSHOW", "PVR", "INOX"),
    "Medical": ("PHARMACY", "MEDPLUS", "PRACTO", "HOSPITAL"),
    "Education": ("UDEMY", "BOOKSTORE"),
    "Travel": ("MAKEMYTRIP", "OYO ROOMS", "GOIBIBO", "FLIGHT BOOKING"),
    "ATM Withdrawal": ("NWD-", "ATM CASH WDL"),
    "Bank Charges": (
        "SMS ALERT CHARGES",
        "DEBIT CARD ANNUAL FEE",
        "MIN BAL CHARGES",
        "CHEQUE BOOK ISSUE",
    ),
    "Cheque Payment": ("CHQ PAID",),
    "Transfer": ("UPI-",),
}
STANDARD_CATEGORIES = tuple(BUILT_IN_KEYWORDS)

_RULE_TYPES = {
    "rule_id": "bigint",
    "priority": "int",
    "category": "string",
    "keyword": "string",
}


def rules_from_mapping(
    spark: SparkSession, keywords: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a rule table from ``{category: [keyword, ...]}``; earlier categories take priority."""
    rules = [
        (priority, category, keyword)
        for priority, (category, category_keywords) in enumerate(keywords.items(), 1)
        for keyword in category_keywords
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RULE_TYPES.items())
    return from_rows(
        spark, [(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)], schema
    )


def built_in_rules(spark: SparkSession) -> DataFrame:
    """Return the default rules, used when the user provides none."""
    return rules_from_mapping(spark, BUILT_IN_KEYWORDS)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a rule table from a file.

    A ``.yaml``, ``.yml`` or ``.json`` file maps each category to a list of keywords. A ``.csv``
    file or a Parquet table has the columns rule_id, priority, category and keyword.
    """
    suffix = path.rpartition(".")[2].lower()
    if suffix in ("yaml", "yml", "json"):
        text = FileSystem(spark, path).read_text(path)
        keywords = json.loads(text) if suffix == "json" else _parse_yaml(text)
        if not isinstance(keywords, dict) or not all(
            map(_is_string_list, keywords.values())
        ):
            raise ValueError(f"{path} must map each category to a list of keywords")
        return rules_from_mapping(spark, keywords)

    if suffix == "csv":
        rules = spark.read.csv(without_wildcards(path), header=True, escape='"')
    else:
        rules = spark.read.parquet(without_wildcards(path))
    require_columns(rules, _RULE_TYPES, path)
    rules = rules.select(
        *(rules[name].try_cast(dtype) for name, dtype in _RULE_TYPES.items())
    )
    if not rules.filter(
        "rule_id IS NULL OR priority IS NULL OR category IS NULL"
    ).isEmpty():
        raise ValueError(
            f"Every rule in {path} needs a whole rule_id and priority, and a category"
        )
    return rules


def _parse_yaml(text: str) -> object:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "Rules in YAML need the package PyYAML; JSON works without it"
        ) from error
    # BaseLoader loads every scalar as a string, so keywords such as NO or 007 are not coerced.
    return yaml.load(text, Loader=yaml.BaseLoader)


def _is_string_list(value: object) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)
