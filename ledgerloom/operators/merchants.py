"""Extract merchants and payment details from narrations, and resolve merchant aliases."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from ledgerloom.functions import cells, narration
from ledgerloom.operators.frames import columns_except, with_computed
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import materialize


def with_merchant(transactions: DataFrame) -> DataFrame:
    """Add ``merchant``, extracted from the cleaned narration. Filter beforehand where possible."""
    raw_payee, stripped_payee, merchant = _merchant_expressions()
    with_payee = transactions.withColumn("_payee", raw_payee).withColumn(
        "_payee", stripped_payee
    )
    return with_computed(
        with_payee, columns_except(transactions, "merchant"), merchant=merchant
    )


def with_payment_fields(transactions: DataFrame) -> DataFrame:
    """Add ``rail``, ``address``, ``bank_code``, ``payment_ref``, ``remark`` and ``card``."""
    text = col("narration")
    return (
        transactions.withColumn("_upi", narration.extract_upi_fields(text))
        .withColumns(
            {
                "rail": narration.rail(text),
                "address": lower(get("_upi", 0)),
                "bank_code": get("_upi", 1),
                "payment_ref": get("_upi", 2),
                "remark": get("_upi", 3),
                "card": narration.extract_masked_card(text),
            }
        )
        .drop("_upi")
    )


def find_similar_names(transactions: DataFrame, min_length: int = 8) -> DataFrame:
    """Return all pairs of merchant names with a Levenshtein distance of 1.

    Such names share the prefix and suffix around the edit position. Each name therefore gets one
    blocking key per character and per gap, built from the surrounding text. Names that share a key
    are a true match, so no comparison is wasted, and a block holds at most one name per possible
    character. Only hashes are shuffled, which keeps very long names cheap.
    """
    name = col("merchant")
    names = materialize(
        with_merchant(transactions)
        .filter(length(name) >= min_length)
        .groupBy(name)
        .agg(count("*").alias("transactions"))
    )

    offset = shiftright("spot", 1)
    edit_width = col("spot") % 2
    blocking_key = xxhash64(
        offset, left(name, offset), substr(name, offset + edit_width + 1)
    )
    blocks = names.withColumn(
        "spot", explode(sequence(lit(0), length(name) * 2))
    ).select(blocking_key, substr(name, offset + 1, edit_width), xxhash64(name))
    candidate_pairs = (
        blocks.toDF("around", "one_filling", "one_hash")
        .join(
            blocks.toDF("around", "other_filling", "other_hash").hint("merge"), "around"
        )
        .filter(col("one_filling") < col("other_filling"))
        .select("one_hash", "other_hash")
        .distinct()
    )

    names_by_hash = names.select(xxhash64(name), struct(name, "transactions"))
    first = least("one", "other")
    second = greatest("one", "other")
    return (
        candidate_pairs.join(names_by_hash.toDF("one_hash", "one"), "one_hash")
        .join(names_by_hash.toDF("other_hash", "other"), "other_hash")
        .filter(levenshtein("one.merchant", "other.merchant", 1) == 1)
        .select(
            first["merchant"].alias("merchant_a"),
            second["merchant"].alias("merchant_b"),
            first["transactions"].alias("transactions_a"),
            second["transactions"].alias("transactions_b"),
        )
    )


def group_aliases(transactions: DataFrame) -> DataFrame:
    """Group merchant names that are transitively connected by shared payment addresses.

    The most frequent name in a group is its ``canonical`` name. Each name gets an edge only to the
    first name of each of its addresses, which yields the same components as linking every pair.
    """
    usage = materialize(
        with_payment_fields(with_merchant(transactions))
        .filter(narration.is_named_merchant(col("merchant")))
        .groupBy("merchant", "address")
        .count()
    )
    shared_addresses = (
        usage.filter(isnotnull("address"))
        .groupBy("address")
        .agg(F.min("merchant").alias("b"), count("*").alias("names"))
        .filter(col("names") > 1)
    )
    edges = usage.join(lookup(shared_addresses), "address").select(
        col("merchant").alias("a"), "b"
    )
    names = materialize(
        usage.groupBy("merchant")
        .agg(F.sum("count").alias("transactions"))
        .join(
            connected_components(edges).toDF("merchant", "component"),
            "merchant",
            "left",
        )
        .withColumn("component", coalesce("component", "merchant"))
    )
    groups = names.groupBy("component").agg(
        F.min(struct(-col("transactions"), "merchant"))["merchant"].alias("canonical"),
        count("*").alias("group_size"),
        F.sum("transactions").alias("group_transactions"),
    )
    return names.join(lookup(groups), "component").drop("component")


@cache
def _merchant_expressions() -> tuple[Column, Column, Column]:
    text, payee = col("narration"), col("_payee")
    return (
        narration.extract_payee(text),
        cells.strip_whitespace(payee),
        narration.merchant(text, payee),
    )
