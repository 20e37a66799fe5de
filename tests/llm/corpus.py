"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.operators.frames import from_rows

# Column names that the operators use internally, added to inputs to test for collisions.
CLASHING_COLUMNS = (
    "row",
    "key",
    "size",
    "score",
    "block",
    "shard",
    "words",
    "start",
    "lot",
    "count",
    "col",
    "row_key",
    "text_key",
    "source_key",
    "kept",
    "copies",
    "held_out",
    "target",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\xa0code ΟΔΟΣ 😀\x00 \x1f",
    "x" * 70_000,
    " a  B\n",
]


def split_words(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") if lower else text
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, length, vocab_size=5000):
    """Return a reproducible list of ``length`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_words(words, positions, prefix):
    return [f"{prefix}x{i}" if i in positions else word for i, word in enumerate(words)]


def with_clashing_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CLASHING_COLUMNS``."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = from_rows(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    )
    return with_clashing_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
