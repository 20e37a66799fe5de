"""Suggest new keywords from the narrations of open ledger rows.

A row is open if no specific rule matches it: it is uncategorized or in the catch-all category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from ledgerloom.functions import narration
from ledgerloom.functions.money import total
from ledgerloom.operators.frames import from_rows, with_computed
from ledgerloom.operators.lookups import lookup
from ledgerloom.schema import CATCH_ALL, UNCATEGORIZED
from ledgerloom.session import materialize, materialize_with_metrics


def find_keyword_candidates(ledger: DataFrame, min_rows: int = 5) -> DataFrame:
    """Return words found in at least ``min_rows`` open rows, with their overall frequency."""
    is_open = col("is_open")
    amount = col("amount")
    return (
        _with_words(ledger)
        .withColumn("word", explode("words"))
        .groupBy("word")
        .agg(
            count_if(is_open).alias("open_rows"),
            count("*").alias("all_rows"),
            count_distinct(when(is_open, col("account_id"))).alias("account_count"),
            total(-amount, where=is_open & (amount < 0)).alias("open_spend"),
        )
        .filter(col("open_rows") >= min_rows)
    )


def greedy_keyword_cover(ledger: DataFrame, max_keywords: int = 10) -> DataFrame:
    """Select keywords by greedy set cover of open rows, excluding words in already matched rows.

    The ledger is scanned once. Rows with the same candidate words are merged into one weighted row,
    and each iteration runs a single aggregation over those rows.
    """
    candidates, open_count = _build_candidate_sets(ledger)
    steps = []
    for step in range(1, max_keywords + 1):
        selected_words = lit([word for _, word, _, _ in steps]).cast("array<string>")
        best = (
            candidates.filter(~arrays_overlap("words", selected_words))
            .select("rows", explode("words").alias("word"))
            .groupBy("word")
            .agg(F.sum("rows").alias("rows"))
            .orderBy(desc("rows"), "word")
            .first()
        )
        if best is None:
            break
        open_count -= best.rows
        steps.append((step, best.word, best.rows, open_count))
    schema = "step int, word string, newly_covered bigint, still_open bigint"
    return from_rows(ledger.sparkSession, steps, schema)


def _build_candidate_sets(ledger: DataFrame) -> tuple[DataFrame, int]:
    """Return sets of ``words`` exclusive to open rows with their counts, and the open row total."""
    is_open = col("is_open")
    word_sets, metrics = materialize_with_metrics(
        _with_words(ledger)
        .groupBy(is_open, "words")
        .agg(count("*").alias("rows"), F.min("line_id").alias("set_id")),
        open_rows=F.sum(when(is_open, col("rows"))),
    )
    exploded_words = word_sets.select(
        is_open, "set_id", "rows", explode("words").alias("word")
    )
    excluded_words = lookup(exploded_words.filter(~is_open).select("word").distinct())
    candidates = (
        exploded_words.filter(is_open)
        .join(excluded_words, "word", "left_anti")
        .groupBy("set_id", "rows")
        .agg(sort_array(collect_list("word")).alias("words"))
        .groupBy("words")
        .agg(F.sum("rows").alias("rows"))
    )
    return materialize(candidates), metrics["open_rows"] or 0


def _with_words(ledger: DataFrame) -> DataFrame:
    return with_computed(
        ledger,
        is_open=col("category").isin(UNCATEGORIZED, CATCH_ALL),
        words=narration.words(col("narration")),
    )
