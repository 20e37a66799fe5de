"""Three strategies for matching text against ordered keyword rules, differing only in performance.

A matcher takes a DataFrame with the upper-cased narration in ``_text``. It returns the DataFrame
with intermediate columns added, and a result expression over those columns. For ``first``, the
result is a struct with the ``rule_id`` and ``category`` of the first matching rule; for ``every``,
it is an array of all matching rule ids in rule order.
"""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from ledgerloom.functions import keywords
from ledgerloom.operators.frames import with_computed
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.session import materialize

# The JVM does not JIT-compile methods over 8,000 bytes; this batch size stays well below that.
_KEYWORDS_PER_STEP = 40
_MAX_ANCHOR_LENGTH = 32

MatchResult = tuple[DataFrame, Column]


class Rule(NamedTuple):
    """A rule with an upper-case keyword. Rules sort in evaluation order."""

    priority: int
    rule_id: int
    category: str
    keyword: str


def rule_struct() -> Column:
    """Pack the columns of a rule table into a struct that sorts like a :class:`Rule`."""
    return struct(*Rule._fields)


class ExpressionMatcher:
    """Match a small rule set with native Spark expressions, avoiding shuffles and Python UDFs."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)

    def first(self, df: DataFrame) -> MatchResult:
        steps, first_match = _build_first_match_steps(self._rules)
        return self._after(steps, df), first_match

    def every(self, df: DataFrame) -> MatchResult:
        steps = _build_all_match_steps(self._rules)
        return self._after(steps, df), concat(*steps)

    @staticmethod
    def _after(steps: dict[str, Column], df: DataFrame) -> DataFrame:
        df = df.withColumn("_lacking", _missing_letters())
        for name, step in steps.items():
            df = with_computed(df, **{name: step})
        return df


class AutomatonMatcher:
    """Match many rules with a broadcast Aho-Corasick automaton, at no extra per-row cost."""

    def __init__(self, spark: SparkSession, rules: Sequence[Rule]):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for rank, rule in enumerate(rules):
            if rule.keyword not in automaton:
                automaton.add_word(rule.keyword, [])
            automaton.get(rule.keyword).append(rank)
        automaton.make_automaton()
        rules_by_rank = pd.DataFrame(rules)[["rule_id", "category"]].astype(
            {"rule_id": "Int64"}
        )
        self._shipped = spark.sparkContext.broadcast((automaton, rules_by_rank))

    def first(self, df: DataFrame) -> MatchResult:
        broadcast_rules = self._shipped

        @pandas_udf("rule_id bigint, category string")
        def match_first_rule(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton, rules_by_rank = broadcast_rules.value
            for texts in batches:
                yield rules_by_rank.reindex(
                    [
                        min([ranks[0] for _, ranks in automaton.iter(text)] or [-1])
                        for text in texts
                    ]
                )

        return with_computed(df, _found=match_first_rule("_text")), col("_found")

    def every(self, df: DataFrame) -> MatchResult:
        broadcast_rules = self._shipped

        @pandas_udf("array<bigint>")
        def match_all_rules(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton, rules_by_rank = broadcast_rules.value
            ids = rules_by_rank["rule_id"].tolist()

            def find_rule_ids(text: str) -> list[int]:
                matched_ranks = {
                    rank for _, ranks in automaton.iter(text) for rank in ranks
                }
                return [ids[rank] for rank in sorted(matched_ranks)]

            for texts in batches:
                yield texts.map(find_rule_ids)

        return with_computed(df, _found=match_all_rules("_text")), col("_found")


class JoinMatcher:
    """Match a rule table of any size using only equi-joins.

    ``scope`` adds join keys such as ``["account_id"]``, restricting each rule to matching rows.
    """

    def __init__(self, rules: DataFrame, scope: Sequence[str] = ()):
        self._rules, self._scope = rules, list(scope)

    def first(self, df: DataFrame, among: Column | None = None) -> MatchResult:
        """Find the first matching rule. The ``among`` filter skips rows that need no search."""
        candidates = df if among is None else df.where(among)
        matches = self._per_text(candidates, F.min(rule_struct()))
        return df.join(matches, [*self._scope, "_text"], "left"), col("_found")

    def every(self, df: DataFrame) -> MatchResult:
        matches = self._per_text(df, sort_array(collect_set(rule_struct()))["rule_id"])
        return df.join(matches, [*self._scope, "_text"], "left"), coalesce(
            "_found", array()
        )

    def _per_text(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate the matching rules for each distinct text.

        Each keyword is indexed by its longest prefix whose length is a power of two, so a text
        needs substrings of at most six widths, and few keywords share a prefix. Substrings are
        shuffled only as hashes; each candidate is then verified against the full text and keyword.
        """
        scope, text = self._scope, col("_text")
        log2_width = (
            length(F.bin(least(length("keyword"), lit(_MAX_ANCHOR_LENGTH)))) - 1
        )
        anchor_width = F.pow(2, log2_width).cast("int")
        prefix_index = Lookup(
            self._rules.withColumn("_piece", xxhash64(left("keyword", anchor_width))),
            widths=collect_set(anchor_width),
        )
        widths = lit(sorted(prefix_index.measured["widths"])).cast("array<int>")
        texts = materialize(
            df.select(*scope, text, xxhash64(text).alias("_hash")).distinct()
        )
        return lookup(
            texts.withColumn("_start", explode(sequence(lit(1), length(text))))
            .withColumn("_width", explode(widths))
            .select(
                *scope,
                "_hash",
                xxhash64(substr(text, "_start", "_width")).alias("_piece"),
            )
            .join(prefix_index.joinable, [*scope, "_piece"])
            .join(texts.hint("merge"), [*scope, "_hash"])
            .where(text.contains(col("keyword")))
            .groupBy(*scope, text)
            .agg(agg_expr.alias("_found"))
        )


@cache
def _missing_letters() -> Column:
    return keywords.missing_letter_mask("_text")


@lru_cache(maxsize=8)
def _build_first_match_steps(
    rules: tuple[Rule, ...],
) -> tuple[dict[str, Column], Column]:
    """Build steps that each test a keyword batch on unmatched rows, and the result expression."""
    steps, rank = {}, lit(None)
    for name, batch in _batch_keywords(
        [(i, rule.keyword) for i, rule in enumerate(rules)]
    ):
        matched_rank = keywords.first_keyword_match("_text", "_lacking", batch)
        steps[name], rank = coalesce(rank, matched_rank), col(name)
    ids = lit([rule.rule_id for rule in rules]).cast("array<bigint>")
    categories = lit([rule.category for rule in rules]).cast("array<string>")
    return steps, struct(ids[rank].alias("rule_id"), categories[rank].alias("category"))


@lru_cache(maxsize=8)
def _build_all_match_steps(rules: tuple[Rule, ...]) -> dict[str, Column]:
    return {
        name: keywords.all_keyword_matches("_text", "_lacking", batch)
        for name, batch in _batch_keywords(
            [(rule.rule_id, rule.keyword) for rule in rules]
        )
    }


def _batch_keywords(
    entries: list[tuple[int, str]],
) -> Iterator[tuple[str, list[tuple[int, str]]]]:
    for start in range(0, len(entries) or 1, _KEYWORDS_PER_STEP):
        yield f"_from_{start}", entries[start : start + _KEYWORDS_PER_STEP]
