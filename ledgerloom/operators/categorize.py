"""Categorize transactions with ordered keyword rules, using the first match.

A rule matches if its keyword is a case-insensitive literal substring of the narration. Rules are
evaluated in ascending order of priority, then rule id.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from ledgerloom.operators.frames import columns_except, with_computed
from ledgerloom.operators.lookups import Lookup
from ledgerloom.operators.matching import (
    AutomatonMatcher,
    ExpressionMatcher,
    JoinMatcher,
    Rule,
    rule_struct,
)
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.operators.ordering import top
from ledgerloom.schema import PER_ACCOUNT, UNCATEGORIZED
from ledgerloom.session import materialize

MAX_INLINE_RULES = 160
MAX_BROADCAST_RULES = 100_000
MAX_BROADCAST_CHARACTERS = 2_000_000
RULES_PER_ACCOUNT_ROW = 500


class RuleBook:
    """A rule table (rule_id, priority, category, keyword), prepared for matching.

    The matching strategy depends on table size: up to ``inline_up_to`` rules are inlined as Spark
    expressions, up to ``broadcast_up_to`` are broadcast, and larger tables are matched with a join.
    """

    def __init__(
        self,
        rules: DataFrame,
        inline_up_to: int = MAX_INLINE_RULES,
        broadcast_up_to: int = MAX_BROADCAST_RULES,
    ):
        self.table = rules
        self._usable = _usable(rules).select(*Rule._fields)
        local_rules = sorted(
            Rule(*row) for row in self._usable.take(broadcast_up_to + 1)
        )
        num_chars = sum(len(rule.keyword) + len(rule.category) for rule in local_rules)
        can_broadcast = (
            len(local_rules) <= broadcast_up_to
            and num_chars <= MAX_BROADCAST_CHARACTERS
        )
        self._held = local_rules if can_broadcast else None
        if not can_broadcast:
            self._matcher = JoinMatcher(self._usable)
        elif len(local_rules) > inline_up_to:
            self._matcher = AutomatonMatcher(rules.sparkSession, local_rules)
        else:
            self._matcher = ExpressionMatcher(local_rules)

    def categorize(self, transactions: DataFrame) -> DataFrame:
        """Add ``category`` and the first matching ``rule_id``, which is null if no rule matches."""
        df, first_match = self._matcher.first(_with_match_text(transactions))
        return df.select(
            *columns_except(transactions, "category", "rule_id"),
            coalesce(first_match["category"], lit(UNCATEGORIZED)).alias("category"),
            first_match["rule_id"].alias("rule_id"),
        )

    def with_matches(self, transactions: DataFrame) -> DataFrame:
        """Add ``matched_rules``: the ids of all matching rules, highest precedence first."""
        df, rule_ids = self._matcher.every(_with_match_text(transactions))
        return df.select(*columns_except(transactions), rule_ids.alias("matched_rules"))

    def stamp(self) -> str:
        """Return a fingerprint that changes whenever a rule with a non-empty keyword changes."""
        content = self._held
        if content is None:
            content = self._usable.agg(
                count("*"), bit_xor(xxhash64(rule_struct()))
            ).collect()
        return hashlib.sha256(
            repr([tuple(row) for row in content]).encode()
        ).hexdigest()


def build_ledger_rows(transactions: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``category`` and ``merchant`` to cleaned transactions."""
    return with_merchant(rules.categorize(transactions).drop("rule_id"))


def categorize_with_account_rules(
    transactions: DataFrame,
    account_rules: DataFrame,
    shared_rules: RuleBook,
    rules_per_row: int = RULES_PER_ACCOUNT_ROW,
) -> DataFrame:
    """Categorize with account-specific rules, falling back to the shared rules.

    Adds ``category``, ``source`` ('account', 'live' or 'none') and ``account_rule_id``. Each
    account's rules are attached to its transactions as one sorted array. Accounts with more than
    ``rules_per_row`` rules use join-based matching instead, with the same result.
    """
    valid_rules = _usable(account_rules).withColumnRenamed("account_rule_id", "rule_id")
    exceeds_limit = count("*") > rules_per_row
    rule_arrays = Lookup(
        top(valid_rules, PER_ACCOUNT, ["priority", "rule_id"], rules_per_row + 1)
        .groupBy("account_id")
        .agg(
            exceeds_limit.alias("_too_many"),
            when(~exceeds_limit, sort_array(collect_list(rule_struct()))).alias(
                "_listed"
            ),
        ),
        unlisted=count_if("_too_many"),
    )
    matching_rules = F.filter(
        "_listed", lambda rule: col("_text").contains(rule["keyword"])
    )
    df = (
        _with_match_text(
            shared_rules.categorize(transactions).join(
                rule_arrays.joinable, "account_id", "left"
            )
        )
        .withColumn("_own", get(matching_rules, 0))
        .drop("_listed")
    )
    if rule_arrays.measured["unlisted"]:
        matcher = JoinMatcher(valid_rules, PER_ACCOUNT)
        df, join_match = matcher.first(materialize(df), among=col("_too_many"))
        df = df.withColumn("_own", coalesce("_own", join_match))

    source = when(isnotnull("_own"), "account").when(isnotnull("rule_id"), "live")
    return df.select(
        *columns_except(transactions, "category"),
        coalesce("_own.category", "category").alias("category"),
        source.otherwise("none").alias("source"),
        col("_own.rule_id").alias("account_rule_id"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest manual ``label`` for each line, breaking ties by category name."""
    latest_first = struct(-unix_micros("labeled_at"), "category")
    return (
        labels.filter(isnotnull("category"))
        .groupBy("line_id")
        .agg(F.min(latest_first)["category"].alias("label"))
    )


def is_blank_keyword() -> Column:
    """Return true for rules with a null or empty keyword, which can never match."""
    return isnull("keyword") | (col("keyword") == "")


def _usable(rules: DataFrame) -> DataFrame:
    return rules.filter(~is_blank_keyword()).withColumn("keyword", upper("keyword"))


def _with_match_text(transactions: DataFrame) -> DataFrame:
    return with_computed(transactions, _text=coalesce(upper("narration"), lit("")))
