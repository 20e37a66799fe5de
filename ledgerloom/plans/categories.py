"""Queries for transaction categorization and rule maintenance."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import categorize, new_keywords, rule_audit, spending
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.plans import inputs
from ledgerloom.sources.rules import built_in_rules


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each transaction using the first live keyword rule that matches its narration."""
    return _assign_categories(spark, data_dir, inputs.rules(spark, data_dir))


def categorize_builtin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize transactions using the built-in keywords, for users without custom rules."""
    return _assign_categories(spark, data_dir, RuleBook(built_in_rules(spark)))


def categorize_large_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize transactions using a merchant directory with thousands of keywords."""
    return _assign_categories(
        spark, data_dir, inputs.rules(spark, data_dir, "extended")
    )


def categorize_with_account_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize transactions, giving account-specific rules precedence over shared rules."""
    return categorize.categorize_with_account_rules(
        inputs.read_narrations(spark, data_dir).select(
            "line_id", "account_id", "narration"
        ),
        inputs.table(spark, data_dir, "account_rules"),
        inputs.rules(spark, data_dir),
    ).drop("narration")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per category, including credits, as a sanity check on the rules."""
    return spending.category_counts(_categorize_narrations(spark, data_dir))


def uncategorized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that match no rule."""
    return rule_audit.uncategorized(inputs.read_categorized(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure uncategorized and catch-all transaction volume, by month and overall."""
    return rule_audit.compute_coverage(_categorize_narrations(spark, data_dir))


def category_samples(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten random transactions per category for manual review of the rules."""
    return rule_audit.sample_by_category(
        inputs.read_categorized(spark, data_dir), seed=seed
    )


def rule_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and winning matches per live keyword to identify unused and shadowed rules."""
    return rule_audit.count_rule_hits(
        inputs.read_narrations(spark, data_dir), inputs.rules(spark, data_dir)
    )


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs whose conflicting matches are resolved only by rule order."""
    rules = inputs.rules(spark, data_dir)
    return rule_audit.find_rule_conflicts(
        inputs.read_narrations(spark, data_dir), rules
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule precision and recall per category against manual labels."""
    labeled_df = inputs.labeled(spark, data_dir)
    return rule_audit.accuracy(inputs.rules(spark, data_dir).categorize(labeled_df))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in narrations that match no specific rule."""
    return new_keywords.find_keyword_candidates(
        inputs.read_categorized(spark, data_dir)
    )


def greedy_keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten new keywords to cover the most unmatched transactions."""
    return new_keywords.greedy_keyword_cover(_categorize_narrations(spark, data_dir))


def _assign_categories(
    spark: SparkSession, data_dir: str, rules: RuleBook
) -> DataFrame:
    categorized_df = rules.categorize(inputs.read_narrations(spark, data_dir))
    return categorized_df.select("line_id", "category", "rule_id")


def _categorize_narrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.rules(spark, data_dir).categorize(
        inputs.read_narrations(spark, data_dir)
    )
