"""Audit the keyword rules for coverage, dead rules, conflicts and accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from ledgerloom.functions.money import safe_divide
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.operators.frames import from_rows, union_by_name
from ledgerloom.operators.ordering import top
from ledgerloom.schema import CATCH_ALL, UNCATEGORIZED
from ledgerloom.session import materialize_with_metrics


def is_uncategorized() -> Column:
    """True for a ledger row that no rule matches."""
    return col("category") == UNCATEGORIZED


def uncategorized(ledger: DataFrame) -> DataFrame:
    """Return the rows that no rule matches."""
    return ledger.filter(is_uncategorized()).select(
        "line_id", "account_id", "date", "narration", "amount"
    )


def compute_coverage(ledger: DataFrame) -> DataFrame:
    """Count uncategorized and catch-all rows per month, plus an 'ALL' row even for empty input."""
    counts = {
        "transactions": F.count("*"),
        "uncategorized": count_if(is_uncategorized()),
        "catch_all": count_if(col("category") == CATCH_ALL),
    }
    period_counts = (
        ledger.groupBy("month")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("month", explode(array("month", lit("ALL"))))
    )
    default_total_row = from_rows(ledger.sparkSession, [("ALL",)], "month string")
    return (
        union_by_name([period_counts, default_total_row])
        .groupBy("month")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in counts))
        .withColumn(
            "uncategorized_share",
            safe_divide(col("uncategorized"), col("transactions")),
        )
    )


def sample_by_category(
    ledger: DataFrame, rows_per_category: int = 10, seed: int = 0
) -> DataFrame:
    """Sample each category uniformly. The sample depends only on the seed and the line IDs."""
    sampled = top(
        ledger,
        ["category"],
        [xxhash64(lit(seed), "line_id"), "line_id"],
        rows_per_category,
    )
    return sampled.select("line_id", "category", "date", "narration", "amount")


def count_rule_hits(transactions: DataFrame, rules: RuleBook) -> DataFrame:
    """Count each rule's matches and first matches, and label it 'active', 'shadowed' or 'unused'.

    Rule combinations have low cardinality, so they are aggregated before being exploded.
    """
    hits = (
        rules.with_matches(transactions)
        .groupBy("matched_rules")
        .count()
        .select("count", posexplode("matched_rules").alias("beaten_by", "rule_id"))
        .groupBy("rule_id")
        .agg(
            F.sum("count").alias("matches"),
            F.sum(when(col("beaten_by") == 0, col("count"))).alias("wins"),
        )
    )
    status = (
        when(col("matches") == 0, "unused")
        .when(col("wins") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.table.join(hits, "rule_id", "left")
        .fillna(0, ["matches", "wins"])
        .select(
            "rule_id", "category", "keyword", "matches", "wins", status.alias("status")
        )
    )


def find_rule_conflicts(transactions: DataFrame, rules: RuleBook) -> DataFrame:
    """Find category pairs that match the same rows and are resolved only by rule order."""
    multi_matches = (
        rules.with_matches(transactions)
        .filter(size("matched_rules") > 1)
        .groupBy("matched_rules", "account_id")
        .agg(F.count("*").alias("count"), F.min("line_id").alias("line_id"))
    )
    categories = rules.table.select("rule_id", "category")
    return (
        multi_matches.withColumns(
            {
                "winning_rule": get("matched_rules", 0),
                "losing_rule": explode("matched_rules"),
            }
        )
        .join(categories.toDF("winning_rule", "winner"), "winning_rule")
        .join(categories.toDF("losing_rule", "loser"), "losing_rule")
        .filter(col("winner") != col("loser"))
        .drop("losing_rule")
        .distinct()
        .groupBy("winner", "loser")
        .agg(
            F.sum("count").alias("transactions"),
            count_distinct("account_id").alias("account_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def accuracy(labeled: DataFrame, prediction_column: str = "category") -> DataFrame:
    """Compute per-category precision and recall of ``prediction_column`` against ``label``."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    confusion_matrix = labeled.groupBy(
        "label", col(prediction_column).alias("guess")
    ).count()
    is_label = col("role") == 0
    counts, metrics = materialize_with_metrics(
        confusion_matrix.select(
            "*", posexplode(array("label", "guess")).alias("role", "category")
        )
        .groupBy("category")
        .agg(
            count_where(is_label).alias("labeled"),
            count_where(~is_label).alias("predicted"),
            count_where(is_label & (col("label") == col("guess"))).alias("correct"),
        ),
        accuracy=safe_divide(F.sum("correct"), F.sum("labeled")),
    )
    return counts.withColumns(
        {
            "category_precision": safe_divide(col("correct"), col("predicted")),
            "category_recall": safe_divide(col("correct"), col("labeled")),
            "overall_accuracy": lit(metrics["accuracy"]).cast("double"),
        }
    )
