"""Ledger reports. Each run fully overwrites the previous report in its output directory.

A report scans the ledger several times. Unless the caller passes ``stored=True``, the rows are
materialized to a temporary copy in the shared directory, which is deleted afterwards.
"""

import logging
import re
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    format_number,
    lit,
    sort_array,
    when,
)

from ledgerloom.functions.money import safe_divide, total
from ledgerloom.jobs import ledger as stored_ledger
from ledgerloom.operators import outliers, reporting, rule_audit, spending
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.ordering import top
from ledgerloom.schema import PER_ACCOUNT
from ledgerloom.session import materialize, working_copy
from ledgerloom.sources.store import Store

log = logging.getLogger(__name__)

_MAX_REVIEW_OUTLIERS = 15
_MAX_REVIEW_UNCATEGORIZED = 10
_MAX_REVIEW_MONTHS = 5


def account_reports(
    ledger: DataFrame, output_dir: str, top_n: int = 10, stored: bool = False
) -> Store:
    """Write the five report tables for every account from the same ledger snapshot."""
    with _prepare_report_rows(ledger, stored) as rows:
        tables = reporting.Report(rows, PER_ACCOUNT).tables(top_n)
        return Store(ledger.sparkSession, output_dir).commit(tables)


def write_category_pivots(
    spend: DataFrame, output_dir: str, pooled: bool = False
) -> Store:
    """Write ``account_pivots``: each account's monthly spend pivoted by the categories it uses.

    With ``pooled``, also write ``pivot``, aggregated across accounts with one column per category.
    """
    if pooled:
        spend = materialize(spending.monthly_category_spend(spend, PER_ACCOUNT))
    tables = {"account_pivots": spending.monthly_pivot_per_group(spend, PER_ACCOUNT)}
    if pooled:
        tables["pivot"] = spending.monthly_pivot(spend)
    return Store(spend.sparkSession, output_dir).emptied().commit(tables)


def validate_month(month: str) -> str:
    """Return ``month`` if it is in ``yyyy-MM`` format, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"A month is written yyyy-MM, such as 2025-03, not {month!r}")
    return month


def month_report(ledger: Store, month: str, output_dir: str, top_n: int = 10) -> Store:
    """Write one month's report across all accounts, reading only that month's partition."""
    rows = stored_ledger.read(ledger, [validate_month(month)])
    return Store(ledger.spark, output_dir).commit(
        reporting.Report(rows).tables(top_n), month=month
    )


def explore(ledger: DataFrame, output_dir: str, stored: bool = False) -> Store:
    """Write an exploratory review of the whole ledger and log its main findings.

    Writes the five report tables plus ``categories``, ``findings`` (one row of counts),
    ``earliest_uncategorized``, ``latest_months``, ``scored_spend`` and ``net_savings``.
    """
    with _prepare_report_rows(ledger, stored) as rows:
        review = Store(ledger.sparkSession, output_dir).commit(
            _build_review_tables(rows, len(ledger.columns))
        )
    if log.isEnabledFor(logging.INFO):
        _log_findings(review)
    return review


def get_review_metrics(review: Store, ledger: DataFrame) -> DataFrame:
    """Return the results of :func:`explore` as ``(section, item, place, figure)`` rows.

    Includes every outlier, identified by statement id and line number.
    """

    def build_section(
        name: str, df: DataFrame, item: Column, value_column: str
    ) -> DataFrame:
        value = col(value_column).cast("double")
        return df.withColumns({"section": lit(name), "item": item, "figure": value})

    ranked = outliers.rank_outliers(
        review.read("scored_spend").select("line_id", "z_score", "is_outlier")
    )
    outlier_lines = ledger.select("line_id", "statement_id", "line_no").join(
        ranked, "line_id"
    )
    report_table_names = ("summary", "monthly_spend", "top_merchants")
    return union_by_name(
        [
            reporting.unpivot_report_tables(
                {name: review.read(name) for name in report_table_names}
            ),
            build_section(
                "count", review.read("categories"), col("category"), "transactions"
            ),
            build_section(
                "outlier",
                outlier_lines,
                concat_ws("|", "statement_id", "line_no"),
                "z_score",
            ),
            build_section("savings", review.read("net_savings"), col("month"), "net"),
        ]
    ).select("section", "item", col("place").cast("bigint"), "figure")


def _build_review_tables(df: DataFrame, num_columns: int) -> dict[str, DataFrame]:
    report = reporting.Report(df).keeping_outliers()
    tables = report.tables(outlier_rows=_MAX_REVIEW_OUTLIERS)
    monthly_spend = tables["monthly_spend"]
    latest_months = (
        monthly_spend.select("month")
        .distinct()
        .orderBy(desc("month"))
        .limit(_MAX_REVIEW_MONTHS)
    )
    outlier_counts = report.outliers.groupBy("category").agg(
        count("*").alias("outliers")
    )
    categories = spending.rank_by_count(
        report.sums.groupBy("category")
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum("spend_rows").alias("spend_rows"),
            total("spend").alias("total_spend"),
        )
        .join(outlier_counts, "category", "left")
        .fillna(0, "outliers")
    )
    monthly_totals = report.sums.groupBy("month").agg(
        total("money_in").alias("income"), total("spend").alias("spend")
    )
    earliest = top(
        rule_audit.uncategorized(df), [], ["date", "line_id"], _MAX_REVIEW_UNCATEGORIZED
    )
    return {
        **tables,
        "categories": categories,
        "findings": _summarize_findings(categories, num_columns),
        "earliest_uncategorized": earliest,
        "latest_months": monthly_spend.join(latest_months, "month", "left_semi"),
        "scored_spend": report.scored_spend.drop("narration", "amount"),
        "net_savings": spending.net_savings(monthly_totals),
    }


def _prepare_report_rows(
    ledger: DataFrame, stored: bool
) -> AbstractContextManager[DataFrame]:
    rows = ledger.select("account_id", *reporting.LEDGER_COLUMNS)
    return nullcontext(rows) if stored else working_copy(rows)


def _summarize_findings(categories: DataFrame, num_columns: int) -> DataFrame:
    transaction_count = col("transactions")
    counts = categories.agg(
        F.sum(transaction_count).alias("rows"),
        lit(num_columns).alias("columns"),
        F.sum(when(rule_audit.is_uncategorized(), transaction_count)).alias(
            "uncategorized"
        ),
        F.sum("outliers").alias("outliers"),
    )
    share = safe_divide(col("uncategorized"), col("rows"))
    return counts.withColumn("uncategorized_share", share).fillna(0)


def _log_findings(review: Store) -> None:
    findings = review.read("findings").first()
    log.info("The ledger has %d rows and %d columns", findings.rows, findings.columns)
    log.info(
        "%d are uncategorized (%.1f%%)",
        findings.uncategorized,
        100 * findings.uncategorized_share,
    )
    for row in (
        review.read("earliest_uncategorized")
        .orderBy("place")
        .take(_MAX_REVIEW_UNCATEGORIZED)
    ):
        log.info("  %s %12s  %s", row.date, row.amount, row.narration)
    category_totals = sort_array(
        collect_list(concat_ws(" ", "category", format_number("spend", 2)))
    )
    monthly_summaries = (
        review.read("latest_months")
        .groupBy("month")
        .agg(array_join(category_totals, "; "))
    )
    for month, spend in monthly_summaries.orderBy("month").take(_MAX_REVIEW_MONTHS):
        log.info("Spend in %s: %s", month, spend)
    log.info("%d spends are outliers", findings.outliers)
