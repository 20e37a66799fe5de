"""Build the five report tables, unpivot them to long format and format them for display."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, greatest, inline, lit, struct

from ledgerloom.functions import display
from ledgerloom.operators import outliers, spending
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import materialize

MAX_OUTLIERS_PER_PAGE = 20

REPORT_TABLES = (
    "summary",
    "monthly_spend",
    "category_totals",
    "top_merchants",
    "outliers",
)

# Ledger columns required by a report, in addition to its grouping columns.
LEDGER_COLUMNS = (
    "line_id",
    "date",
    "month",
    "narration",
    "amount",
    "category",
    "merchant",
)


class Report:
    """A report for each group of ledger rows.

    The ledger is scanned three times (for ``sums``, merchants and outliers), so pass a stored or
    materialized DataFrame.
    """

    def __init__(
        self,
        ledger: DataFrame,
        by: Sequence[str] = (),
        threshold: float = outliers.DEFAULT_THRESHOLD,
    ):
        self._by = by
        self._spend = spending.spend_rows(ledger)
        self.sums = materialize(spending.monthly_sums(ledger, by))
        stats = lookup(outliers.category_stats_from_sums(self.sums, by))
        self.scored_spend = outliers.scored(self._spend, by, threshold, stats)
        self.outliers = self.scored_spend.filter("is_outlier")

    def keeping_outliers(self) -> "Report":
        """Materialize ``outliers`` for callers that reuse them outside the report tables."""
        self.outliers = materialize(self.outliers)
        return self

    def tables(
        self, top_n: int = 10, outlier_rows: int = MAX_OUTLIERS_PER_PAGE
    ) -> dict[str, DataFrame]:
        """Return all ``REPORT_TABLES``, keyed by name."""
        return {
            "summary": spending.summarize_monthly_sums(self.sums, self._by),
            **self.category_tables(),
            **self.highlights(top_n, outlier_rows),
        }

    def category_tables(self) -> dict[str, DataFrame]:
        """Return the monthly category spend and category totals tables."""
        monthly = self.sums.filter(col("spend_rows") > 0).select(
            *self._by,
            "month",
            "category",
            "spend",
            col("spend_rows").alias("transactions"),
        )
        return {
            "monthly_spend": monthly,
            "category_totals": spending.category_totals(monthly, self._by),
        }

    def highlights(self, top_n: int, outlier_rows: int) -> dict[str, DataFrame]:
        """Return the top merchants and top outliers tables."""
        top_outliers = outliers.get_top_outliers(self.outliers, self._by, outlier_rows)
        return {
            "top_merchants": spending.top_merchants(self._spend, self._by, top_n),
            "outliers": top_outliers.select(
                "line_id", *self._by, *outliers.OUTLIER_COLUMNS
            ),
        }


def unpivot_report_tables(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot some or all :class:`Report` tables to one row per metric."""

    def metric_struct(
        section: str, item: Column, value_column: str, ranked: bool = True
    ) -> Column:
        return struct(
            lit(section).alias("section"),
            item.cast("string").alias("item"),
            (col("place") if ranked else lit(None)).cast("int").alias("place"),
            col(value_column).cast("double").alias("figure"),
        )

    month_and_category = concat_ws("|", "month", "category")
    metrics_by_table = {
        "summary": [
            metric_struct("summary", lit(name), name, ranked=False)
            for name in spending.SUMMARY_MEASURES
        ],
        "monthly_spend": [
            metric_struct("monthly", month_and_category, "spend", ranked=False)
        ],
        "category_totals": [metric_struct("category", col("category"), "spend")],
        "top_merchants": [metric_struct("merchant", col("merchant"), "total_spent")],
        "outliers": [metric_struct("outlier", col("line_id"), "z_score")],
    }
    return union_by_name(
        table.select(*by, inline(array(*metrics_by_table[name])))
        for name, table in tables.items()
    )


def summary_page(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the summary metrics for display."""
    income = col("total_income")
    spent = col("total_spend")
    saved = col("net_savings")
    avg_monthly_spend = spent / greatest("months_covered", lit(1))
    return summary.select(
        *by,
        col("months_covered").cast("string"),
        col("transaction_count").cast("string"),
        display.format_rupees(income).alias("total_income"),
        display.format_rupees(spent).alias("total_spend"),
        display.format_rupees(saved).alias("net_savings"),
        display.format_percentage(saved, income).alias("savings_rate"),
        display.format_rupees(avg_monthly_spend).alias("avg_monthly_spend"),
    )


def outlier_page(top_outliers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the top outliers for display."""
    return top_outliers.select(
        *by,
        col("place").cast("bigint"),
        col("date").cast("string").alias("date_text"),
        "category",
        "merchant",
        display.format_whole_rupees(col("spend")).alias("spend_text"),
        display.score(col("z_score")).alias("z_text"),
    )
