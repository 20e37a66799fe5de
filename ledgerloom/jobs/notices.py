"""Log warnings for input that a job dropped, rejected or ignored."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Maximum number of examples to log; the stored tables have the full list.
_MAX_EXAMPLES = 20

_REJECTION_MESSAGES = {
    "missing": "is missing",
    "bad_header": "lacks {}",
    "bad_name": "is not named <account_id>_<file_id>.csv",
}


def warn_dropped_lines(dropped_lines: DataFrame) -> None:
    """Log the number of lines dropped for lacking a valid date, if any."""
    count = dropped_lines.count()
    if count:
        log.warning("Dropped %d line(s) without a valid date", count)


def warn_rejected_files(rejected_files: DataFrame, key: str) -> None:
    """Log rejected files with their rejection reasons."""
    examples = (
        rejected_files.select(key, "status", "missing_columns")
        .orderBy(key)
        .take(_MAX_EXAMPLES + 1)
    )
    for file, status, missing_columns in examples[:_MAX_EXAMPLES]:
        log.warning(
            "Refused file %s: it %s",
            file,
            _REJECTION_MESSAGES[status].format(missing_columns),
        )
    if len(examples) > _MAX_EXAMPLES:
        log.warning("More files were refused; see the table refused_files")


def warn_blank_keywords(blank_rules: DataFrame) -> None:
    """Log rules whose keyword is null or empty."""
    for rule in blank_rules.orderBy("rule_id").take(_MAX_EXAMPLES):
        log.warning(
            "Rule %d (%s) has no keyword and is ignored", rule.rule_id, rule.category
        )
