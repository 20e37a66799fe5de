"""Command-line interface with one subcommand per job, implemented in :mod:`ledgerloom.commands`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from ledgerloom import commands
from ledgerloom.functions.cells import DAY_FIRST
from ledgerloom.jobs.reports import validate_month
from ledgerloom.operators.outliers import DEFAULT_THRESHOLD
from ledgerloom.plans import catalog
from ledgerloom.session import session_builder
from ledgerloom.sources.files import FileSystem


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


def _month(text: str) -> str:
    try:
        return validate_month(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "input": {"help": "a CSV export, or a folder of them"},
    "data": {"help": "the folder with the input tables"},
    "ledger": {"help": "the folder of the stored ledger"},
    "model": {"help": "the folder of the saved model"},
    "output": {"help": "the folder for the result tables"},
    "rules": {"help": "keyword rules as YAML, JSON, CSV or Parquet"},
    "month": {"help": "a month such as 2025-03", "type": _month},
    "top-n": {"help": "how many merchants to list", "type": _positive, "default": 10},
    "threshold": {
        "help": "the standard deviations beyond which a spend is an outlier",
        "type": float,
        "default": DEFAULT_THRESHOLD,
    },
    "report": {
        "help": "also write the report tables, by default to <input>_report",
        "action": "store_true",
    },
    "date-format": {
        "help": "how dates are printed, such as dd-MM-yy; separate several layouts by |",
        "type": lambda text: tuple(text.split("|")),
        "default": DAY_FIRST,
    },
    "detect-month-first": {
        "help": "read the statements month-first whose dates make sense in no other way",
        "action": "store_true",
    },
    "account": {"help": "one account instead of all together", "type": int},
    "every": {"help": "keep running, with a batch at an interval such as '1 minute'"},
}

# (handler, required options, optional options) for each command.
_COMMANDS: list[tuple[Callable, str, str]] = [
    (commands.analyze, "input", "top-n report output rules threshold date-format"),
    (commands.validate, "input output", "date-format"),
    (commands.load, "input output", "date-format"),
    (commands.build_ledger, "data ledger", "rules date-format detect-month-first"),
    (commands.import_exports, "input ledger", "rules date-format"),
    (commands.explore_exports, "input ledger output", "rules date-format"),
    (commands.recategorize, "ledger rules", ""),
    (commands.apply_corrections, "data ledger", ""),
    (commands.account_reports, "ledger output", "top-n"),
    (commands.month_report, "ledger month output", "top-n"),
    (commands.explore, "ledger output", ""),
    (commands.pivot, "data output", "account rules date-format"),
    (commands.merge_uploads, "data output", "rules date-format"),
    (commands.update_monthly_spend, "data output", "rules date-format"),
    (commands.learn_categories, "ledger month model", ""),
    (commands.predict_categories, "ledger model output", "month"),
    (commands.watch, "input output", "rules date-format every"),
    (commands.follow, "data output", "rules date-format every"),
    (commands.query, "data", "output"),
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom",
        description="Clean, categorize and analyse bank statements with Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["follow"].add_argument("job", choices=commands.FEED_JOBS)
    subparsers.choices["query"].add_argument(
        "name", choices=sorted(catalog()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        for option in ("input", "data", "rules"):
            path = getattr(args, option, None)
            if path is not None and not (path and FileSystem(spark, path).exists(path)):
                raise FileNotFoundError(f"--{option} {path} was not found")
        args.run(spark, args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return 1
    return 0
