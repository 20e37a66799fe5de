"""Ledgerloom: clean, categorize and analyse bank statements with Spark."""

__version__ = "0.1.0"
