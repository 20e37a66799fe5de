"""Readers and writers for input tables, CSV exports, rule files and stored results."""
