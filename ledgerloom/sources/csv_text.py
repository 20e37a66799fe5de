"""CSV parsing with column expressions, with no limit on record or cell size.

Spark's built-in parser fails the whole job if one record has too many cells, as happens in a file
with CR-only line endings. This parser treats that as an ordinary record.

Records are delimited by line feeds. A cell is quoted only if it starts with a quote; it may then
contain commas, line feeds and doubled quotes. Blank lines and a byte order mark are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.ordering import running
from ledgerloom.session import materialize

_QUOTED = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED}"?+)?+[^,\n]*+'
_BOM = r"\A\x{FEFF}"
_BLANK = r"[ \r]*+"
_RECORD = rf"\G(?:{_BOM})?+(?:{_BLANK}\n)*+(?!{_BLANK}\z)({_CELL}(?:,{_CELL})*+)"
_UNCLOSED_QUOTE = rf'\A(?:{_CELL},)*+"{_QUOTED}\z'


def split_records(text: Column) -> Column:
    """Split the full text of a file into an array of records."""
    return regexp_extract_all(text, lit(_RECORD))


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble a line-by-line text scan into ``(path, number, record)`` rows, numbered from 0.

    Equivalent to :func:`split_records`, but one file can span many tasks. Each line preserves,
    toggles or overwrites the "inside a quoted cell" state, so the state at any line is derived from
    the last overwrite and the number of toggles since.
    """

    def with_running(
        df: DataFrame, name: str, agg_func, value: Column, **options
    ) -> DataFrame:
        aggs = {name: (agg_func, value)}
        return running(df, ["path"], ["at"], aggs, slice_by=col("at.part"), **options)

    line = col("line")
    block_start = col("_metadata.file_block_start").alias("part")
    from_unquoted, from_quoted = (
        text.rlike(_UNCLOSED_QUOTE).cast("int")
        for text in (line, concat(lit('"'), line))
    )
    df = lines.select(
        col("_metadata.file_path").alias("path"),
        struct(block_start, monotonically_increasing_id()).alias("at"),
        make_valid_utf8("value").alias("line"),
    )
    toggle = (from_unquoted > from_quoted).cast("int")
    df = with_running(df, "swaps", F.sum, toggle, include_own_row=False).fillna(
        0, "swaps"
    )
    new_state = struct("at", (from_unquoted + col("swaps")).alias("state"))
    df = with_running(
        df,
        "set",
        F.max,
        when(from_unquoted == from_quoted, new_state),
        include_own_row=False,
    )
    is_record_start = (zeroifnull("set.state") + col("swaps")) % 2 == 0
    df = df.filter(~is_record_start | ~line.rlike(rf"\A{_BLANK}\z"))
    sorted_lines = sort_array(collect_list(struct("at", "line")))["line"]
    return materialize(
        with_running(df, "begun", F.sum, is_record_start.cast("int"))
        .groupBy("path", (col("begun") - 1).cast("int").alias("number"))
        .agg(array_join(sorted_lines, "\n").alias("record"))
    )


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, keeping quotes and stripping the CR of a CRLF line ending."""
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    quote_aware_split = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"))
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a raw cell, returning null if it is empty."""
    value = replace(
        regexp_replace(cell, rf'\A"({_QUOTED})"?', "$1"), lit('""'), lit('"')
    )
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), value)
        .otherwise(cell)
    )
