"""Column expressions for parsing CSV text into records, cells and typed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Strings that spreadsheet tools use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Possessive quantifiers keep matching linear and non-recursive, regardless of cell length.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def records(content: Column) -> Column:
    """Split CSV content into records, header first, dropping the byte-order mark and blank lines."""
    text = regexp_replace(content, r"\A\ufeff", "")
    return array_remove(
        regexp_extract_all(
            text, lit(rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"), 1
        ),
        "",
    )


def cells(record: Column) -> Column:
    """Split a record into cells, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)


def unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def null_if_missing(cell: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    return when(~cell.isin(*null_markers), cell) if null_markers else cell


def parse_double(cell: Column, allow_infinite: bool = False) -> Column:
    """Parse the cell as a double, or return null if invalid. A plain cast would also accept `1d`, `0x1p3` and `NaN`."""
    number_pattern = (
        f"(?:{_DECIMAL_PATTERN}|(?i:inf|infinity))"
        if allow_infinite
        else _DECIMAL_PATTERN
    )
    return when(
        cell.rlike(rf"\A *+[+-]?{number_pattern} *+\z"), cell.try_cast("double")
    )
