"""Parse CSV files from a binary column into records and cells.

Spark's CSV reader takes paths rather than a column, pads or truncates records to fit a schema, and
accepts an unterminated quoted cell at end of file. Ingestion must detect these errors, so the text
is parsed with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from loanlens.functions.columns import bind_once

# Possessive quantifiers never backtrack, so matching time is linear in the cell length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_ALL_QUOTES_CLOSED = rf"\A{_CELL}(?:[,\r\n]{_CELL})*+\z"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _unquote_cell(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _parse_record(line: Column) -> Column:
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL}),"), 1)
    cells = when(line.contains('"'), transform(quoted_cells, _unquote_cell))
    return struct(
        cells.otherwise(split(line, ",")).alias("cells"),
        lit(None).cast("array<boolean>").alias("is_numeric"),
    )


def _records(text: Column) -> Column:
    is_valid = ~text.contains('"') | text.rlike(_ALL_QUOTES_CLOSED)
    return when(
        is_valid, transform(regexp_extract_all(text, lit(_RECORD), 0), _parse_record)
    )


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def delimited_records(content: Column) -> Column:
    """Parse CSV bytes into records, including the header, each with a ``cells`` array.

    Empty lines are skipped. Return null if the content is null, is not valid UTF-8, or ends in an
    unterminated quoted cell.
    """
    text = try_validate_utf8(content.cast("string"))
    return bind_once(bind_once(text, _strip_bom), _records)
