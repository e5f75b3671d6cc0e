"""Parse XLSX workbooks from a binary column into records and cells.

Spark has no XLSX reader, so an Arrow UDF parses the first worksheet of each file. It returns the
raw cell text and leaves validation and casting to column expressions.
"""

import io
import posixpath
import string
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RECORDS_TYPE = "array<struct<cells: array<string>, is_numeric: array<boolean>>>"
_ARROW_RECORDS_TYPE = pa.list_(
    pa.struct([("cells", pa.list_(pa.string())), ("is_numeric", pa.list_(pa.bool_()))])
)

_MAX_WORKSHEET_COLUMNS = 16_384
_COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(string.ascii_uppercase, 1)
}

# Chunk size for incremental XML parsing.
_CHUNK_BYTES = 16 * 1024
# Flush a task's output buffer once it reaches this many files or bytes.
_HELD_FILES, _HELD_BYTES = 256, 1024 * 1024
# Convert buffered Python records to Arrow once they reach this many cells.
_MAX_BUFFERED_CELLS = 8192
# Size threshold for the Arrow batches of input files sent to a Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"

Record = tuple[list[str | None], list[bool]]
Gathered = TypeVar("Gathered")


def _pop_closed_elements(parent: Element, tag: str) -> Iterator[Element]:
    """Prune fully parsed subtrees, yielding ``tag`` matches. Only a last child can be open."""
    while len(parent) and parent.tag != tag:
        for child in parent[:-1]:
            yield from child.iter(tag)
        del parent[:-1]
        parent = parent[0]


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the elements of an XML part that match ``tag``, parsing in chunks to limit memory."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("part", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            yield from _pop_closed_elements(root, tag)
    parser.close()
    yield from root.iter(tag)


def _validate_xml(archive: zipfile.ZipFile, part: str) -> None:
    with archive.open(part) as stream:
        expat.ParserCreate(namespace_separator="}").ParseFile(stream)


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the archive paths related to ``part`` by ``rel_type``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in rels
        if rel.get("Type").endswith(f"/{rel_type}")
    }


def _extract_text(item: Element, namespace: str) -> str:
    """Return the text of a string item, concatenating any rich text runs."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return text


def _parse_cell_value(
    cell: Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(
            _extract_text(item, namespace) for item in cell.findall(f"{namespace}is")
        )
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value.partition("T")[0] if cell_type == "d" else raw_value


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 28 for ``AB7``."""
    number = 0
    for letter in address.rstrip(string.digits):
        number = number * 26 + _COLUMN_NUMBER_BY_LETTER[letter]
    if not 1 <= number <= _MAX_WORKSHEET_COLUMNS:
        raise ValueError(f"No worksheet has a cell {address!r}.")
    return number


def _parse_row(row: Element, namespace: str, shared_strings: list[str]) -> Record:
    values, numeric_columns, column = {}, set(), 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        column = _parse_column_number(address) if address else column + 1
        if value := _parse_cell_value(cell, namespace, shared_strings):
            values[column] = value
            if cell.get("t", "n") == "n":
                numeric_columns.add(column)
    columns = range(1, max(values, default=0) + 1)
    return [values.get(col) for col in columns], [
        col in numeric_columns for col in columns
    ]


def _read_first_worksheet(content: bytes) -> Iterator[Record]:
    """Stream the first sheet's non-empty rows. Unused XML is only checked for well-formedness."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook,) = _get_related_parts(archive, "", "officeDocument").values()
        workbook_root = ElementTree.fromstring(archive.read(workbook))
        namespace = workbook_root.tag.removesuffix("workbook")
        worksheets = _get_related_parts(archive, workbook, "worksheet")
        first_sheet, *_ = (
            worksheets[rel_id]
            for sheet in workbook_root.iter(f"{namespace}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id") and rel_id in worksheets
        )
        parts = {
            name for name in archive.namelist() if name.endswith((".xml", ".rels"))
        }
        string_parts = parts & set(
            _get_related_parts(archive, workbook, "sharedStrings").values()
        )
        for part in parts - string_parts - {workbook, first_sheet}:
            _validate_xml(archive, part)
        shared_strings = [
            _extract_text(item, namespace)
            for part in sorted(string_parts)
            for item in _iter_elements(archive, part, f"{namespace}si")
        ]
        rows = _iter_elements(archive, first_sheet, f"{namespace}row")
        records = (_parse_row(row, namespace, shared_strings) for row in rows)
        yield from ((cells, is_numeric) for cells, is_numeric in records if cells)


def _try_read_records(
    content: bytes | None, collector: Callable[[Iterator[Record]], Gathered] = list
) -> Gathered | None:
    """Collect a workbook's records, or return None if the content is missing or corrupt.

    A corrupt file can raise almost any exception and must not block the other files. Out-of-memory
    and Arrow errors, such as exceeding array capacity, are not corruption, so they fail the task.
    """
    try:
        return collector(_read_first_worksheet(content)) if content else None
    except (MemoryError, pa.ArrowException):
        raise
    except Exception:
        return None


def _to_arrow(records: Iterator[Record]) -> pa.Array:
    """Convert one file's records to Arrow incrementally, as Python objects use 10x the memory."""
    chunks, buffer, buffered_cells = [], [], 0
    for cells, is_numeric in records:
        buffer.append((cells, is_numeric))
        buffered_cells += len(cells)
        if buffered_cells >= _MAX_BUFFERED_CELLS:
            chunks.append(pa.array(buffer, _ARROW_RECORDS_TYPE.value_type))
            buffer, buffered_cells = [], 0
    rows = pa.concat_arrays([*chunks, pa.array(buffer, _ARROW_RECORDS_TYPE.value_type)])
    return pa.ListArray.from_arrays([0, len(rows)], rows)


def _unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse one file at a time and yield small batches, as decompressed data is much larger."""
    null_result = pa.array([None], _ARROW_RECORDS_TYPE)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for content in batch:
            records = _try_read_records(content.as_py(), _to_arrow)
            buffer.append(null_result if records is None else records)
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if len(buffer) >= _HELD_FILES or buffered_bytes >= _HELD_BYTES:
                yield pa.concat_arrays(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_arrays(buffer)


def workbook_records(content: Column) -> Column:
    """Parse the non-empty rows of a workbook's first worksheet into records with ``cells``.

    Trailing empty cells are dropped, other empty cells are null, and ``is_numeric`` flags the
    numeric cells. Formulas return their cached value. Return null if the content is null, or if
    the archive or its XML is corrupt.
    """
    return arrow_udf(_unpack, _RECORDS_TYPE)(content)


@contextmanager
def few_workbooks_at_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size to limit memory use in ``workbook_records``.

    Applies to actions run inside the block. A Python worker holds both the current and the next
    batch in memory, and by default each can be up to 64 MB.
    """
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_value)
