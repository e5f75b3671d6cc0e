"""Ingest landed files into typed rows.

``decode`` parses each file into records and assigns it a status. Downstream, every record of a
loaded file ends up in either ``typed_rows`` or ``rejected_records``.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import DataType

from loanlens.functions import notation
from loanlens.functions.columns import with_pushdown_barrier
from loanlens.operators.frames import column_or_default, ensure_parallelism
from loanlens.operators.joins import lookup_join
from loanlens.schemas import DATE, LOAN_TABLES, MONEY, DOUBLE, STRING, LoanTable
from loanlens.scratch import stage
from loanlens.sources.delimited import delimited_records
from loanlens.sources.workbook import few_workbooks_at_once, workbook_records

LOADED = "loaded"
HIDDEN_NAME = "hidden_name"
UNKNOWN_TYPE = "unknown_type"
UNREADABLE = "unreadable"
WRONG_WIDTH = "wrong_width"
BAD_DATE = "bad_date"
# The destination of every file that is not loaded.
REJECTED = "rejected"

_READERS = {
    "sheet": delimited_records,
    "csv": delimited_records,
    "xlsx": workbook_records,
}


def _value_by_target_table(
    get_value: Callable[[LoanTable], Column | int | str],
) -> Column:
    """Return the value for each row's target table, or null if the table is unknown."""
    target = col("target_table")
    cases = [
        when(target == name, get_value(table)) for name, table in LOAN_TABLES.items()
    ]
    return coalesce(*cases)


def _has_expected_file_type() -> Column:
    """Check whether a file's declared type matches the type its target table expects."""
    expected_type = _value_by_target_table(lambda table: table.file_type)
    return coalesce(col("file_type") == expected_type, lit(False))


def _expected_column_count() -> Column:
    return _value_by_target_table(lambda table: len(table.schema))


def _cell(table: LoanTable, name: str) -> Column:
    """Return a column's cell by its position in the schema, ignoring header names."""
    return get("cells", table.schema.names.index(name))


def _header() -> Column:
    return get("records", 0)["cells"]


def _records_after_header() -> Column:
    return F.slice("records", 2, array_size("records"))


def _records(file_types: Collection[str], should_parse: Column) -> Column:
    """Parse all file types in a single scan by passing each reader only files of its own type."""

    def read_as(file_type: str) -> Column:
        is_of_type = should_parse & (col("file_type") == file_type)
        return _READERS[file_type](when(is_of_type, col("file_bytes")))

    return with_pushdown_barrier(coalesce(*map(read_as, file_types)))


def _decode_files(files: DataFrame, file_types: Collection[str]) -> DataFrame:
    status = (
        when(column_or_default(files, "is_hidden", False), HIDDEN_NAME)
        .when(~_has_expected_file_type(), UNKNOWN_TYPE)
        .when(_header().isNull(), UNREADABLE)
        .when(array_size(_header()) != _expected_column_count(), WRONG_WIDTH)
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    return (
        ensure_parallelism(files)
        .withColumn("digest", sha2("file_bytes", 256))
        .withColumn("records", _records(file_types, _has_expected_file_type()))
        .withColumn("status", status)
        .withColumn("data_rows", when(is_loaded, array_size("records") - 1))
        .withColumn(
            "destination", when(is_loaded, col("target_table")).otherwise(REJECTED)
        )
        .drop("file_bytes")
    )


def decode(files: DataFrame, table_name: str | None = None) -> DataFrame:
    """Parse each file according to its declared type, optionally for one table only.

    Replaces the raw bytes with ``digest``, ``records``, ``status``, ``destination`` and, for loaded
    files, ``data_rows`` (the row count excluding the header). An unreadable file does not block
    the others.
    """
    if table_name is None:
        return _decode_files(files, list(_READERS))
    table_files = files.where(col("target_table") == table_name)
    return _decode_files(table_files, [LOAN_TABLES[table_name].file_type])


def stage_decoded(files: DataFrame) -> DataFrame:
    """Decode all files once and stage them by destination, so per-table reads skip other files."""
    with few_workbooks_at_once(files.sparkSession):
        return stage(decode(files), "decoded", split_by=["destination"])


def source_file_audit(files: DataFrame) -> DataFrame:
    """Return each file's share id, status, row count and the earlier file it duplicates, if any."""
    with few_workbooks_at_once(files.sparkSession):
        file_metadata = stage(decode(files).drop("records"), "files")
    originals = file_metadata.groupBy("digest").agg(F.min("file_id").alias("original"))
    return lookup_join(file_metadata, originals, "digest").select(
        "file_id",
        notation.share_id("source_url").alias("share_id"),
        "status",
        col("data_rows").cast("long"),
        when(col("original") < col("file_id"), col("original")).alias("copy_of"),
    )


def landed_cells(files: DataFrame) -> DataFrame:
    """Return one row per raw cell of every readable file, for inspecting the source data.

    Records are numbered from 0 (the header) and columns from 1. Files with the wrong column count
    or an unknown target table are included. Empty workbook cells produce no rows.
    """
    return (
        ensure_parallelism(files)
        .withColumn("records", _records(list(_READERS), lit(True)))
        .select(
            "file_id",
            "target_table",
            posexplode("records.cells").alias("record", "cells"),
        )
        .select(
            "file_id",
            "target_table",
            "record",
            posexplode("cells").alias("column", "cell"),
        )
        .where(isnotnull("cell"))
        .select(
            "file_id",
            "target_table",
            col("record").cast("long").alias("record_num"),
            (col("column") + 1).cast("long").alias("column_num"),
            "cell",
        )
    )


def _validate_records(decoded: DataFrame) -> DataFrame:
    """Explode loaded files into records and add a rejection ``reason`` (null if valid)."""
    payments = LOAN_TABLES["loan_payments"]
    date_paid = _cell(payments, payments.date)
    cell_count = array_size("cells")
    # Workbooks omit empty cells, so short rows are valid in xlsx files.
    has_too_few_cells = (cell_count < _expected_column_count()) & (
        col("file_type") != "xlsx"
    )
    is_bad_date = (
        ~notation.is_blank(date_paid) & notation.parse_us_date(date_paid).isNull()
    )
    reason = when(
        (cell_count > _expected_column_count()) | has_too_few_cells, WRONG_WIDTH
    ).when((col("target_table") == payments.name) & is_bad_date, BAD_DATE)
    return (
        decoded.where(col("status") == LOADED)
        .select(
            "file_id",
            "landed_at",
            "target_table",
            "file_type",
            posexplode(_records_after_header()).alias("record_index", "record"),
        )
        .select("*", "record.cells", "record.is_numeric")
        .withColumn("reason", reason)
        .withColumn("bad_value", when(col("reason") == BAD_DATE, date_paid))
    )


def _parse_text_cell(cell: Column, data_type: DataType, table: LoanTable) -> Column:
    if data_type == STRING:
        return notation.empty_to_null(cell)
    if data_type == DOUBLE:
        return notation.parse_number(cell)
    if data_type != DATE:
        return notation.parse_money(cell)
    if table.name == "loan_payments":
        return notation.parse_us_date(cell)
    return notation.parse_iso_date(cell, allow_time=table.file_type == "xlsx")


def _parse_cell(table: LoanTable, name: str) -> Column:
    cell = _cell(table, name)
    data_type = table.schema[name].dataType
    if table.file_type == "sheet":
        return cell
    from_text = _parse_text_cell(cell, data_type, table)
    if table.file_type == "csv" or data_type == STRING:
        return from_text
    from_number = (
        notation.parse_date_serial(cell) if data_type == DATE else cell.try_cast(MONEY)
    )
    is_numeric = get("is_numeric", table.schema.names.index(name))
    return when(is_numeric, from_number).otherwise(from_text)


def typed_rows(decoded: DataFrame, table_name: str) -> DataFrame:
    """Parse a table's valid records into its columns, preceded by ``file_id`` and ``landed_at``.

    Sheet cells are kept as raw text. For other file types, empty ids and empty or malformed
    dates and numbers become null, and money is rounded to cents. Duplicates are kept.
    """
    table = LOAN_TABLES[table_name]
    return (
        _validate_records(decoded.where(col("destination") == table_name))
        .where(isnull("reason"))
        .select(
            "file_id",
            "landed_at",
            *[_parse_cell(table, name).alias(name) for name in table.schema.names],
        )
    )


def cast_to_stored_types(df: DataFrame, table_name: str) -> DataFrame:
    """Cast typed rows to the stored table's schema, which can represent every ingested value."""
    schema = LOAN_TABLES[table_name].schema
    return df.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in schema}
    )


def filter_to_latest_file(df: DataFrame, key: str) -> DataFrame:
    """Keep each key's typed rows from the latest file containing that key. Scans ``df`` twice."""
    file_order = struct("landed_at", "file_id")
    latest_files = df.groupBy(key).agg(F.max(file_order).alias("newest"))
    return (
        lookup_join(df, latest_files, key)
        .where(file_order == col("newest"))
        .drop("newest")
    )


def load_rows(files: DataFrame, table_name: str) -> DataFrame:
    """Decode only the given table's landed files and return their ``typed_rows``."""
    return typed_rows(decode(files, table_name), table_name)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return records with the wrong column count or an invalid payment date, with all their cells.

    ``record_num`` is the 1-based position in the file, excluding the header.
    """
    row_key = _value_by_target_table(lambda table: _cell(table, table.key))
    return (
        _validate_records(decoded)
        .where(isnotnull("reason"))
        .select(
            "file_id",
            "target_table",
            "reason",
            array_size("cells").cast("long").alias("cell_count"),
            notation.empty_to_null(row_key).alias("row_key"),
            "bad_value",
            (col("record_index") + 1).cast("long").alias("record_num"),
            "cells",
        )
    )


def infer_csv_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-blank cells, per column of each readable CSV.

    Records whose column count differs from the header's are ignored.
    """
    cell = col("cell")
    is_header = col("record_index") == 0
    has_value = ~is_header & ~notation.is_blank(cell)
    cells = (
        ensure_parallelism(files.where(col("file_type") == "csv"))
        .withColumn(
            "records", with_pushdown_barrier(delimited_records(col("file_bytes")))
        )
        .withColumn("width", array_size(_header()))
        .select(
            "file_id",
            "width",
            posexplode("records.cells").alias("record_index", "cells"),
        )
        .where(array_size("cells") == col("width"))
        .select(
            "file_id", "record_index", posexplode("cells").alias("column_index", "cell")
        )
    )
    cell_type = (
        when(~has_value, None)
        .when(notation.is_plain_integer(cell), "integer")
        .when(notation.is_plain_number(cell), "decimal")
        .when(notation.parse_iso_date(cell).isNotNull(), "iso_date")
        .when(notation.parse_us_date(cell).isNotNull(), "us_date")
        .otherwise("text")
    )
    types_seen = array_sort(collect_set(cell_type))
    inferred_type = (
        when(array_size(types_seen) == 0, "empty")
        .when(array_size(types_seen) == 1, get(types_seen, 0))
        .when(types_seen == lit(["decimal", "integer"]), "decimal")
        .otherwise("text")
    )
    column_num = (col("column_index") + 1).cast("long")
    return cells.groupBy("file_id", column_num.alias("column_num")).agg(
        F.max(when(is_header, cell)).alias("header_text"),
        inferred_type.alias("inferred_type"),
        count_if(has_value).alias("filled_cells"),
        count_if(~is_header & ~has_value).alias("blank_cells"),
    )
