"""CSV exports for spreadsheet users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, regexp_replace, sha2, substring, when
from pyspark.sql.types import StructType

from loanlens.filesystem import Location
from loanlens.functions.columns import ColumnOrName, as_column

MAX_WORKSHEET_ROWS = 1_048_576

# Spreadsheet-compatible dialect: doubled quotes, no backslash escapes, whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_DIR_NAME_LENGTH = 60


def sanitize_dir_name(label: ColumnOrName) -> Column:
    """Convert a lowercase label to a directory name that is valid on any file system.

    Labels that had to be altered get a hash suffix to prevent name collisions.
    """
    label = as_column(label)
    safe_name = substring(
        regexp_replace(label, "[^a-z0-9 -]", "_"), 1, _MAX_DIR_NAME_LENGTH
    )
    suffixed_name = concat_ws("_", safe_name, substring(sha2(label, 256), 1, 16))
    return when(safe_name == label, label).otherwise(suffixed_name)


def export_csv(
    rows: DataFrame,
    path: str,
    folder_column: str | None = None,
    rows_per_file: int = MAX_WORKSHEET_ROWS,
) -> None:
    """Overwrite the CSV export at ``path`` with ``rows``.

    Each file has at most ``rows_per_file`` rows, including its header, so that it fits in one
    worksheet. If ``folder_column`` is given, the output is partitioned by that column.
    """
    Location(rows.sparkSession, str(path)).require_only_output("csv")
    if folder_column is None:
        writer = rows.write
    else:
        writer = rows.hint("rebalance", folder_column).write.partitionBy(folder_column)
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", rows_per_file - 1)
        .options(**_CSV_OPTIONS)
        .csv(str(path))
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export losslessly, failing on any row that doesn't match the schema."""
    # Unquoted empty fields are null regardless of nullValue. Using a sentinel that never occurs
    # in the data preserves quoted empty fields as empty strings.
    strict_options = {"multiLine": True, "mode": "FAILFAST", "nullValue": "\uffff"}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(str(path))
    )
