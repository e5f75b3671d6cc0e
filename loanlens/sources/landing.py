"""Landing zone readers for source files, FX rate responses and the payment feed."""

import logging
import re
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructType

from loanlens import schemas
from loanlens.filesystem import Location, join_path
from loanlens.operators.frames import column_or_default, empty_dataframe, union_all
from loanlens.sources.tables import table_path

logger = logging.getLogger(__name__)

LAYOUTS = ("table", "files")

_BINARY_FILE_SCHEMA = schemas.build_schema(
    path=schemas.STRING,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.LONG,
    content=BinaryType(),
)
_SKIPPED_FILE_SCHEMA = schemas.extend_schema(
    _BINARY_FILE_SCHEMA[:2], is_hidden=schemas.BOOLEAN
)

_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")
# Matches metadata files created by writers and file systems, and in-progress uploads.
_MARKER_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|\.DS_Store|\..*\.crc|.*\._COPYING_|_temporary/.*)$"
)


@dataclass(frozen=True)
class LandingZone:
    """A landing zone that supports batch and streaming reads.

    The ``table`` layout is a Parquet table with one row per delivery. The ``files`` layout is a
    directory of raw files. ``files_per_batch`` limits the number of files per micro-batch; the
    remaining files are processed in later batches of the same run.
    """

    path: str
    layout: Literal["table", "files"] = "table"
    files_per_batch: int | None = None

    def __post_init__(self):
        if self.layout not in LAYOUTS:
            raise ValueError(
                f"Unknown layout {self.layout!r}; expected one of {LAYOUTS}."
            )

    @classmethod
    def table(cls, folder: str, name: str) -> Self:
        """Return a landing zone backed by the table ``name`` in ``folder``."""
        return cls(table_path(folder, name))

    def part(self, name: str) -> Self:
        """Return the landing zone ``name`` nested under this one."""
        build_path = table_path if self.layout == "table" else join_path
        return replace(self, path=build_path(self.path, name))


def _create_stream_reader(
    spark: SparkSession, landing: LandingZone
) -> DataStreamReader:
    # By default, a stream silently skips files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if landing.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", landing.files_per_batch)
    return reader


def _load(
    spark: SparkSession,
    landing: LandingZone,
    file_format: str,
    schema: StructType,
    streaming: bool,
) -> DataFrame:
    path = str(landing.path)
    if streaming and Location(spark, path).is_file():
        # A file stream requires a directory or a glob, so convert a single file path to a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = _create_stream_reader(spark, landing) if streaming else spark.read
    return reader.load(path, file_format, schema, recursiveFileLookup=True)


def _list_skipped_files(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Return metadata for the empty and hidden files that Spark's readers skip."""
    folder = Location(spark, str(landing.path))
    root, rows = folder.qualified_path(), []
    for path, length, modified_ms in folder.files():
        relative_path = path.removeprefix(root)
        is_hidden = bool(_HIDDEN_PATH_PATTERN.search(relative_path))
        if (is_hidden or length == 0) and not _MARKER_FILE_PATTERN.search(
            relative_path
        ):
            rows.append(
                (path, datetime.fromtimestamp(modified_ms / 1000, UTC), is_hidden)
            )
    return (
        spark.createDataFrame(rows, _SKIPPED_FILE_SCHEMA)
        if rows
        else empty_dataframe(spark, _SKIPPED_FILE_SCHEMA)
    )


def _warn_skipped_files(skipped_files: DataFrame) -> None:
    count, example_path = skipped_files.agg(F.count("*"), F.min("path")).first()
    if count:
        logger.warning(
            "The stream can't read %d landed files, such as %s.", count, example_path
        )


def _read_raw_files(
    spark: SparkSession, landing: LandingZone, streaming: bool
) -> DataFrame:
    raw_files = _load(spark, landing, "binaryFile", _BINARY_FILE_SCHEMA, streaming)
    return (
        raw_files
        if streaming
        else union_all([raw_files, _list_skipped_files(spark, landing)])
    )


def _to_source_files(raw_files: DataFrame) -> DataFrame:
    target_table = regexp_extract("path", r"([^/]*)/[^/]*$", 1)
    extension = lower(regexp_extract("path", r"\.([^./]+)$", 1))
    is_sheet = (target_table == "borrowers") & (extension == "csv")
    return raw_files.select(
        xxhash64("path").alias("file_id"),
        col("modificationTime").alias("landed_at"),
        col("path").alias("source_url"),
        target_table.alias("target_table"),
        when(is_sheet, "sheet").otherwise(extension).alias("file_type"),
        column_or_default(raw_files, "content", None)
        .cast("binary")
        .alias("file_bytes"),
        column_or_default(raw_files, "is_hidden", False).alias("is_hidden"),
    )


def read_landed_files(
    spark: SparkSession, landing: LandingZone, streaming: bool = False
) -> DataFrame:
    """Return one row per landed sheet export, CSV file or workbook, with its binary content.

    In the ``files`` layout, paths follow ``<target_table>/<name>.<file_type>``. Sheet exports are
    the ``.csv`` files under ``borrowers``. Streaming reads omit the files returned by
    ``find_skipped_files``.
    """
    if landing.layout == "table":
        return _load(spark, landing, "parquet", schemas.SOURCE_FILES, streaming)
    return _to_source_files(_read_raw_files(spark, landing, streaming))


def find_skipped_files(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Return landed files that are empty or hidden (prefixed with an underscore or a dot).

    Spark skips these files, so their content is null and ingestion quarantines them.
    """
    return _to_source_files(_list_skipped_files(spark, landing))


def landed_responses(
    spark: SparkSession, landing: LandingZone, streaming: bool = False
) -> DataFrame:
    """Return one row per response from the FX rate provider.

    In the ``files`` layout, each file is one raw response, with its modification time used as
    ``fetched_at``. Empty or hidden files have a null payload in batch reads; streaming reads skip
    them and log a warning at startup.
    """
    if landing.layout == "table":
        return _load(spark, landing, "parquet", schemas.FX_RESPONSES, streaming)
    if streaming:
        _warn_skipped_files(_list_skipped_files(spark, landing))
    return _read_raw_files(spark, landing, streaming).select(
        xxhash64("path").alias("response_id"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("payload"),
    )


def _parse_feed(lines: DataFrame) -> DataFrame:
    json_schema = schemas.extend_schema(schemas.PAYMENT_FEED, fault=schemas.STRING)
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "fault"}
    is_malformed = isnotnull("fault") | isnull("feed_id") | isnull("received_at")
    return (
        lines.where(col("value").rlike(r"\S"))
        .select(
            "value",
            "written_at",
            inline(array(from_json("value", json_schema, options))),
        )
        .withColumn("unreadable_line", when(is_malformed, col("value")))
        .withColumn("received_at", coalesce("received_at", "written_at"))
        .select(*schemas.PAYMENT_FEED.names, "unreadable_line")
    )


def landed_feed(
    spark: SparkSession, landing: LandingZone, streaming: bool = False
) -> DataFrame:
    """Read the raw payment feed records.

    The ``files`` layout uses JSON Lines. Lines that are malformed or lack ``feed_id`` or
    ``received_at`` are preserved in ``unreadable_line``, and ``received_at`` defaults to the file's
    modification time. Spark skips hidden files, so batch reads emit one unreadable line with the
    path of each; streaming reads only log a warning at startup.
    """
    if landing.layout == "table":
        return _load(spark, landing, "parquet", schemas.PAYMENT_FEED, streaming)
    lines = _load(
        spark, landing, "text", schemas.build_schema(value=schemas.STRING), streaming
    )
    lines = lines.select(
        "value", col("_metadata.file_modification_time").alias("written_at")
    )
    hidden_files = _list_skipped_files(spark, landing).where("is_hidden")
    if streaming:
        _warn_skipped_files(hidden_files)
        return _parse_feed(lines)
    placeholders = hidden_files.select(
        concat(lit("hidden file "), "path"), "modificationTime"
    )
    return _parse_feed(lines.union(placeholders))
