"""Plain Parquet tables readable by any tool. Each table supports one writer at a time."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lpad, pmod, xxhash64, year
from pyspark.sql.types import StructType

from loanlens.filesystem import Location, ProgressMarker, join_path
from loanlens.functions.columns import ColumnOrName, as_column
from loanlens.operators.frames import conform, empty_dataframe
from loanlens.operators.joins import upsert_by_key
from loanlens.schemas import LONG, STRING, extend_schema

_NULL_DATE_PARTITION = "undated"

# Batch ID for rows that existed before a stream first wrote to the table.
INITIAL_BATCH_ID = -1


class LayoutError(ValueError):
    """An existing table has an incompatible layout, so writing to it would corrupt it."""


class _ParquetDirectory:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._folder = Location(spark, self.path)

    def _unsplit_parts(self, name: str) -> list[str]:
        """List data files and directories that don't match partitioning by ``name``."""
        return [
            child
            for child in self._folder.child_names()
            if not child.startswith(("_", ".", f"{name}="))
        ]

    def _make_folder_split_by(self, name: str) -> None:
        """Validate the partitioning and create the directory. Spark can't read mixed layouts."""
        if self._unsplit_parts(name):
            raise LayoutError(f"{self.path} holds a table that is not split by {name}.")
        self._folder.make_folder()


class Table(_ParquetDirectory):
    """An unpartitioned table."""

    def open(self) -> Self:
        """Create an empty table if it does not exist."""
        empty_dataframe(self.spark, self.schema).write.mode("ignore").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the table's current rows. Call again after a write."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the data and schema. ``rows`` must not be derived from this table."""
        self._folder.require_only_output("parquet")
        conform(rows, self.schema).write.mode("overwrite").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not idempotent, so use only where duplicates are harmless."""
        conform(rows, self.schema).write.mode("append").parquet(self.path)

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(empty_dataframe(self.spark, self.schema))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.overwrite(rows)
    return table.read()


class BatchTable(_ParquetDirectory):
    """A streaming append sink, partitioned by batch ID so that replays are idempotent."""

    def open(self) -> Self:
        """Create the table if needed, moving any unpartitioned data to ``INITIAL_BATCH_ID``."""
        entries = self._unsplit_parts("batch")
        if (
            entries
            and not self._folder.is_file()
            and not any("=" in name for name in entries)
        ):
            initial_batch_dir = self._folder / f"batch={INITIAL_BATCH_ID}"
            initial_batch_dir.make_folder()
            for name in entries:
                (self._folder / name).move_to(initial_batch_dir / name)
        self._make_folder_split_by("batch")
        return self

    def read_numbered(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or those before ``before_batch``, including the ``batch`` column."""
        df = self.spark.read.schema(extend_schema(self.schema, batch=LONG)).parquet(
            self.path
        )
        return df if before_batch is None else df.where(col("batch") < before_batch)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or those before ``before_batch``."""
        return self.read_numbered(before_batch).select(self.schema.names)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any output from an earlier attempt."""
        Table(
            self.spark, join_path(self.path, f"batch={batch_id}"), self.schema
        ).overwrite(rows)


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its expression. The date range or bucket count bounds cardinality."""

    name: str
    value: Column

    @classmethod
    def by_day(cls, name: str, day: ColumnOrName) -> Self:
        return cls(
            name, coalesce(as_column(day).cast("string"), lit(_NULL_DATE_PARTITION))
        )

    @classmethod
    def by_month(cls, name: str, day: ColumnOrName) -> Self:
        month = concat(year(day), lit("-"), lpad(F.month(day).cast("string"), 2, "0"))
        return cls(name, coalesce(month, lit(_NULL_DATE_PARTITION)))

    @classmethod
    def by_hash(cls, name: str, key: str, buckets: int) -> Self:
        """Hash-partition by ``key``. Large buckets span many files, so parallelism isn't capped."""
        return cls(name, pmod(xxhash64(key), lit(buckets)).cast("string"))


class PartitionedTable(_ParquetDirectory):
    """A table that is updated by overwriting only the affected partitions.

    Spark overwrites a partition by deleting its directory and moving a new one in. A crash between
    the two steps would lose the unchanged rows. Updates to existing partitions are therefore
    staged in full under ``_pending``, which readers ignore, and then copied into the table.
    A failure during staging leaves the table unchanged; after a later failure, the next ``open``
    completes the update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        super().__init__(spark, path, schema)
        self._partition = partitioning.name
        self._partition_value = partitioning.value
        self._pending = self._folder / "_pending"
        self._seeding = ProgressMarker(self._folder / "_seeding")

    def open(self) -> Self:
        """Create the table if it does not exist, and complete any interrupted update."""
        self._make_folder_split_by(self._partition)
        for name in self._pending.child_names():
            self._publish(self._pending / name)
        return self

    def adopt(self, derived: Collection[str] = ()) -> Self:
        """Like ``open``, but migrate a table that has the same columns in a different layout.

        Any ``derived`` columns are allowed and dropped. The rows are first backed up to a sibling
        directory, so the next run can resume from the backup if this one is interrupted.
        """
        parent, _, name = self._folder.qualified_path().rpartition("/")
        backup_root = Location(self.spark, join_path(parent, f"_{name}.adopting"))
        for backup_name in backup_root.child_names():
            if ProgressMarker(backup_root / backup_name / "mark").is_unfinished():
                self._refile(backup_root / backup_name)
        if self._unsplit_parts(self._partition):
            self._folder.require_only_output("parquet")
            stored = self.spark.read.parquet(self.path)
            if set(stored.columns) - set(derived) != set(self.schema.names):
                raise LayoutError(
                    f"{self.path} holds a table with the columns {stored.columns}."
                )
            backup_dir = backup_root.new_work_folder("copy")
            conform(stored, self.schema).write.parquet((backup_dir / "rows").path)
            self._refile(backup_dir)
            backup_dir.remove()
        return self.open()

    def _refile(self, copy: Location) -> None:
        with ProgressMarker(copy / "mark").in_progress():
            self.overwrite(Table(self.spark, (copy / "rows").path, self.schema).read())

    def is_new(self) -> bool:
        """Return whether the table has no partitions or its initial load was interrupted."""
        return not self.partitions() or self._seeding.is_unfinished()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. Call again after a write."""
        existing = self.partitions()
        selected = sorted(
            existing if partitions is None else existing.intersection(partitions)
        )
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._partition_path, selected)
        )

    def partitions(self) -> set[str]:
        """Return the table's existing partition values."""
        return self._partitions_in(self._folder)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0] for row in rows.select(self._partition_value).distinct().collect()
        }

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table. ``rows`` must not be derived from this table."""
        self._folder.require_only_output("parquet")
        self._writer(self._filed(rows), "static").parquet(self.path)

    def seed(self, rows: DataFrame) -> Self:
        """Initialize a new table with ``rows``. An initialized table is left unchanged."""
        if self.is_new():
            with self._seeding.in_progress():
                self._writer(self._filed(rows), "dynamic").parquet(self.path)
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not idempotent, so use only where duplicates are harmless."""
        self._filed(rows).write.mode("append").partitionBy(self._partition).parquet(
            self.path
        )

    def replace_partitions(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from this table."""
        if not partitions:
            return
        if self.partitions().isdisjoint(partitions):
            self._writer(self._filed(rows), "dynamic").parquet(self.path)
            return
        staging_dir = self._pending.new_work_folder("change")
        try:
            self._writer(self._filed(rows), "static").parquet(
                (staging_dir / "rows").path
            )
        except Exception:
            staging_dir.remove()
            raise
        _note_unpublished(staging_dir, partitions)
        self._publish(staging_dir)
        staging_dir.remove()

    def merge(self, rows: DataFrame, key: str) -> None:
        """Upsert ``rows`` by ``key``, which must determine the partition.
        Intended for small tables; ``rows`` is evaluated several times."""
        rows = conform(rows, self.schema)
        partitions = self.partitions_of(rows)
        self.replace_partitions(
            partitions, upsert_by_key(self.read(partitions), rows, key)
        )

    def _publish(self, staging_dir: Location) -> None:
        partitions = _get_pending_partitions(staging_dir)
        if not partitions:
            return
        data_dir = staging_dir / "rows"
        reader = self.spark.read.schema(
            extend_schema(self.schema, **{self._partition: STRING})
        )
        self._writer(reader.parquet(data_dir.path), "dynamic").parquet(self.path)
        empty_partitions = partitions - self._partitions_in(data_dir)
        for partition in empty_partitions & self.partitions():
            Table(self.spark, self._partition_path(partition), self.schema).clear()
        _note_unpublished(staging_dir, [])

    def _partition_path(self, partition: str) -> str:
        return join_path(self.path, f"{self._partition}={partition}")

    def _partitions_in(self, folder: Location) -> set[str]:
        prefix = f"{self._partition}="
        return {
            name.removeprefix(prefix)
            for name in folder.child_names()
            if name.startswith(prefix)
        }

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance to avoid small files and skewed tasks."""
        df = conform(rows, self.schema).withColumn(
            self._partition, self._partition_value
        )
        return df.hint("rebalance", self._partition)

    def _writer(self, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(self._partition)
        )


def _note_unpublished(staging_dir: Location, partitions: Collection[str]) -> None:
    (staging_dir / "unpublished.json").write_text(json.dumps(sorted(partitions)))


def _get_pending_partitions(staging_dir: Location) -> set[str]:
    """Return unpublished partitions, or an empty set if the manifest is missing or incomplete."""
    manifest = staging_dir / "unpublished.json"
    try:
        return set(json.loads(manifest.read_text())) if manifest.exists() else set()
    except json.JSONDecodeError:
        return set()
