"""Merge-on-read tables whose upsert cost scales with batch size rather than table size."""

import math
from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.filesystem import Journal, Location, join_path
from loanlens.functions.clock import utc_date
from loanlens.operators.frames import empty_dataframe
from loanlens.operators.joins import semi_join, lookup_join, upsert_by_key
from loanlens.sinks.tables import BatchTable, PartitionedTable, Partitioning

# Target number of rows per bucket. The bucket count is clamped to the bounds below.
BUCKET_ROWS_SETTING = "spark.loanlens.bucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 16, 16_384

# Number of uncompacted change batches that triggers automatic compaction.
MOST_CHANGES = 200


def _journal(spark: SparkSession, path: str) -> Journal:
    return Journal(Location(spark, join_path(path, "_journal")))


class KeyedTable:
    """A merge-on-read table in which each batch replaces all stored rows with a matching ``key``.

    The base table is partitioned by a hash of the key, or by the UTC date of the ``day_of`` column,
    which must never change for a key. Each batch is written once to a directory under ``_changes``
    and becomes visible when committed to the journal. Reads resolve each key to its latest batch.
    Other Parquet readers see only the base table, into which ``compact`` merges the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        day_of: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._key, self._day_of = key, day_of
        self._journal = _journal(spark, self.path)
        self._changes = BatchTable(spark, join_path(self.path, "_changes"), schema)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the keyed table at ``path``, or return None if there isn't one."""
        if (state := _journal(spark, path).latest()) is None:
            return None
        return cls(
            spark,
            path,
            StructType.fromJson(state["schema"]),
            state["key"],
            state["day_of"],
        )

    def open(self) -> Self:
        """Open the table, completing any interrupted compaction."""
        if not self.is_new():
            self._base(self._journal.latest()["buckets"]).open()
        return self

    def is_new(self) -> bool:
        """Return whether the initial load has not yet run or was interrupted."""
        return self._journal.latest() is None

    @property
    def label(self) -> str | None:
        """The latest writer-supplied label, such as the data's as-of date."""
        return self._journal.latest()["label"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. Call again after a write."""
        if (state := self._journal.latest()) is None:
            return empty_dataframe(self.spark, self.schema)
        base_df = self._base(state["buckets"]).read(partitions)
        if not state["changes"]:
            return base_df
        changes_df = self._changes.read_numbered(before_batch=state["changes"])
        if partitions is not None:
            changes_df = changes_df.where(
                self._partitioning(state["buckets"]).value.isin(*partitions)
            )
        if state["changes"] > 1:
            latest_batch_df = changes_df.groupBy(self._key).agg(
                F.max("batch").alias("batch")
            )
            changes_df = lookup_join(
                changes_df, latest_batch_df, [self._key, "batch"], "left_semi"
            )
        return upsert_by_key(base_df, changes_df, self._key)

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, reading only their buckets."""
        if (state := self._journal.latest()) is None:
            return empty_dataframe(self.spark, self.schema)
        buckets = (
            self._base(state["buckets"]).partitions_of(keys_df)
            if state["buckets"]
            else None
        )
        return semi_join(self.read(buckets), keys_df, self._key)

    def seed(
        self, df: DataFrame, sized_like: DataFrame, label: str | None = None
    ) -> Self:
        """Initialise a new table with ``df``. An existing table is left unchanged.

        ``sized_like`` determines the bucket count. It should be cheap to count and have roughly
        as many rows as ``df``.
        """
        if self.is_new():
            buckets = self._buckets_for(sized_like)
            self._base(buckets).open().overwrite(df)
            metadata = {
                "schema": self.schema.jsonValue(),
                "key": self._key,
                "day_of": self._day_of,
            }
            self._journal.append(
                metadata | {"buckets": buckets, "changes": 0, "label": label}
            )
        return self

    def merge(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert ``df`` and update ``label``. Keys must not be null.

        ``df`` may be derived from this table. It is evaluated twice if the table is new.
        """
        if (state := self._journal.latest()) is None:
            self.seed(df, df, label)
            return
        self._changes.write_batch(df, state["changes"])
        self._update(changes=state["changes"] + 1, label=label or state["label"])
        if state["changes"] + 1 >= MOST_CHANGES:
            self.compact()

    def compact(self) -> None:
        """Rewrite changed partitions, or rebucket the whole table if it needs more buckets."""
        if (state := self._journal.latest()) is None or not state["changes"]:
            return
        base_table, buckets = self._base(state["buckets"]), state["buckets"]
        changes_df = self._changes.read(before_batch=state["changes"])
        target_buckets = self._buckets_for(base_table.read().unionByName(changes_df))
        if target_buckets and target_buckets >= 2 * (buckets or 0):
            # Disable bucket pruning: a key could be in any bucket until rebucketing completes.
            self._update(buckets=None)
            buckets, merged_df = target_buckets, self.read()
            partitions = base_table.partitions() | {
                str(bucket) for bucket in range(buckets)
            }
        else:
            partitions = base_table.partitions_of(changes_df)
            merged_df = self.read(partitions)
        self._base(buckets).replace_partitions(partitions, merged_df)
        self._update(buckets=buckets, changes=0)

    def _update(self, **updates) -> None:
        self._journal.append(self._journal.latest() | updates)

    def _buckets_for(self, df: DataFrame) -> int | None:
        if self._day_of:
            return None
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        return min(
            max(math.ceil(df.count() / rows_per_bucket), FEWEST_BUCKETS), MOST_BUCKETS
        )

    def _partitioning(self, buckets: int | None) -> Partitioning:
        if self._day_of:
            return Partitioning.by_day("day", utc_date(self._day_of))
        return Partitioning.by_hash("bucket", self._key, buckets or 1)

    def _base(self, buckets: int | None) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, self.schema, self._partitioning(buckets)
        )
