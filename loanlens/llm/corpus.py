"""Corpus table readers and DataFrame helpers shared by all operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from loanlens.functions.columns import first_row
from loanlens.scratch import stage
from loanlens.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BROADCAST_BYTES = 64 << 20

_STEP_SETTINGS = {
    # By default Spark keeps shuffle files until garbage collection, so a multi-step job would
    # need enough disk space for the shuffle files of all its steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Small text batches allow buffer reuse in the JVM and Python, and limit Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables. Only the tables that are accessed need to exist."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    @property
    def documents(self) -> DataFrame:
        """Text documents (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary 0/1 labels for a subset of the documents (doc_id, quality, toxic)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from the training data (item_id, text)."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors (vec_id, embedding)."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Web pages (page_id, url, html)."""
        return self._read("pages")


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, keeping one row per key.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the first row
    ordered by ``columns`` (nulls last) is kept. In the common case of no duplicates, only the
    keys are shuffled.
    """
    df = df.select(key, *columns).where(isnotnull(key))
    if df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return df
    deduplicated_df = df.groupBy(key).agg(first_row(*columns).alias("row"))
    return deduplicated_df.select(key, *[f"row.{name}" for name in columns])


@contextmanager
def as_one_step(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark configuration for the writes in one step of a corpus job."""
    previous_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and write it to shared storage so that it survives executor loss."""
    with as_one_step(df.sparkSession):
        return stage(df, label)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Broadcast a materialized DataFrame if its estimated size is at most ``BROADCAST_BYTES``.

    This avoids shuffling the corpus in a join. Larger tables fall back to a shuffle join.
    """
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return broadcast(df) if (total_bytes or 0) <= BROADCAST_BYTES else df
