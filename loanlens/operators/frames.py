"""Schema, union and partitioning helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return rows.select([col(field.name).cast(field.dataType) for field in schema])


def column_or_default(rows: DataFrame, name: str, default) -> Column:
    """Return the named column if it exists, otherwise ``default`` as a literal."""
    return col(name) if name in rows.columns else lit(default)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = rows.sparkSession.conf
    initial_count = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or conf.get("spark.sql.shuffle.partitions"))


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count, ahead of a row-expanding step.

    Adaptive query execution would otherwise coalesce partitions by their size before expansion.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan that already has at least one partition per core is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )
