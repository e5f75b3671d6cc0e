"""Joins structured so that adaptive query execution (AQE) can split a hot key across tasks.

AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
relies on its partitioning. It never splits the null-supplying side of an outer join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    shiftright,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SCREEN_WORDS = 2**20


def _hide_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the keys with equivalent expressions so Spark cannot reuse their partitioning."""
    return df.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with one row per key.

    A table just grouped by the join key would normally reuse its partitioning. Here it gets its
    own shuffle, whose runtime size also determines whether it is broadcast.
    """
    keys = [key] if isinstance(key, str) else key
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup, keys), keys, how), keys
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, row_keys: DataFrame
) -> DataFrame:
    """Left join two DataFrames that may have hot keys on either side.

    ``right`` is padded with a null row for each missing key, so an inner join can be used.
    ``row_keys`` is any table that contains all the keys of ``left`` and is cheap to read.
    """
    right = right.where(isnotnull(key))
    missing_keys = (
        row_keys.select(key, lit(False).alias("_is_known"))
        .unionByName(right.select(key, lit(True).alias("_is_known")))
        .groupBy(key)
        .agg(bool_or("_is_known").alias("_is_known"))
        .where(~col("_is_known"))
        .select(key)
    )
    padded = right.unionByName(
        missing_keys, allowMissingColumns=True
    ).withColumnRenamed(key, "_key")
    return left.join(padded, col(key).eqNullSafe(col("_key"))).drop("_key")


def _split_by_bloom_filter(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows whose key may be in ``right`` and rows whose key definitely is not.

    Each key of ``right`` sets two bits in a broadcast Bloom filter, so ``left`` is not shuffled.
    A fuller filter leaves more false positives for an exact join to resolve.
    """
    key_hash = xxhash64(key)

    def get_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = key_hash.bitwiseAND(_SCREEN_WORDS - 1)
    mask = get_bit_mask(32).bitwiseOR(get_bit_mask(48))
    bloom_filter = broadcast(
        right.groupBy(word_index.alias("_word")).agg(
            coalesce(bit_or(mask), lit(0)).alias("_bits")
        )
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return left.join(bloom_filter, may_match, "left_semi"), left.join(
        bloom_filter, may_match, "left_anti"
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return lookup_join(left, right.select(key).distinct(), key, "left_semi").select(
        left.columns
    )


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key."""
    unchanged = lookup_join(target, updates.select(key).distinct(), key, "left_anti")
    return unchanged.select(target.columns).unionByName(updates.select(target.columns))


def semi_join_batch(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply ``semi_join`` to a large table, shuffling only the rows that pass a Bloom filter.

    ``batch`` is read twice, and its key must have the same type as the table's.
    """
    candidates, _ = _split_by_bloom_filter(df, batch, key)
    return semi_join(candidates, batch, key)


def upsert_batch(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply ``upsert_by_key`` to a large table, reading it twice to avoid a full shuffle.

    ``batch`` is read three times, and its key must have the same type as the table's.
    """
    candidates, unchanged = _split_by_bloom_filter(target, batch, key)
    return unchanged.unionByName(upsert_by_key(candidates, batch, key))
