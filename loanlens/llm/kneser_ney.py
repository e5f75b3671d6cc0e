"""Per-class interpolated Kneser-Ney character models, estimated from a table of n-gram counts.

Each n-gram is packed into an integer with ``SYMBOL_BITS`` bits per character, the last character in
the lowest bits. A right shift extracts its context and a bit mask extracts its backoff n-gram.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    shiftright,
    struct,
    try_divide,
)

from loanlens.llm.arrays import Ragged
from loanlens.llm.texts import code_points

SYMBOL_BITS = 9
MAX_ORDER = 63 // SYMBOL_BITS
DISCOUNT = 0.75
# N-gram counts up to this order are shared across classes.
SHARED_ORDER = 2

_SEPARATOR = ord(" ")


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from 16-bit code points to symbols.

    Letters are lowercased and non-alphanumeric characters map to the separator. Code points above
    Latin-1 wrap into 256 additional symbols, which keeps letters within an alphabet distinct.
    """
    characters = map(chr, range(1 << 16))
    codes = np.array(
        [ord(char.lower()[0]) if char.isalnum() else _SEPARATOR for char in characters]
    )
    return np.where(codes < 256, codes, 256 + codes % 256).astype(np.uint16)


def character_ngrams(texts: pa.Array, order: int, symbol_table: np.ndarray) -> Ragged:
    """Return the n-gram ending at each symbol.

    Texts are padded with a separator at both ends, and consecutive separators are collapsed.
    """
    codes = code_points(texts)
    boundaries = np.repeat(codes.offsets, 2)[1:-1]
    padded = Ragged(
        np.insert(symbol_table.take(codes.values, mode="clip"), boundaries, _SEPARATOR),
        codes.offsets + 2 * np.arange(len(texts) + 1),
    )
    collapsed = padded.where(
        (padded.values != _SEPARATOR) | (padded.lagged() != _SEPARATOR)
    )
    ngrams = np.zeros(len(collapsed.values), np.uint64)
    for lag in reversed(range(order)):
        ngrams <<= np.uint64(SYMBOL_BITS)
        ngrams |= collapsed.lagged(lag)
    return collapsed.holding(ngrams)


def _interpolated_probability(count: Column, backoff: Column) -> Column:
    """Interpolate the discounted n-gram estimate with the ``backoff`` probability.

    Window partitions stay small because each context has at most one row per symbol.
    """
    context_window = Window.partitionBy(shiftright("ngram", SYMBOL_BITS))
    total = F.sum(count).over(context_window)
    n_distinct = count_if(count > 0).over(context_window)
    discounted = greatest(count - DISCOUNT, lit(0.0))
    return coalesce(
        try_divide(discounted + DISCOUNT * n_distinct * backoff, total), backoff
    )


def _backoff_ngram(order: int) -> Column:
    return col("ngram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)


def continuation_counts(
    counts: DataFrame, classes: Sequence[str], order: int
) -> DataFrame:
    """Compute continuation counts for the backoff n-grams of length ``order - 1``."""
    is_shared = order - 1 <= SHARED_ORDER
    return counts.groupBy(_backoff_ngram(order).alias("ngram")).agg(
        *[count_if(lit(is_shared) | (col(name) > 0)).alias(name) for name in classes]
    )


def with_probabilities(
    counts: DataFrame, classes: Sequence[str], order: int
) -> DataFrame:
    """Add ``p_<class>``, the probability of each n-gram's last symbol given its context.

    ``counts`` has one row per ``ngram`` and one count column per class. Lower orders use
    continuation counts (the number of distinct preceding symbols). All classes share the
    lowest-order counts, so a sequence unseen in a class is scored by its characters alone.
    """
    if order == 0:
        return counts.withColumns(
            {f"p_{name}": lit(2.0**-SYMBOL_BITS) for name in classes}
        )
    continuations = continuation_counts(counts, classes, order)
    backoff = with_probabilities(continuations, classes, order - 1).select(
        col("ngram").alias("shortened"),
        struct(*[col(f"p_{name}").alias(name) for name in classes]).alias("backoff"),
    )
    joined = counts.withColumn("shortened", _backoff_ngram(order)).join(
        backoff, "shortened"
    )
    return joined.withColumns(
        {
            f"p_{name}": _interpolated_probability(col(name), col("backoff")[name])
            for name in classes
        }
    ).drop("shortened", "backoff")
