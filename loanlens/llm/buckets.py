"""LSH banding: hash signatures into buckets and find those shared by at least two texts.

Buckets far outnumber texts, and nearly all are singletons. They are shuffled as a few packed
arrays per task, and only shared buckets are expanded into rows.

Each text is identified by its key, a 64-bit hash. Key or bucket collisions cause unnecessary
comparisons, which cost time but do not affect correctness.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    collect_set,
    lit,
    shiftright,
)

from loanlens.llm.arrays import KeyIndex, Ragged, mix_bits, random_uint64, run_offsets
from loanlens.operators.frames import get_shuffle_partitions

# Number of bucket memberships a task sorts at a time, on either side of the shuffle.
_MAX_BUFFERED_MEMBERSHIPS = 1 << 19

# The upper 32 bits of a bucket ID determine its shard, so only the lower 32 bits are sent.
_MEMBERSHIP_DTYPE = np.dtype([("bucket", "<u4"), ("key", "<i8"), ("bits", "<u8")])

# Buckets with more entries than this are hot: their members skip the Hamming distance check.
_BATCH_HOT_BUCKET_SIZE = 4
_SHARD_HOT_BUCKET_SIZE = 64


class Sketches(NamedTuple):
    """The key, row of buckets and ``signature_bits`` (0 if unknown) of each text in a batch."""

    keys: np.ndarray
    buckets: np.ndarray
    bits: np.ndarray


# Computes the sketches of a record batch, yielding them in chunks.
Sketcher = Callable[[pa.RecordBatch], Iterator[Sketches]]


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal bands and hash each band to a bucket."""
    multipliers = random_uint64(signatures.shape[1], seed=1).reshape(
        num_bands, -1
    ) | np.uint64(1)
    bands = signatures.reshape(-1, *multipliers.shape).astype(np.uint64, copy=False)
    return mix_bits(np.einsum("tbr,br->tb", bands, multipliers))


def signature_bits(signatures: np.ndarray) -> np.ndarray:
    """Pack one bit from each of up to 64 signature values (b-bit MinHash; Li and König, 2010).

    For sets with Jaccard similarity s, each bit differs with probability (1 - s) / 2.
    """
    positions = np.arange(min(signatures.shape[1], 64), dtype=np.uint8)
    bits = np.zeros((len(signatures), 64), bool)
    bits[:, : len(positions)] = signatures[:, : len(positions)] >> positions % 16 & 1
    return np.packbits(bits).view(np.uint64)


def max_hamming_distance(similarity_pct: int, miss_rate: float = 1e-4) -> int:
    """Return the ``signature_bits`` distance threshold for this similarity and ``miss_rate``."""
    p = (100 - similarity_pct) / 200
    binomial_pmf = [math.comb(64, n) * p**n * (1 - p) ** (64 - n) for n in range(65)]
    return int(np.searchsorted(np.cumsum(binomial_pmf), 1 - miss_rate))


def _buffer_sketches(
    sketch: Sketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sketches]:
    buffer, size = [], 0
    for batch in batches:
        for sketches in sketch(batch):
            buffer.append(sketches)
            if (size := size + sketches.buckets.size) >= _MAX_BUFFERED_MEMBERSHIPS:
                yield Sketches(*map(np.concatenate, zip(*buffer)))
                buffer, size = [], 0
    if size:
        yield Sketches(*map(np.concatenate, zip(*buffer)))


def _pack_by_shard(
    buckets: np.ndarray, keys: np.ndarray, bits: np.ndarray, salt: int, shards: int
) -> pa.RecordBatch:
    """Pack memberships into one row per home shard, offsetting the destination by ``salt``."""
    memberships = np.empty(len(keys), _MEMBERSHIP_DTYPE)
    memberships["bucket"], memberships["key"], memberships["bits"] = buckets, keys, bits
    offsets = run_offsets(buckets >> 32)
    home_shards = buckets[offsets[:-1]] >> 32
    buffers = map(
        pa.py_buffer,
        [(offsets * _MEMBERSHIP_DTYPE.itemsize).astype(np.int32), memberships],
    )
    packed = pa.Array.from_buffers(pa.binary(), len(home_shards), [None, *buffers])
    return pa.record_batch(
        {"shard": (home_shards + salt) % shards, "home": home_shards, "packed": packed}
    )


def _route_to_shards(
    sketch: Sketcher, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route the members of each bucket to its home shard, salting hot buckets to limit skew.

    A bucket that is hot within a batch sends one member to its home shard and all members to a
    shard salted per batch, so even large buckets add few entries to the home shard. Duplicate texts
    are sent once, plus an extra entry in their first bucket, which is flagged by an odd bucket ID.
    """
    for keys, hashes, bits in _buffer_sketches(sketch, batches):
        _, indices, key_counts = np.unique(keys, return_index=True, return_counts=True)
        hashes = hashes[indices].view(np.int64)
        buckets = ((hashes >> 32) + (1 << 31)) * shards & -(
            1 << 32
        ) | hashes & 0xFFFFFFFE
        buckets[:, 0] |= 1
        indices = np.concatenate(
            [np.repeat(indices, buckets.shape[1]), indices[key_counts > 1]]
        )
        buckets = np.concatenate([buckets.ravel(), buckets[key_counts > 1, 0]])
        order = np.argsort(buckets)
        buckets, indices = buckets[order], indices[order]
        runs = Ragged(buckets, run_offsets(buckets))
        is_hot = np.repeat(runs.sizes > _BATCH_HOT_BUCKET_SIZE, runs.sizes)
        columns = (buckets, keys[indices], bits[indices] * ~is_hot)
        is_unsalted = ~is_hot
        is_unsalted[runs.starts] = True
        yield _pack_by_shard(*(col[is_unsalted] for col in columns), 0, shards)
        yield _pack_by_shard(
            *(col[is_hot] for col in columns), int(keys.sum()) % shards, shards
        )


def _has_candidate_match(
    buckets: np.ndarray, entries: np.ndarray, tolerance: int
) -> np.ndarray:
    """Flag the sorted entries whose bucket has another key within Hamming distance ``tolerance``.

    In hot buckets, or those with unknown signature bits, any other key counts as a match.
    """
    keys = Ragged(entries["key"], run_offsets(buckets))
    bits = entries["bits"]
    skip_check = (keys.sizes > _SHARD_HOT_BUCKET_SIZE) | (keys.sum(bits == 0) > 0)
    has_multiple_keys = keys.without_runs().sizes > 1
    has_match = np.repeat(skip_check & has_multiple_keys, keys.sizes)
    bucket_ends = np.repeat(keys.offsets[1:], keys.sizes)
    indices = np.flatnonzero(np.repeat(~skip_check & has_multiple_keys, keys.sizes))
    for offset in range(1, _SHARD_HOT_BUCKET_SIZE):
        indices = indices[indices + offset < bucket_ends[indices]]
        is_similar = (
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= tolerance
        )
        matches = indices[
            is_similar & (keys.values[indices] != keys.values[indices + offset])
        ]
        has_match[matches] = has_match[matches + offset] = True
    return has_match


def _filter_shared_buckets(tolerance: int, shard_table: pa.Table) -> pa.Table:
    packed = shard_table["packed"].to_pylist()
    entries = np.frombuffer(b"".join(packed), _MEMBERSHIP_DTYPE)
    # Sorting integers is much faster than sorting records, and finds the few records worth sorting.
    low_bits = np.sort(entries["bucket"])
    duplicate_index = KeyIndex(
        np.unique(low_bits[1:][low_bits[1:] == low_bits[:-1]]).astype(np.uint64)
    )
    indices, _ = duplicate_index.find(entries["bucket"].astype(np.uint64))
    counts = [len(payload) // _MEMBERSHIP_DTYPE.itemsize for payload in packed]
    buckets = (
        np.repeat(shard_table["home"].to_numpy(), counts)[indices] << 32
        | entries["bucket"][indices]
    )
    order = np.lexsort((entries["key"][indices], buckets))
    buckets = buckets[order]
    entries = entries[indices[order]]
    is_duplicate = (np.diff(buckets, prepend=-1) == 0) & (
        np.diff(entries["key"], prepend=0) == 0
    )
    is_shared = _has_candidate_match(buckets, entries, tolerance)
    result = pa.table(
        {"bucket": pa.array(buckets, mask=~is_shared), "key": entries["key"].copy()}
    )
    return result.filter(
        np.where(is_shared, ~is_duplicate, is_duplicate & (buckets % 2 == 1))
    )


def find_shared_buckets(
    df: DataFrame, sketch: Sketcher, num_memberships: float, tolerance: int = 64
) -> DataFrame:
    """Return each ``key`` that shares buckets with other keys, along with those ``buckets``.

    Random collisions grow quadratically with corpus size, so pairs whose signature bits differ in
    more than ``tolerance`` positions may be pruned. A duplicate key is returned even if it shares
    no buckets.

    ``num_memberships`` estimates how many buckets ``sketch`` yields for all of ``df`` and is only
    used to size tasks. The first column of ``df`` must uniquely identify each distinct row.
    """
    shards = max(
        math.ceil(num_memberships / _MAX_BUFFERED_MEMBERSHIPS),
        4 * get_shuffle_partitions(df),
    )
    return (
        # Sort for determinism: a task retried after executor loss must emit the same payloads.
        df.sortWithinPartitions(df.columns[0])
        .mapInArrow(
            partial(_route_to_shards, sketch, shards),
            "shard long, home long, packed binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda table: _filter_shared_buckets(tolerance, table),
            "bucket long, key long",
        )
        .repartition("key")
        .groupBy("key")
        .agg(collect_set("bucket").alias("buckets"))
    )


class KeyBitmapFilter:
    """A size-bounded bitmap filter over a table's keys, with no false negatives.

    Prefiltering a join avoids most of its shuffle. False positives grow with the number of keys.
    """

    _MOST_BITS = 27

    def __init__(self, keys_df: DataFrame):
        self._mask = (1 << min(keys_df.count().bit_length() + 6, self._MOST_BITS)) - 1
        bit_index = F.col("key").bitwiseAND(self._mask)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        word_indices, bits = (
            keys_df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit)).toArrow().columns
        )
        self._words = np.zeros((self._mask >> 6) + 1, np.int64)
        self._words[word_indices.to_numpy()] = bits.to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self._words[(keys & self._mask) >> 6] >> (keys & 63) & 1 == 1

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` passes the filter."""

        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.passes(keys.to_numpy()))

        return df.where(arrow_udf(might_contain, "boolean")("key"))
