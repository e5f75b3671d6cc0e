"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). As with
MinHash, two sketches match in each coordinate with probability equal to the Jaccard similarity,
and the number of matches obeys Chernoff bounds. However, computing t coordinates for a set of n
shingles takes O(t log t + n) hashes instead of t * n.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, size, xxhash64

from loanlens.llm.arrays import (
    Ragged,
    matrix_to_list_array,
    mix_bits,
    random_uint64,
    concat_ranges,
)
from loanlens.llm.buckets import (
    KeyBitmapFilter,
    Sketches,
    band_buckets,
    find_shared_buckets,
)
from loanlens.llm.corpus import deduplicate_by_key, materialize
from loanlens.llm.linking import find_duplicates, link_texts
from loanlens.llm.similarity import Similarity, WordSimilarity
from loanlens.llm.texts import map_texts, text_digest

_EMPTY_BIN = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(40)
_VALUE_MASK = np.uint64(2**40 - 1)


def fast_sketches(sets: Ragged, bins: int) -> np.ndarray:
    """Compute a sketch with ``bins`` coordinates for each set of hashes.

    Each round hashes every element to a bin and a random value, and a bin keeps the minimum value
    from the earliest round that hit it. The first ``bins`` rounds pick bins at random. Round
    ``bins + j`` assigns all elements to bin j, so a non-empty set fills every bin. A set stops
    early once all its bins are filled, since later rounds can't change its sketch.
    """
    sketches = np.full((len(sets), bins), _EMPTY_BIN)
    salts = random_uint64(2 * bins)
    rounds_done = np.zeros(len(sets), np.int64)
    active = np.flatnonzero(sets.sizes)
    while len(active):
        sizes = sets.sizes[active]
        # Batch several rounds per iteration for small sets.
        num_rounds = np.minimum(-(-2 * bins // sizes), 2 * bins - rounds_done[active])
        rows = np.repeat(active, num_rounds)
        row_sizes = np.repeat(sizes, num_rounds)
        rounds = np.repeat(concat_ranges(rounds_done[active], num_rounds), row_sizes)
        hashes = mix_bits(
            sets.values[concat_ranges(sets.starts[rows], row_sizes)] ^ salts[rounds]
        )
        random_bins = (hashes >> _VALUE_BITS).view(np.int64) * bins >> 64 - int(
            _VALUE_BITS
        )
        flat_indices = np.repeat(rows * bins, row_sizes) + np.where(
            rounds < bins, random_bins, rounds - bins
        )
        values = rounds.view(np.uint64) << _VALUE_BITS | hashes & _VALUE_MASK
        np.minimum.at(sketches.reshape(-1), flat_indices, values)
        rounds_done[active] += num_rounds
        active = active[sketches[active].max(axis=1) == _EMPTY_BIN]
    return sketches


def _compute_sketches(
    similarity: Similarity, bands: int, band_size: int, texts: pa.Array
) -> pa.Array:
    sets = similarity.hashes(texts).distinct()
    buckets = matrix_to_list_array(
        band_buckets(fast_sketches(sets, bands * band_size), bands)
    )
    return pa.StructArray.from_arrays([sets.sizes, buckets], ["n_shingles", "buckets"])


def _unpack_sketches(sketches: pa.RecordBatch) -> Iterator[Sketches]:
    """Unpack a batch with zeroed filter bits, as unrelated documents rarely share word shingles."""
    keys = sketches["key"].to_numpy()
    buckets = sketches["buckets"].flatten().to_numpy()
    yield Sketches(keys, buckets.reshape(len(keys), -1), np.zeros(len(keys), np.uint64))


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 64,
    band_size: int = 6,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) into connected components, linking pairs whose word shingles
    have a Jaccard similarity of at least ``min_percent`` percent.

    Returns one row per document: doc_id, n_shingles, component_id (the component's smallest doc_id)
    and kept (doc_id equals component_id). There are no false positives. A pair with similarity s
    shares no bucket with probability about (1 - s^band_size)^bands, by default 4e-6 at the threshold.

    Null or blank texts have no shingles and never match. Rows with a null doc_id are dropped, and
    the rest are deduplicated by doc_id, keeping the first text. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    similarity = WordSimilarity(shingle_words, min_percent)
    sketch = map_texts(
        partial(_compute_sketches, similarity, bands, band_size),
        "n_shingles long, buckets array<long>",
        "text",
    )
    texts = docs.select("doc_id", xxhash64("text").alias("key"), "text")
    sketched = texts.select(
        "doc_id", "key", text_digest("text"), sketch.alias("sketch")
    )
    sketches = materialize(
        sketched.select("doc_id", "key", "digest", "sketch.*"), "sketches"
    )
    non_empty = sketches.where("n_shingles > 0")
    shared_buckets = find_shared_buckets(
        non_empty.select("key", "buckets"), _unpack_sketches, sketches.count() * bands
    )
    shared_buckets = materialize(shared_buckets.where(size("buckets") > 0), "buckets")
    candidates = (
        KeyBitmapFilter(shared_buckets)
        .sift(texts)
        .withColumn("digest", text_digest("text"))
    )
    duplicates = find_duplicates(
        non_empty, link_texts(candidates, shared_buckets, similarity), col("doc_id")
    )
    return sketches.join(duplicates.select("doc_id", "first"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("first", "doc_id").alias("component_id"),
        isnull("first").alias("kept"),
    )
