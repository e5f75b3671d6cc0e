"""Remove exact and near-duplicate lines across a corpus.

MinHash signatures are computed over each line's character shingles. LSH banding generates
candidates, exact Jaccard similarity verifies them, and a distributed union-find groups them into
connected components. The first line of each component is kept. The corpus is scanned four times:
to count lines, compute signatures, fetch candidates and remove duplicates.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    isnotnull,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    zeroifnull,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from loanlens.functions.columns import bind_once
from loanlens.llm.arrays import Ragged, random_uint64, concat_ranges
from loanlens.llm.buckets import (
    KeyBitmapFilter,
    Sketches,
    band_buckets,
    max_hamming_distance,
    find_shared_buckets,
    signature_bits,
)
from loanlens.llm.corpus import broadcast_if_small, deduplicate_by_key, materialize
from loanlens.llm.linking import find_duplicates, link_texts
from loanlens.llm.similarity import CharacterSimilarity
from loanlens.llm.texts import null_to_empty, chunk_slices

_EMPTY_BIN = np.uint32(2**32 - 1)


class MinHash:
    """One-permutation MinHash with optimal densification (Shrivastava, 2017).

    A set's hashed elements are assigned to ``size`` bins, and each bin keeps its minimum. An empty
    bin copies the first non-empty bin in its own random probe order. Two signatures match at a
    given position with probability equal to the Jaccard similarity, using one hash per element.
    """

    def __init__(self, size: int):
        self._size = size
        self._donors = np.argsort(
            random_uint64(size * size).reshape(size, size), axis=0
        )

    def __call__(self, sets: Ragged) -> np.ndarray:
        hashes = sets.values.astype(np.uint32, copy=False)
        flat_indices = np.repeat(np.arange(len(sets)) * self._size, sets.sizes)
        flat_indices += (hashes >> 16) * self._size >> 16
        minima = np.full(len(sets) * self._size, _EMPTY_BIN)
        np.minimum.at(minima, flat_indices, hashes)
        signatures = minima.copy()
        empty_indices = np.flatnonzero(minima == _EMPTY_BIN)
        bins = empty_indices % self._size
        for probe_bins in self._donors:
            if not len(empty_indices):
                break
            signatures[empty_indices] = probed = minima[
                empty_indices - bins + probe_bins[bins]
            ]
            empty_indices = empty_indices[probed == _EMPTY_BIN]
            bins = bins[probed == _EMPTY_BIN]
        return signatures.reshape(-1, self._size)


class _Lines:
    """Non-blank lines from a batch of documents, stripped of surrounding whitespace."""

    def __init__(self, docs: pa.RecordBatch):
        doc_lines = [
            text.split(b"\n") for text in docs["text"].cast(pa.binary()).to_pylist()
        ]
        line_counts = np.array(list(map(len, doc_lines)))
        stripped = np.array(
            [line.strip() for lines in doc_lines for line in lines], object
        )
        is_non_blank = stripped.astype(bool)
        self._lines = stripped[is_non_blank]
        self._doc_ids = np.repeat(docs["doc_id"].to_numpy(), line_counts)[is_non_blank]
        self._numbers = concat_ranges(0, line_counts).astype(np.int32)[is_non_blank]
        self.keys = np.fromiter(map(xxh3_64_intdigest, self._lines), np.uint64).view(
            np.int64
        )

    def texts(self) -> pa.Array:
        return pa.array(self._lines, pa.binary()).view(pa.string())

    def fetch(
        self, wanted: KeyBitmapFilter, with_text: KeyBitmapFilter
    ) -> pa.RecordBatch:
        mask = wanted.passes(self.keys)
        lines, keys = self._lines[mask], self.keys[mask]
        return pa.record_batch(
            {
                "doc_id": self._doc_ids[mask],
                "line_no": self._numbers[mask],
                "key": keys,
                "digest": pa.array(
                    [sha256(line).digest()[:16] for line in lines], pa.binary()
                ),
                "text": pa.array(lines, pa.binary(), ~with_text.passes(keys)).view(
                    pa.string()
                ),
            }
        )


def _lines(docs: pa.RecordBatch) -> Iterator[_Lines]:
    return (_Lines(docs[chunk_slice]) for chunk_slice in chunk_slices(docs["text"]))


def _fetch_lines(
    wanted: KeyBitmapFilter,
    with_text: KeyBitmapFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield lines matching ``wanted``. Lines with only exact duplicates need a digest but no text."""
    for batch in batches:
        yield pa.concat_batches(
            [lines.fetch(wanted, with_text) for lines in _lines(batch)]
        )


def _find_duplicate_lines(
    docs: DataFrame, similarity: CharacterSimilarity, bands: int, band_size: int
) -> DataFrame:
    """Return the (doc_id, line_no) of every line except the first in each component."""
    minhash = MinHash(bands * band_size)

    def compute_sketches(batch: pa.RecordBatch) -> Iterator[Sketches]:
        for lines in _lines(batch):
            signatures = minhash(similarity.hashes(lines.texts(), np.uint32))
            yield Sketches(
                lines.keys, band_buckets(signatures, bands), signature_bits(signatures)
            )

    docs = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    n_memberships = _count_lines(docs) * bands
    max_distance = max_hamming_distance(similarity.percent)
    candidates = materialize(
        find_shared_buckets(docs, compute_sketches, n_memberships, max_distance),
        "buckets",
    )
    near_candidates = candidates.where(F.size("buckets") > 0)
    fetched = docs.mapInArrow(
        partial(
            _fetch_lines, KeyBitmapFilter(candidates), KeyBitmapFilter(near_candidates)
        ),
        "doc_id long, line_no int, key long, digest binary, text string",
    )
    lines = materialize(fetched, "lines")
    components = link_texts(lines.where(isnotnull("text")), near_candidates, similarity)
    return find_duplicates(lines, components, struct("doc_id", "line_no"))


def _count_lines(docs: DataFrame) -> int:
    """Count all lines. Lines per document vary too much by source to bound task memory by estimate."""
    without_newlines = replace("text", lit("\n"))
    return (
        docs.agg(
            F.sum(octet_length("text") - octet_length(without_newlines) + 1)
        ).first()[0]
        or 0
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the sorted ``line_numbers`` and return the remaining text and the original line count."""
    n_lines = zeroifnull(array_size(lines))
    lower_bounds = array_prepend(line_numbers, -1)
    upper_bounds = array_append(line_numbers, n_lines)
    remaining = flatten(
        zip_with(
            lower_bounds, upper_bounds, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
    )
    return struct(array_join(remaining, "\n").alias("text"), n_lines.alias("n_lines"))


def dedup_lines(
    docs: DataFrame,
    *,
    shingle_chars: int = 5,
    min_percent: int = 80,
    bands: int = 20,
    band_size: int = 6,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Deduplicate similar lines in ``docs``, keeping each cluster's first by doc_id and line number.

    Returns one row per document with doc_id, the remaining text, n_lines (before deduplication),
    n_removed and the ``carry`` columns. Lines are split on line feeds. Two lines match if their
    character shingles have a Jaccard similarity of at least ``min_percent``, ignoring ASCII case
    and surrounding whitespace. There are no false positives, and identical lines always match. A
    pair with similarity s becomes a candidate with probability about 1 - (1 - s^band_size)^bands:
    by default 0.997 at the threshold. Beyond a few billion lines, increase both ``bands`` and
    ``band_size`` to keep random bucket collisions rare.

    Blank lines are always kept, and a null text stays null with 0 lines. A document with every line
    removed gets an empty text. Rows with a null doc_id are dropped, and duplicate doc_ids are
    reduced to one row with the first text. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text", *carry)
    duplicates = materialize(
        _find_duplicate_lines(
            docs, CharacterSimilarity(shingle_chars, min_percent), bands, band_size
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("line_no")).alias("numbers")),
        "repeats",
    )
    duplicates = broadcast_if_small(duplicates, row_bytes=64 + 4 * F.size("numbers"))
    line_numbers = coalesce(duplicates["numbers"], array())
    cleaned = bind_once(
        split("text", "\n"), lambda lines: _remove_lines(lines, line_numbers)
    )
    return docs.join(duplicates, "doc_id", "left").select(
        "doc_id",
        inline(array(cleaned)),
        F.size(line_numbers).alias("n_removed"),
        *[docs[name] for name in carry],
    )
