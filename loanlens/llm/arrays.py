"""Vectorised array utilities for use within Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Polynomial hash base: 2^64 divided by the golden ratio, an odd integer.
HASH_BASE = 0x9E3779B97F4A7C15

# Shifts and multipliers of the SplitMix64 and MurmurHash3 finalisers, keyed by item size in bytes.
_FINALISERS = {
    8: ((30, 27, 31), (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)),
    4: ((16, 13, 16), (0x85EBCA6B, 0xC2B2AE35)),
}


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finaliser to unsigned 32- or 64-bit integers."""
    (first_shift, *shifts), multipliers = _FINALISERS[values.itemsize]
    values = values ^ (values >> first_shift)
    for multiplier, shift in zip(multipliers, shifts):
        values *= multiplier
        values ^= values >> shift
    return values


def random_uint64(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines."""
    counters = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(HASH_BASE)
    return mix_bits(counters + mix_bits(np.array([seed], np.uint64)))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which is aligned with ``values``, within each row."""
        sums = np.zeros(len(self))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            terms, self.starts[is_nonempty], dtype=np.float64
        )
        return sums

    def lagged(self, lag: int = 1) -> np.ndarray:
        """Shift the values right by ``lag`` positions within each row, filling with 0."""
        shifted = np.roll(self.values, lag)
        shifted[concat_ranges(self.starts, np.minimum(self.sizes, lag))] = 0
        return shifted

    def without_runs(self) -> "Ragged":
        """Remove consecutive duplicates within each row."""
        is_run_start = self.values != np.roll(self.values, 1)
        is_run_start[self.starts[self.sizes > 0]] = True
        return self.where(is_run_start)

    def distinct(self) -> "Ragged":
        """Return the sorted distinct values of each row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.without_runs()

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 becomes int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def window_hashes(rows: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` values per row. A shorter row is hashed as one window.

    Values must be unsigned and nonzero, because 0 is used as padding past the end of a row.
    """
    padded = np.concatenate([rows.values, np.zeros(width, rows.values.dtype)])
    base = np.uint64(HASH_BASE).astype(padded.dtype)
    hashes = rows.values.copy()
    is_window_start = np.ones(len(hashes), bool)
    sizes, ends = rows.sizes, rows.offsets[1:]
    for step in range(1, width):
        hashes *= base
        hashes += padded[step : step + len(hashes)]
        short_row_starts = rows.starts[(sizes > 0) & (sizes <= step)]
        hashes[short_row_starts] -= padded[short_row_starts + step]
        is_window_start[ends[sizes > step] - step] = False
    return Ragged(
        mix_bits(hashes[is_window_start]),
        sizes_to_offsets(np.maximum(sizes - width + 1, np.minimum(sizes, 1))),
    )


class KeyIndex:
    """Binary search index over sorted 64-bit keys. A bitmap prefilter rejects most missing keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = max(len(keys).bit_length() + 4, 16)
        self._is_used = np.zeros(1 << self._bits, bool)
        self._is_used[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(HASH_BASE)) >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys in ``query_keys`` and in ``keys``."""
        candidates = np.flatnonzero(self._is_used[self._slots(query_keys)])
        positions = np.searchsorted(self.keys, query_keys[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_present = self.keys[positions] == query_keys[candidates]
        return candidates[is_present], positions[is_present]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
