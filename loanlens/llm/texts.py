"""Vectorized conversion of text batches to arrays of bytes, code points or word hashes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, sha2, substring, unhex

from loanlens.functions.columns import ColumnOrName
from loanlens.llm.arrays import (
    Ragged,
    mix_bits,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of roughly this size so that their arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_NOT_SPACE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])
_IS_IN_TERM = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. The texts must be non-null."""
    _, offsets, data = texts.buffers()
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_type)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, (offsets - offsets[0]).astype(np.int64))


def lower_ascii(text_bytes: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return text_bytes.holding(
        np.frombuffer(text_bytes.values.tobytes().lower(), np.uint8)
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the code points of each text, with ASCII letters lowercased."""
    joined = utf8_bytes(texts).values.tobytes().lower().decode()
    values = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return Ragged(values, sizes_to_offsets(pc.utf8_length(texts).to_numpy()))


def _hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash slices of a byte array to 64 bits, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix_bits(
            mix_bits(blocks[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_indices], n_tail_blocks) + offsets,
        np.repeat(sizes[long_indices], n_tail_blocks) - offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def _hash_runs(text_bytes: Ragged, token_mask: np.ndarray) -> Ragged:
    is_continuation = np.zeros(len(token_mask) + 1, bool)
    is_continuation[1:-1] = token_mask[1:] & token_mask[:-1]
    is_continuation[text_bytes.offsets] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
    hashes = _hash_slices(text_bytes.values, starts, ends - starts)
    return Ragged(hashes, np.searchsorted(starts, text_bytes.offsets))


def word_hashes(text_bytes: Ragged) -> Ragged:
    """Split each text on ASCII whitespace and hash the words."""
    return _hash_runs(text_bytes, _IS_NOT_SPACE.take(text_bytes.values))


def term_hashes(texts: pa.Array) -> Ragged:
    """Lowercase each text, split it on whitespace and punctuation, and hash the terms."""
    text_bytes = utf8_bytes(pc.utf8_lower(texts))
    token_mask = _IS_IN_TERM.take(text_bytes.values)
    # UTF-8 encodes Latin-1 symbols as C2 xx and general punctuation as E2 80 xx.
    symbol_idx = np.flatnonzero(text_bytes.values == 0xC2)
    punct_idx = np.flatnonzero(text_bytes.values == 0xE2)
    punct_idx = punct_idx[text_bytes.values[punct_idx + 1] == 0x80]
    token_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return _hash_runs(text_bytes, token_mask)


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of roughly ``chunk_bytes``, including per-row overhead."""
    cumulative_bytes = utf8_bytes(texts).starts + 64 * np.arange(len(texts))
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(cumulative_bytes // chunk_bytes))
    )


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def text_digest(text: ColumnOrName) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a content hash."""
    return unhex(substring(sha2(text, 256), 1, 32)).alias("digest")


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply ``kernel`` to a text column in chunks using an Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in chunk_slices(texts)])

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(null_to_empty(text))
