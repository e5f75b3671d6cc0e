"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiling covers one sequence with the longest substrings it shares with another, using each token at
most once. Matches may appear in any order, so reordering sentences has little effect.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from loanlens.llm.arrays import HASH_BASE, run_offsets

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A match of ``length`` tokens at ``item_start`` in an item and ``doc_start`` in a document."""

    item_start: int
    doc_start: int
    length: int


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class _TokenSequence:
    """Tokens with a mask of unmarked (untiled) positions and prefix sums for rolling hashes."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.is_free = np.ones(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _powers(HASH_BASE, len(tokens)), out=self._sums[1:])
        self._shifts = _powers(pow(HASH_BASE, -1, 2**64), len(tokens))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain only unmarked tokens."""
        unmarked_cumsum = np.concatenate([[0], np.cumsum(self.is_free)])
        starts = np.flatnonzero(
            unmarked_cumsum[length:] - unmarked_cumsum[:-length] == length
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )


def _unmarked_match_mask(
    item: _TokenSequence, doc: _TokenSequence, tile: Tile
) -> np.ndarray:
    """Return a mask of the tile positions where both tokens are equal and unmarked."""
    item_slice = slice(tile.item_start, tile.item_start + tile.length)
    doc_slice = slice(tile.doc_start, tile.doc_start + tile.length)
    return (
        (item.tokens[item_slice] == doc.tokens[doc_slice])
        & item.is_free[item_slice]
        & doc.is_free[doc_slice]
    )


def _find_matches_in_tile(
    item: _TokenSequence, doc: _TokenSequence, tile: Tile, min_length: int
) -> Iterator[Tile]:
    """Yield the maximal unmarked matches of at least ``min_length`` tokens within a tile."""
    match_mask = _unmarked_match_mask(item, doc, tile)
    for start, end in pairwise(run_offsets(match_mask).tolist()):
        if end - start >= min_length and match_mask[start]:
            yield Tile(tile.item_start + start, tile.doc_start + start, end - start)


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, min_length: int
) -> Iterator[Tile]:
    """Find candidate alignments by window hash, then verify matches by comparing tokens."""
    item_starts, item_hashes = item.free_windows(min_length)
    doc_starts, doc_hashes = doc.free_windows(min_length)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    is_hit = np.isin(doc_hashes, item_hashes)
    hits = zip(doc_starts[is_hit].tolist(), doc_hashes[is_hit].tolist())
    for shift in {
        doc_start - item_start
        for doc_start, window_hash in hits
        for item_start in starts_by_hash[window_hash]
    }:
        begin = max(0, -shift)
        end = min(len(item.tokens), len(doc.tokens) - shift)
        yield from _find_matches_in_tile(
            item, doc, Tile(begin, begin + shift, end - begin), min_length
        )


def greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Tile an item with document matches of at least ``min_length`` tokens.

    Longer matches are selected first. Ties are broken by item offset, then by document offset.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles, search_length = [], max(_INITIAL_SEARCH_LENGTH, min_length)
    while True:
        queue = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(item, doc, search_length)
        )
        while queue and item.is_free.sum() >= search_length:
            _, match = heapq.heappop(queue)
            if _unmarked_match_mask(item, doc, match).all():
                item.is_free[match.item_start : match.item_start + match.length] = False
                doc.is_free[match.doc_start : match.doc_start + match.length] = False
                tiles.append(match)
            else:
                for submatch in _find_matches_in_tile(item, doc, match, search_length):
                    heapq.heappush(queue, (-submatch.length, submatch))
        if search_length == min_length:
            return sorted(tiles)
        search_length = max(search_length // 2, min_length)
