"""Jaccard similarity between texts, computed over shingle sets."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanlens.llm.arrays import Ragged, window_hashes
from loanlens.llm.texts import code_points, lower_ascii, utf8_bytes, word_hashes


@dataclass(frozen=True)
class Similarity(ABC):
    """Base class for matching texts whose Jaccard similarity is at least ``percent`` percent.

    A shingle is ``width`` consecutive tokens. A shorter text produces a single shingle.
    """

    width: int
    percent: int

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a width of 1 or more, and a percentage from 1 to 100."
            )

    @abstractmethod
    def shingles(self, text: str) -> set:
        """Return the set of unhashed shingles for a text."""

    @abstractmethod
    def hashes(self, texts: pa.Array, dtype: type = np.uint64) -> Ragged:
        """Return the shingle hashes for a batch of texts, including duplicates."""

    def is_enough(self, overlap, left_size, right_size):
        """Check the Jaccard threshold given the intersection size and both set sizes."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def are_alike(self, left: set, right: set) -> bool:
        return self.is_enough(len(left & right), len(left), len(right))


class SimilarityPrefilter:
    """Bitmap filter that prunes most dissimilar text pairs with no false negatives.

    Each shingle sets one bit in its text's bitmap. Each bit that differs between two bitmaps
    implies a shingle present in only one text, which gives an upper bound on their similarity.
    """

    def __init__(self, similarity: Similarity, hashes: Ragged):
        """Build bitmaps from each text's shingle hashes. Duplicates only loosen the bound."""
        width = 64 << (len(hashes.values) // (8 * len(hashes))).bit_length()
        bits = np.zeros(len(hashes) * width, bool)
        bits[hashes.owners() * width + (hashes.values & width - 1).astype(np.int64)] = (
            True
        )
        self._bitmaps = np.packbits(bits).view(np.uint64).reshape(len(hashes), -1)
        self._similarity = similarity
        self._sizes = hashes.sizes

    def may_be_alike(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Return a candidate mask for pairs of text indices. A scalar ``left`` is broadcast."""
        hamming = np.bitwise_count(self._bitmaps[right] ^ self._bitmaps[left]).sum(
            1, np.int64
        )
        n_left = self._sizes[left]
        n_right = self._sizes[right]
        return self._similarity.is_enough(
            (n_left + n_right - hamming) / 2, n_left, n_right
        )


class WordSimilarity(Similarity):
    """Similarity over word shingles, split on ASCII whitespace with ASCII letters lowercased."""

    def shingles(self, text: str) -> set:
        words = text.encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def hashes(self, texts: pa.Array, dtype: type = np.uint64) -> Ragged:
        words = word_hashes(lower_ascii(utf8_bytes(texts)))
        return window_hashes(
            words.holding(words.values.astype(dtype, copy=False)), self.width
        )


class CharacterSimilarity(Similarity):
    """Similarity over code point shingles, with ASCII letters lowercased."""

    def shingles(self, text: str) -> set:
        encoded = text.encode().lower().decode().encode("utf-32-le")
        if len(text) <= self.width:
            return {encoded} if text else set()
        count = len(text) - self.width + 1
        return set(
            np.ndarray(count, f"V{4 * self.width}", encoded, strides=(4,)).tolist()
        )

    def hashes(self, texts: pa.Array, dtype: type = np.uint64) -> Ragged:
        chars = code_points(texts)
        return window_hashes(chars.holding(chars.values + dtype(1)), self.width)
