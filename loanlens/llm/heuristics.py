"""Cheap, overlapping and noisy labelling functions that vote on whether a text is prose.

The heuristics use words and word shapes. A shape collapses a run of lowercase letters to ``a``,
uppercase letters to ``A``, digits to ``0``, and any other run to its character: ``Hello!!``
becomes ``Aa!``. Non-ASCII characters are treated as lowercase, and no word list is required.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from loanlens.llm.arrays import KeyIndex, Ragged, window_hashes
from loanlens.llm.label_model import ABSTAIN, BAD, GOOD
from loanlens.llm.texts import lower_ascii, utf8_bytes, word_hashes

_LOWERCASE = string.ascii_lowercase.encode() + bytes(range(128, 256))
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_TO_SHAPE = bytes.maketrans(
    _LOWERCASE + _CAPITALS + _DIGITS,
    b"a" * len(_LOWERCASE) + b"A" * len(_CAPITALS) + b"0" * len(_DIGITS),
)
_IS_SYMBOL = np.array([chr(byte) in "!#$%&*+<=>@[\\]^_`{|}~" for byte in range(256)])

# Word-level ratios are unreliable for texts with fewer words than this.
_MIN_WORDS = 20


def _build_shape_index(*parts: tuple[str, ...]) -> KeyIndex:
    """Build an index of the word shapes in the Cartesian product of ``parts``."""
    shapes_text = " ".join(map("".join, product(*parts)))
    return KeyIndex(np.unique(word_hashes(utf8_bytes(pa.array([shapes_text]))).values))


_PLAIN_WORD_SHAPES = _build_shape_index(
    ("", "(", '"'), ("a", "A", "Aa", "a-a", "a'a", "Aa'a"), ("", *'.,;:?)"')
)
_SENTENCE_END_SHAPES = _build_shape_index(("a", "Aa", "0"), (".", "?", "!", '."'))
_SENTENCE_START_SHAPES = _build_shape_index(
    ("", '"'), ("A", "Aa", "Aa'a", "A'a"), ("", ",", ".")
)


@dataclass(frozen=True)
class Reading:
    """Features for a batch of texts: per-byte shapes, word hashes and word shape hashes."""

    characters: Ragged
    words: Ragged
    shapes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        raw = utf8_bytes(texts)
        characters = raw.holding(
            np.frombuffer(raw.values.tobytes().translate(_TO_SHAPE), np.uint8)
        )
        shapes = word_hashes(characters.without_runs())
        return cls(characters, word_hashes(lower_ascii(raw)), shapes)

    @property
    def is_long(self) -> np.ndarray:
        return self.words.sizes >= _MIN_WORDS

    @property
    def is_repeat(self) -> np.ndarray:
        """Boolean mask of words that equal the previous word."""
        return self.words.values == self.words.lagged()

    def has_shape(self, shape_index: KeyIndex) -> np.ndarray:
        mask = np.zeros(len(self.shapes.values), bool)
        mask[shape_index.find(self.shapes.values)[0]] = True
        return mask

    def share_of_words(self, mask: np.ndarray) -> np.ndarray:
        return self.words.where(mask).sizes / np.maximum(self.words.sizes, 1)

    def share_of_bytes(self, mask: np.ndarray) -> np.ndarray:
        return self.characters.where(mask).sizes / np.maximum(self.characters.sizes, 1)


def _vote(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def _vote_plain_words(text: Reading) -> np.ndarray:
    ratio = text.share_of_words(text.has_shape(_PLAIN_WORD_SHAPES) & ~text.is_repeat)
    return _vote(bad=ratio < 0.6, good=ratio >= 0.85)


def _vote_sentence_rate(text: Reading) -> np.ndarray:
    follows_end = text.shapes.holding(text.has_shape(_SENTENCE_END_SHAPES)).lagged()
    rate = text.share_of_words(
        follows_end & text.has_shape(_SENTENCE_START_SHAPES) & ~text.is_repeat
    )
    return _vote(bad=(rate < 1 / 200) & (text.words.sizes >= 60), good=rate >= 1 / 40)


def _symbols(text: Reading) -> np.ndarray:
    return _vote(
        bad=text.share_of_bytes(_IS_SYMBOL.take(text.characters.values)) > 0.06
    )


def _vote_lowercase_ratio(text: Reading) -> np.ndarray:
    return _vote(bad=text.share_of_bytes(text.characters.values != ord("a")) > 0.4)


def _vote_uppercase_ratio(text: Reading) -> np.ndarray:
    return _vote(bad=text.share_of_bytes(text.characters.values == ord("A")) > 0.3)


def _numbers(text: Reading) -> np.ndarray:
    return _vote(bad=text.share_of_bytes(text.characters.values == ord("0")) > 0.3)


def _vote_repeated_words(text: Reading) -> np.ndarray:
    return _vote(bad=text.share_of_words(text.is_repeat) > 0.3)


def _vote_separators(text: Reading) -> np.ndarray:
    """Flag menus and keyword lists, where every other word is the same separator."""
    return _vote(
        bad=text.share_of_words(text.words.values == text.words.lagged(2)) > 0.3
    )


def _vote_vocabulary_size(text: Reading) -> np.ndarray:
    """Flag small vocabularies. By Heaps' law, prose has far more than sqrt(length) distinct words."""
    return _vote(
        bad=text.is_long & (text.words.distinct().sizes < text.words.sizes**0.65)
    )


def _vote_repeated_phrases(text: Reading) -> np.ndarray:
    trigrams = window_hashes(text.words, 3)
    return _vote(bad=text.is_long & (trigrams.distinct().sizes < trigrams.sizes / 2))


LABELLING_FUNCTIONS: dict[str, Callable[[Reading], np.ndarray]] = {
    "plain_words": _vote_plain_words,
    "sentences": _vote_sentence_rate,
    "symbols": _symbols,
    "small_letters": _vote_lowercase_ratio,
    "shouting": _vote_uppercase_ratio,
    "numbers": _numbers,
    "stutter": _vote_repeated_words,
    "separators": _vote_separators,
    "vocabulary": _vote_vocabulary_size,
    "repeated_phrases": _vote_repeated_phrases,
}


def apply_labelling_functions(text: Reading) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per ``LABELLING_FUNCTIONS`` entry."""
    return np.stack(
        [label_fn(text) for label_fn in LABELLING_FUNCTIONS.values()], axis=1
    ).astype(np.int8)
