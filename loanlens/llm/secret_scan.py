"""Detect credentials in text using Shannon entropy and known patterns.

A candidate is a long run of characters commonly used in keys. Within it, each substring of a
single character class is scored by sliding-window entropy, so a key is detected even after a long
low-entropy prefix. An allow-list suppresses high-entropy strings that are not secret. Access
keys, long hexadecimal strings and password assignments are always reported.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanlens.llm.spans import Span, sort_spans, scan_documents

# Kinds detected by pattern matching. These bypass both the entropy check and the allow-list.
BASE_KINDS = ("assign", "access", "hex")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}")
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}


class CharacterClass(NamedTuple):
    """Entropy detection rule for one alphabet.

    A substring matching ``stretch`` is flagged if any window reaches the entropy threshold.
    ``bits`` maps window size to threshold in bits per character; the largest size that fits is used.
    The substring must also match every pattern in ``parts``, which excludes words and numbers.
    """

    kind: str
    stretch: str
    parts: tuple[str, ...]
    bits: dict[int, float]


# About 95% of uniformly random windows reach the threshold for their character class.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_hex", r"[0-9A-Fa-f]{20,}", ("[0-9]", "[A-Fa-f]"), {20: 3, 24: 3.1}
    ),
    CharacterClass("entropy_base32", r"[A-Z0-9]{20,}=*", ("[0-9]", "[A-Z]"), {20: 3.5}),
    CharacterClass("entropy_base36", r"[a-z0-9]{20,}", ("[0-9]", "[a-z]"), {20: 3.5}),
    CharacterClass(
        "entropy_base64",
        r"[A-Za-z0-9+/_-]{20,}=*",
        ("[0-9]", "[A-Z]", "[a-z]"),
        {20: 3.75, 24: 4},
    ),
)
KINDS = (*BASE_KINDS, *(character_class.kind for character_class in CHARACTER_CLASSES))

# Matched case-insensitively against a candidate and its preceding context. Covers UUIDs,
# placeholders, alphabet sequences, and labelled checksums, revisions and inline data.
ALLOW_LIST = (
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?:example|placeholder|changeme|xxxxxx|abcdefghij|0123456789)[^\s.]*$",
    r"\b(?:sha-?(?:1|256|384|512)|md5|checksum|digest|commit|etag|base64)\W{1,3}\S+$",
)
_CONTEXT_CHARS = 16


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    Entropy is log n - (sum of c log c) / n over the character counts c, so advancing the window
    only updates two counts and two terms of the sum.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts = Counter(text[: window_size - 1])
    total = sum(terms[count] for count in counts.values())
    for incoming, outgoing in zip(text[window_size - 1 :], text):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield math.log2(window_size) - total / window_size
        total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
        counts[outgoing] -= 1


def _is_high_entropy(token: str, thresholds: dict[int, float]) -> bool:
    window = max(size for size in thresholds if size <= len(token.rstrip("=")))
    return any(
        entropy >= thresholds[window] for entropy in window_entropies(token, window)
    )


def _find_high_entropy_spans(text: str, start: int, end: int) -> list[Span]:
    """Return high-entropy spans, each labelled with the narrowest class that flags it."""
    spans = []
    for kind, pattern, required_patterns, thresholds in CHARACTER_CLASSES:
        seen_ranges = {(span.start, span.end) for span in spans}
        for match in re.compile(pattern).finditer(text, start, end):
            if (
                match.span() not in seen_ranges
                and all(re.search(required, match[0]) for required in required_patterns)
                and _is_high_entropy(match[0], thresholds)
            ):
                spans.append(Span(kind, *match.span()))
    return spans


def _find_assignments(text: str) -> Iterator[Span]:
    # Replace each non-ASCII character with a single "?" so that offsets are preserved.
    lowered = text.encode("ascii", "replace").lower().decode()
    for match in _ASSIGNMENT.finditer(lowered):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())


class SecretDetector:
    """Callable that returns a text's sorted secret spans. Spans of the same kind never overlap."""

    def __init__(self, allow_list: Sequence[str] = ALLOW_LIST):
        self._allowed = [re.compile(pattern, re.IGNORECASE) for pattern in allow_list]

    def __call__(self, text: str) -> list[Span]:
        spans = list(_find_assignments(text))
        for candidate in _CANDIDATE.finditer(text):
            start, end = candidate.span()
            for kind, regex in _KEY_PATTERNS.items():
                spans += [
                    Span(kind, *match.span())
                    for match in regex.finditer(text, start, end)
                ]
            if entropy_spans := _find_high_entropy_spans(text, start, end):
                context = text[max(start - _CONTEXT_CHARS, 0) : end]
                if not any(pattern.search(context) for pattern in self._allowed):
                    spans += entropy_spans
        return sort_spans(spans, KINDS)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Scan documents for secrets and return doc_id, ``spans`` (kind, start, end) and ``redacted``.

    Rows are processed independently without a shuffle, including those with a null or duplicate
    doc_id. Null or empty text has no spans and is returned unchanged. Spans are sorted by start
    offset, with ties broken by the order of ``KINDS``.
    """
    return scan_documents(docs, SecretDetector(allow_list))
