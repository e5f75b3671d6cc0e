"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and cue
words. At each anchor, a small parser expands the span to its boundaries and validates it. Text
between anchors is never parsed, and parsers never rescan text they have consumed, so the running
time is linear in the length of the text.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from loanlens.llm.spans import Span, sort_spans, scan_documents

# PII kinds detected by format alone. The others require a URL scheme or a cue word.
BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_MASKED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+", re.I | re.A
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_DIGITS = re.compile(r"[0-9][ ().0-9-]*+")
_LOCAL_NUMBER = re.compile(r"\(?[0-9][ ().0-9-]{5,24}[0-9]")
_IPV6 = re.compile(r"[0-9A-Fa-f:]{3,39}(?![0-9A-Za-z:])")
_URL_REST = re.compile(r"[^\s<>\"']++")
# Matches userinfo before the host, a profile path, or a query parameter that identifies a person.
_PERSONAL_URL = re.compile(
    r"^[^/@]+@|/(?:~|@|(?:users?|profiles?|people)/)\w|[?&](?:e?mail|user(?:name)?|phone)=[^&]"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)
_HOUSE_AND_NAME = re.compile(r"\b[0-9]{1,5}[A-Za-z]?,?(?: [A-Z][\w'.-]+){1,3}\Z")
# Separator allowed between a cue word and its value, as in "account no.: ".
_AFTER_CUE = re.compile(r"(?: ?(?:number|address|no|nr|is)\b){0,2}[ .:#=]{0,4}", re.I)


class ParseResult(NamedTuple):
    """The span a parser consumed around an anchor, and whether it was validated as PII."""

    start: int
    end: int
    is_valid: bool


class Anchor(NamedTuple):
    """A match at ``text[start:end]``. Text before ``floor`` was already consumed for this kind."""

    text: str
    start: int
    end: int
    floor: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _parse_mailbox(anchor: Anchor, domain_pattern: re.Pattern) -> ParseResult | None:
    start = anchor.start
    while start > anchor.floor and anchor.text[start - 1] in _LOCAL_PART:
        start -= 1
    if start < anchor.start and (
        match := domain_pattern.match(anchor.text, anchor.end)
    ):
        return ParseResult(start, match.end(), True)
    return None


def _parse_email(anchor: Anchor) -> ParseResult | None:
    return _parse_mailbox(anchor, _DOMAIN)


def _parse_masked_email(anchor: Anchor) -> ParseResult | None:
    """Parse an obfuscated email address such as ``name [at] example [dot] com``."""
    has_space = anchor.text.endswith(" ", 0, anchor.start)
    return _parse_mailbox(
        anchor._replace(start=anchor.start - has_space), _MASKED_DOMAIN
    )


def _parse_ipv4(anchor: Anchor) -> ParseResult:
    match = _DOTTED_NUMBERS.match(anchor.text, anchor.start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    all_in_range = all(len(octet) == 3 and octet <= "255" for octet in octets)
    return ParseResult(*match.span(), len(octets) == 4 and all_in_range)


def _parse_card(anchor: Anchor) -> ParseResult:
    match = _DIGIT_CHAIN.match(anchor.text, anchor.start)
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 14 <= len(digits) <= 19 and passes_luhn(digits))


def _parse_phone(anchor: Anchor) -> ParseResult | None:
    if not (match := _PHONE_DIGITS.match(anchor.text, anchor.end)):
        return None
    number = match[0].rstrip(" ().-")
    return ParseResult(
        anchor.start, anchor.end + len(number), 10 <= len(_extract_digits(number)) <= 15
    )


def _parse_url(anchor: Anchor) -> ParseResult | None:
    if not (match := _URL_REST.match(anchor.text, anchor.end)):
        return None
    rest = match[0].rstrip(".,;:!?)]")
    return ParseResult(
        anchor.start, anchor.end + len(rest), bool(_PERSONAL_URL.search(rest))
    )


def _match_after_cue(anchor: Anchor, value_pattern: re.Pattern) -> re.Match | None:
    """Match the value that follows a cue, provided the cue is a whole word."""
    value_start = _AFTER_CUE.match(anchor.text, anchor.end).end()
    if (
        value_start == anchor.end
        or anchor.text[anchor.start - 1 : anchor.start].isalnum()
    ):
        return None
    return value_pattern.match(anchor.text, value_start)


def _parse_local_phone(anchor: Anchor) -> ParseResult | None:
    match = _match_after_cue(anchor, _LOCAL_NUMBER)
    return match and ParseResult(
        *match.span(), 7 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_ipv6(anchor: Anchor) -> ParseResult | None:
    if not (match := _match_after_cue(anchor, _IPV6)):
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    return ParseResult(*match.span(), True)


def _parse_iban(anchor: Anchor) -> ParseResult | None:
    """Parse an IBAN, trimming over-matched trailing uppercase groups until the checksum passes."""
    match = _match_after_cue(anchor, _IBAN)
    groups = match[0].split(" ") if match else []
    while len(number := "".join(groups)) >= 15:
        if passes_mod_97(number):
            return ParseResult(
                match.start(), match.start() + len(" ".join(groups)), True
            )
        groups.pop()
    return None


def _parse_ssn(anchor: Anchor) -> ParseResult | None:
    match = _match_after_cue(anchor, _SSN)
    return match and ParseResult(*match.span(), True)


def _parse_account(anchor: Anchor) -> ParseResult | None:
    match = _match_after_cue(anchor, _DIGIT_CHAIN)
    return match and ParseResult(
        *match.span(), 8 <= len(_extract_digits(match[0])) <= 18
    )


def _parse_street_address(anchor: Anchor) -> ParseResult | None:
    """Parse a house number and up to three capitalised words before a suffix such as ``Street``."""
    if anchor.text[anchor.end : anchor.end + 1].isalnum():
        return None
    match = _HOUSE_AND_NAME.search(
        anchor.text, max(anchor.floor, anchor.start - 80), anchor.start
    )
    return match and ParseResult(match.start(), anchor.end, True)


# Maps each PII kind to its anchors and parser. Anchors also match in title case and uppercase.
_RULES: dict[str, tuple[tuple[str, ...], Callable[[Anchor], ParseResult | None]]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(string.digits), _parse_ipv4),
    "card": (tuple(string.digits), _parse_card),
    "phone": (("+",), _parse_phone),
    "masked_email": (("[at]", "(at)"), _parse_masked_email),
    "url": (("http://", "https://", "ftp://", "ssh://"), _parse_url),
    "local_phone": (("tel", "telephone", "phone", "mobile", "fax"), _parse_local_phone),
    "ipv6": (("ip", "ipv6", "IPv6", "inet6"), _parse_ipv6),
    "iban": (("iban",), _parse_iban),
    "ssn": (("ssn", "social security"), _parse_ssn),
    "account": (("account", "acct", "a/c"), _parse_account),
    "street": (
        (" Street", " Road", " Avenue", " Lane", " Drive", " Boulevard"),
        _parse_street_address,
    ),
}
KINDS = tuple(_RULES)


class PiiDetector:
    """Callable that returns a text's sorted PII spans. Spans of the same kind never overlap."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for kind, (anchors, _) in _RULES.items():
            for word in {
                variant
                for word in anchors
                for variant in (word, word.title(), word.upper())
            }:
                _, kinds = self._automaton.get(word, (0, ()))
                self._automaton.add_word(word, (len(word), (*kinds, kind)))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        spans = []
        consumed_until = dict.fromkeys(KINDS, 0)
        for end_index, (length, kinds) in self._automaton.iter(text):
            start = end_index + 1 - length
            for kind in kinds:
                if start < consumed_until[kind]:
                    continue
                _, parse = _RULES[kind]
                if result := parse(
                    Anchor(text, start, end_index + 1, consumed_until[kind])
                ):
                    consumed_until[kind] = result.end
                    if result.is_valid:
                        spans.append(Span(kind, result.start, result.end))
        return sort_spans(spans, KINDS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Scan full texts for PII. Return doc_id, ``spans`` (kind, start, end) and ``redacted`` text.

    Rows are processed independently without a shuffle, including those with a null or duplicate
    doc_id. Null or empty texts have no spans and are returned unchanged. Spans are sorted by start,
    with ties broken by the order of ``KINDS``.
    """
    return scan_documents(docs, PiiDetector())
