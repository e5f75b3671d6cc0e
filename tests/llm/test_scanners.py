"""Tests for PII and secret detection. All addresses, numbers and credentials are synthetic."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import pii, secret_scan
from loanlens.llm.spans import Span, redact, summarise
from tests.llm.support import documents
from tests.support import assert_same_rows

find_personal_data = pii.PiiDetector()
find_secrets = secret_scan.SecretDetector()
thorough_settings = settings(deadline=None, max_examples=1500)


def extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def is_card(match: re.Match) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted_digits) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
# The last two match a keyword only under Unicode case folding, which the detector must not apply.
SECRET_KEYWORDS = ("toKen", "API_key", "to\N{KELVIN SIGN}en", "ſecret")


def scan_with_regex(text: str, patterns: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def make_text_strategy(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=24).map("".join)


@thorough_settings
@given(
    make_text_strategy(
        *"@.+- (a1٣😀", "256", "007", "1.2.", "a@b.c", "+44 20", "4242", " 4242" * 4
    )
)
def test_pii_spans_match_reference_regexes(text):
    spans = [span for span in find_personal_data(text) if span.kind in pii.BASE_KINDS]
    assert spans == scan_with_regex(text, PII_PATTERNS)


@thorough_settings
@given(
    make_text_strategy(
        *"=:'\" .g😀", *SECRET_KEYWORDS, "AKIA", "Z9Z9Z9Z9", "0a1b2c3d4e5f"
    )
)
def test_secret_spans_match_reference_regexes(text):
    spans = [span for span in find_secrets(text) if span.kind in secret_scan.BASE_KINDS]
    assert spans == scan_with_regex(text, SECRET_PATTERNS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("write to ann.b [at] example [dot] org!", "write to [MASKED_EMAIL]!"),
        ("see https://example.org/users/ann.", "see [URL]."),
        ("at ftp://ann:pw@files/x now", "at [URL] now"),
        ("Tel. (030) 555-0100, later", "Tel. [LOCAL_PHONE], later"),
        ("IPv6 address: 2001:db8::1 ok", "IPv6 address: [IPV6] ok"),
        ("IBAN GB82 WEST 1234 5698 7654 32 BIC", "IBAN [IBAN] BIC"),
        ("my SSN is 123-45-6789.", "my SSN is [SSN]."),
        ("Account no.: 0123456789", "Account no.: [ACCOUNT]"),
        ("lives at 12 Old Mill Road, far", "lives at [STREET], far"),
    ],
)
def test_redacts_pii_detected_by_context_keywords_and_url_schemes(text, expected):
    assert redact(text, find_personal_data(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "https://example.org/about",
        "hotel 1234567 and telling 1234567",
        "IBAN GB83WEST1234A698765432",
        "SSN 666-45-6789",
        "account 2020",
        "ip 12:30",
        "12 Old Roads, on Baker Street",
        "version 1.2.3 @home +1 more",
    ],
)
def test_no_false_positives_on_pii_lookalikes(text):
    assert find_personal_data(text) == []


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "1 ", "@a", "a@", "+1", "token", "tel ", "-"]
)
def test_detects_matches_after_long_repetitive_prefix(piece):
    text = f"{piece * 100_000} ! a@b.c ! token=abcdef"
    assert find_personal_data(text)[-1].kind == "email"
    assert find_secrets(text)[-1] == ("assign", len(text) - 12, len(text))


@settings(deadline=None)
@given(st.text("abc123", max_size=40), st.integers(1, 12))
def test_sliding_window_entropy_matches_direct_computation(text, window):
    window_counts = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    ]
    assert list(secret_scan.window_entropies(text, window)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "kind, alphabet",
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base32", string.ascii_uppercase + "234567"),
        ("entropy_base64", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_random_keys_after_low_entropy_prefix(kind, alphabet):
    rng = Random(1)
    keys = ["A" * 200 + "".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    assert sum(Span(kind, 2, 242) in find_secrets(f"é {key}.") for key in keys) >= 294


@pytest.mark.parametrize(
    "kind, alphabet, length",
    [
        *[
            ("entropy_base36", string.ascii_lowercase + string.digits, n)
            for n in (20, 32, 64)
        ],
        *[
            ("entropy_base64", string.ascii_letters + string.digits, n)
            for n in (20, 21, 22, 23)
        ],
        *[("entropy_hex", "0123456789abcdef", n) for n in (20, 23)],
    ],
)
def test_detects_short_and_lowercase_keys_without_context_keyword(
    kind, alphabet, length
):
    rng = Random(2)
    # These keys are synthetic test data.
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    assert (
        sum(Span(kind, 2, 2 + length) in find_secrets(f"é {key}.") for key in keys)
        >= 900
    )


def test_long_words_are_not_flagged_as_secrets():
    assert (
        find_secrets("Kraftfahrzeughaftpflichtversicherung getUserAccountByPrimaryKey")
        == []
    )


@pytest.mark.parametrize(
    "text",
    ["sha256: Zq3Xv9Lm2Rt8Wb5Kd7Np4Hs6Yc1J", "Zq3Xv9Lm2Rt8Wb5Kd7Np4Hs6EXAMPLEKEY"],
)
def test_allowlist_suppresses_public_strings(text):
    assert find_secrets(text) == []
    assert [span.kind for span in secret_scan.SecretDetector([])(text)] == [
        "entropy_base64"
    ]


def test_allowlist_does_not_suppress_known_patterns():
    assert find_secrets("commit 3f9a1c7e5b2d8046f1e9c3a7") == [("hex", 7, 31)]


@pytest.mark.parametrize(
    "scan, kinds, text, kind",
    [
        (pii.find_personal_data, pii.BASE_KINDS, "ann@example.org", "email"),
        (secret_scan.find_secrets, secret_scan.BASE_KINDS, "passwd: hunter2", "assign"),
    ],
)
def test_redacts_and_summarises_every_input_row(spark, scan, kinds, text, kind):
    long_prefix = "😀 " * 400_000
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, long_prefix + text),
    ]
    scanned_df = scan(documents(spark, rows))
    placeholder = f"[{kind.upper()}]"
    assert_same_rows(
        scanned_df.select("doc_id", "redacted"),
        [
            (doc_id, doc_text and doc_text.replace(text, placeholder))
            for doc_id, doc_text in rows
        ],
    )

    def build_expected_summary(doc_id: int | None, doc_text: str | None) -> tuple:
        spans = (
            f"{kind}:{len(doc_text) - len(text)}:{len(doc_text)}" if doc_text else ""
        )
        counts = [int(bool(doc_text) and span_kind == kind) for span_kind in kinds]
        return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans

    assert_same_rows(
        summarise(scanned_df, kinds), [build_expected_summary(*row) for row in rows]
    )
    assert scan(documents(spark, [])).count() == 0
