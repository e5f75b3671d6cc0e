"""Small tables sampled from small pools of edge-case values, so that edge cases occur in combination.

All test data is synthetic, including the deliberately corrupted files and payloads.
"""

import csv
import io
import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import at
from tests.workbooks import workbook

_BASE_LOAN_IDS = [f"L{number}" for number in range(50)]
_LOAN_IDS = [
    *_BASE_LOAN_IDS,
    *["L0"] * 25,
    "l1",
    "L1 ",
    "",
    "Łé",
    "unlisted",
    None,
    None,
]
_BORROWER_IDS = [*(f"B{number}" for number in range(50)), "b1", "B1 ", "", None]
_STATES = [
    "Velm",
    "VELM",
    " velm ",
    "Óska",
    "a/b=c",
    "x" * 300,
    "unknown",
    "",
    " ",
    None,
]
_CITIES = [
    "Tav",
    "tav ",
    'Tav, "Old"',
    "Tav\nWard 4",
    "a\r\nb",
    "c\rd",
    "e\\",
    "#1",
    "😀",
    "",
    None,
]
_SCORES = [
    "300",
    "850",
    "851",
    "299",
    " 640 ",
    "640.5",
    "0700",
    "n/a",
    "-1",
    "7e2",
    "",
    None,
]
_AMOUNTS = [
    "100",
    "100",
    "100",
    "50",
    "250",
    "99.995",
    "0.004",
    "0",
    "-0.005",
    "-100",
    None,
]
_DAYS = [
    *(date(2021, month, day) for month in (1, 3, 6, 9, 11, 12) for day in (1, 10)),
    *(date(2022, month, day) for month in range(1, 7) for day in (1, 10)),
    *(date(2022, 6, day) for day in (7, 8, 14, 15, 16)),
    date(2022, 9, 1),
    date(2023, 2, 28),
    None,
]
_US_DATES = [
    "2/5/2022",
    "02/05/2022",
    " 6/1/2022 ",
    "6/10/2022",
    "6/15/2022",
    "7/1/2022",
    "",
    " ",
]
_BAD_DATES = [
    "2/30/2022",
    "13/1/2022",
    "2/5/22",
    "2022-02-05",
    "2/5/2022 10:00",
    "1/1/0000",
]
_NUMBERS = [
    "100",
    "50.005",
    " 12.5 ",
    "-100",
    "-0.005",
    "0",
    "007",
    "999999999999.999",
    "",
    " ",
]
_BAD_NUMBERS = [
    "12,500.00",
    "#REF!",
    "1e3",
    ".5",
    "5.",
    "+5",
    "1234567890123",
    "١٢",
    "5\n",
]
_ISO_DATES = [
    "2022-02-10",
    " 2021-12-31 ",
    "2022-02-30",
    "2022-2-1",
    "2022-02-10 08:30:00",
    "",
]
_TIMESTAMPS = [
    at(f"2022-{day} {time}")
    for day in ("05-30", "05-31", "06-01", "06-09", "06-10", "06-14", "06-15")
    for time in (
        "00:00",
        "01:00",
        "01:59:59.999999",
        "02:00",
        "11:30",
        "23:59:59.999999",
    )
]
_CURRENCY_CODES = [
    "NGN",
    "NGN",
    "NGN",
    "GHS",
    "KES",
    "UGX",
    "MAD",
    "XOF",
    "EGP",
    "ngn",
    "ZAR",
    None,
]


def _add_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _sample_rows(rng: Random, count: int, *pools) -> list[tuple]:
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _to_decimals(texts: list[str | None]) -> list[Decimal | None]:
    return [text and Decimal(text) for text in texts]


def _generate_entries(rng: Random, count: int, prefix: str) -> list[tuple]:
    ids = [*(f"{prefix}{number}" for number in range(count)), "", *[None] * 8]
    return _add_duplicates(
        rng, _sample_rows(rng, count, _LOAN_IDS, ids, _DAYS, _to_decimals(_AMOUNTS))
    )


def _generate_loans(rng: Random) -> list[tuple]:
    amounts = _to_decimals(["300", "500.55", "1000"] * 4 + ["0.01", "0", "-5", None])
    rates = [24.0, 18.125, 1.005] * 4 + [0.0, 100.0, 101.0, -1.0, float("nan"), None]
    frequencies = [1.0, 1.005, 2.675, 1 / 3, float("inf"), None]
    loan_ids = [
        loan_id for loan_id in dict.fromkeys(_LOAN_IDS) if loan_id != "unlisted"
    ]
    pools = (
        _DAYS[:8] * 3 + _DAYS,
        [12.0, 0.0, None],
        rates,
        amounts,
        amounts,
        frequencies,
        _DAYS,
    )
    return _add_duplicates(
        rng, _sample_rows(rng, 90, _BORROWER_IDS, [*loan_ids, "idle"], *pools)
    )


def _generate_feed(rng: Random) -> list[tuple]:
    ids = [
        *(f"P{number}" for number in range(25)),
        *(f"N{n}" for n in range(25)),
        "P1 ",
        " ",
        None,
    ]
    dates = _US_DATES * 6 + _BAD_DATES + [None]
    amounts = _NUMBERS * 6 + _BAD_NUMBERS + [None]
    return _add_row_ids(
        _sample_rows(rng, 160, _TIMESTAMPS, _LOAN_IDS, ids, dates, amounts)
    )


def _generate_payload(rng: Random) -> str | None:
    rates = [400.0, 401.5, 404, 420.25, 380.0, 0.0025, 0, -1.0, "400", True, None]
    quotes = [
        {"currency": code, "units_per_usd": units_per_usd, "usd_per_unit": usd_per_unit}
        for code, units_per_usd, usd_per_unit in _sample_rows(
            rng, rng.randrange(30), _CURRENCY_CODES, rates, rates
        )
    ]
    payload = json.dumps(
        {"to": quotes + rng.choice([[], [7, None, {}]]), "from": "USD"}, indent=1
    )
    malformed = [
        payload[:-9],
        payload + "x",
        f"{payload}]",
        f"[{payload}]",
        payload.replace('"', "'"),
    ]
    unexpected = [
        '{"code": 7}',
        '{"to": {"currency": "NGN"}}',
        "<html>down</html>",
        "7",
        "",
        None,
    ]
    return rng.choice([payload] * 25 + malformed + unexpected)


def _generate_csv_bytes(rng: Random, *pools) -> bytes:
    rows = _add_duplicates(rng, _sample_rows(rng, rng.randrange(25), *pools))
    rows += (
        [row[:-1] for row in rows[:1]] + [(*row, "extra") for row in rows[1:2]] + [()]
    )
    rng.shuffle(rows)
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerows([["id"] * len(pools), *rows])
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))


def _generate_source_file(rng: Random) -> tuple[str | None, str | None, bytes | None]:
    numbers = _NUMBERS + _BAD_NUMBERS
    ids = ["K1", "K2", " K2", "", None]
    borrower_pools = (_STATES, _CITIES, ids, _SCORES)
    loan_pools = (_ISO_DATES, *[numbers] * 5, _ISO_DATES)
    serial_dates = [44602, 44602.75, 44700, "44602", None]
    amounts = [100, 99.995, 1e-05, -2.5, None]
    instalments = _sample_rows(
        rng,
        15,
        _LOAN_IDS,
        ids,
        serial_dates + _ISO_DATES,
        amounts * 3 + numbers,
        [None] * 9 + ["E"],
    )
    table, file_type, content = rng.choice(
        [
            (
                "borrowers",
                "sheet",
                _generate_csv_bytes(rng, _BORROWER_IDS, *borrower_pools),
            ),
            (
                "loans",
                "csv",
                _generate_csv_bytes(rng, _BORROWER_IDS, _LOAN_IDS, *loan_pools),
            ),
            (
                "payment_schedules",
                "xlsx",
                workbook([["a", "b", "c", "d"], *instalments]),
            ),
            (
                "loan_payments",
                "csv",
                _generate_csv_bytes(
                    rng, _LOAN_IDS, ids, _US_DATES * 2 + _BAD_DATES, numbers
                ),
            ),
        ]
    )
    invalid_contents = [
        content[: len(content) // 2],
        b"",
        b"a,b\n1,2\n",
        "é,b".encode("utf-16"),
        None,
    ]
    mislabelled = [
        ("guarantors", "csv", content),
        (table, "pdf", content),
        (None, None, content),
    ]
    return rng.choice(
        [
            (table, file_type, file_bytes)
            for file_bytes in [content] * 20 + invalid_contents
        ]
        + mislabelled
    )


def _generate_source_files(rng: Random) -> list[tuple]:
    links = [
        "https://share.example/d/a_B-1/view",
        "https://share.example/d/?x=/d/b",
        "/D/c",
        None,
    ]
    files = _add_duplicates(rng, [_generate_source_file(rng) for _ in range(48)])
    return [
        (file_id, rng.choice(_TIMESTAMPS[:8]), rng.choice(links), *file)
        for file_id, file in enumerate(files)
    ]


def _generate_rates(rng: Random) -> list[tuple]:
    timestamps = [
        *_TIMESTAMPS,
        at("2021-06-10 09:00"),
        _TIMESTAMPS[-1] + timedelta(days=1),
        None,
    ]
    rates = [400.0, 410.5, 395.0, 0.0, float("inf"), float("nan"), None]
    base_currencies = ["USD"] * 6 + ["usd", None]
    return _add_duplicates(
        rng,
        _sample_rows(
            rng, 200, timestamps, base_currencies, rates, rates, _CURRENCY_CODES
        ),
    )


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    loss_types = ["write_off", "write_off", "recovery", "recovery", "Recovery", None]
    loss_amounts = ["100", "100", "250.55", "0", "-100", None]
    reviewed_ids = [*(f"P{number}" for number in range(200)), "p1", None]
    verdicts = ["genuine", "genuine", "posting_error", "fraud", "undecided", None]
    zip_codes = ["00123", " 1", "", None]
    responses = [
        (response_id, rng.choice(_TIMESTAMPS), _generate_payload(rng))
        for response_id in range(70)
    ]
    return {
        "borrowers": _add_duplicates(
            rng,
            _sample_rows(rng, 80, _BORROWER_IDS, _STATES, _CITIES, zip_codes, _SCORES),
        ),
        "loans": _generate_loans(rng),
        "payment_schedules": _generate_entries(rng, 600, "S"),
        "loan_payments": _generate_entries(rng, 600, "P"),
        "payment_feed": _generate_feed(rng),
        "source_files": _generate_source_files(rng),
        "fx_responses": _add_duplicates(rng, responses),
        "rates": _generate_rates(rng),
        "loan_losses": _add_row_ids(
            _sample_rows(
                rng, 150, _LOAN_IDS, _DAYS, loss_types, _to_decimals(loss_amounts)
            )
        ),
        "payment_reviews": _add_row_ids(
            _sample_rows(rng, 300, _TIMESTAMPS, reviewed_ids, verdicts)
        ),
    }
