"""Tests for strict parsing of numbers, dates and links. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from loanlens.functions import notation
from tests.support import make_df

PARSER_CASES = {
    "us date": (
        notation.parse_us_date,
        {
            "2/5/2022": date(2022, 2, 5),
            " 02/05/2022 ": date(2022, 2, 5),
            "2/29/2020": date(2020, 2, 29),
            "1/1/0001": date(1, 1, 1),
        },
        [
            "2/29/2022",
            "13/1/2022",
            "2/5/22",
            "1/1/0000",
            "2/5/2022 9:00",
            "2/5/2022\n",
            "2.5.2022",
        ],
    ),
    "iso date": (
        notation.parse_iso_date,
        {"2022-02-10": date(2022, 2, 10), " 1582-10-10 ": date(1582, 10, 10)},
        [
            "2022-2-10",
            "2022-02",
            "2022-02-30",
            "0000-01-01",
            "2022-02-10 08:00",
            "\t2022-02-10",
        ],
    ),
    "iso date with time": (
        partial(notation.parse_iso_date, allow_time=True),
        {
            "2022-02-10 23:59:59": date(2022, 2, 10),
            "2022-02-10 8:00": date(2022, 2, 10),
        },
        ["2022-02-10 soon", "2022-02-10T08:00"],
    ),
    "date serial": (
        notation.parse_date_serial,
        {
            "44602": date(2022, 2, 10),
            "44602.999": date(2022, 2, 10),
            "4.4602E4": date(2022, 2, 10),
        },
        ["99999999999", "1E+300", "NaN"],
    ),
    "money": (
        notation.parse_money,
        {
            "1.005": Decimal("1.01"),
            " -1.005 ": Decimal("-1.01"),
            "007": Decimal(7),
            "0.004" + "9" * 60: Decimal(0),
            "999999999999.995": Decimal(10**12),
        },
        ["1,000", "1e3", "+1", ".5", "5.", "- 5", "1234567890123", "٣", "NaN"],
    ),
    "number": (
        notation.parse_number,
        {"30.416667": 30.416667, " -2": -2.0},
        ["1d", "Infinity"],
    ),
    "share id": (
        notation.share_id,
        {
            "https://share.example/d/a_B-1/view?from=/d/x": "a_B-1",
            "/d/?then=/d/second": "second",
        },
        ["https://share.example/D/abc", "https://share.example/d/"],
    ),
}


@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, kind):
    parse, valid, malformed = PARSER_CASES[kind]
    expected = valid | dict.fromkeys([*malformed, "", " ", None])
    df = make_df(spark, [(cell,) for cell in expected], "cell string")
    assert dict(df.select("cell", parse("cell")).collect()) == expected
