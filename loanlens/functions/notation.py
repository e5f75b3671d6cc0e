"""Strict parsers for numbers, dates and URLs in raw text.

Spark's built-in casts are lenient: they accept ``1e3`` as a number and ``2022-02`` as a date. These
parsers first validate the entire value against the expected format and return null on a mismatch.
Leading and trailing spaces around numbers and dates are ignored.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from loanlens.functions.columns import ColumnOrName, as_column
from loanlens.schemas import MONEY

_PLAIN_INTEGER = r"-?\d{1,12}"
_PLAIN_NUMBER = _PLAIN_INTEGER + r"(?:\.\d+)?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _YEAR + r"-\d{2}-\d{2}"
_US_DATE = r"(\d{1,2})/(\d{1,2})/(" + _YEAR + ")"
_TIME = r"\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?"

# Captures the file ID in a share link.
_SHARE_ID = r"/d/([a-zA-Z0-9_-]+)"

# Epoch (day 0) of Excel serial dates.
_SERIAL_EPOCH = date(1899, 12, 30)

UNKNOWN = "unknown"


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A *{pattern} *\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a value is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(~is_blank(text), as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, preserving whitespace in other values."""
    text = as_column(text)
    return when(text != "", text)


def is_plain_integer(text: ColumnOrName) -> Column:
    """Check whether a value is 1 to 12 digits with an optional leading minus sign."""
    return _matches_pattern(text, _PLAIN_INTEGER)


def is_plain_number(text: ColumnOrName) -> Column:
    """Check whether a value is a plain integer with an optional fractional part."""
    return _matches_pattern(text, _PLAIN_NUMBER)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain number as a double."""
    return when(is_plain_number(text), as_column(text).try_cast("double"))


def parse_money(text: ColumnOrName) -> Column:
    """Parse a plain number as a decimal rounded to cents, without an intermediate float."""
    return when(is_plain_number(text), as_column(text).try_cast(MONEY))


def parse_iso_date(text: ColumnOrName, allow_time: bool = False) -> Column:
    """Parse a yyyy-MM-dd date. With ``allow_time``, a trailing time is accepted and discarded."""
    pattern = f"{_ISO_DATE}(?: {_TIME})?" if allow_time else _ISO_DATE
    return when(_matches_pattern(text, pattern), as_column(text).try_cast("date"))


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy date; for example, ``2/5/2022`` is 2022-02-05."""
    year_first = regexp_replace(text, _US_DATE, "$3-$1-$2")
    return when(_matches_pattern(text, _US_DATE), year_first.try_cast("date"))


def parse_date_serial(text: ColumnOrName) -> Column:
    """Parse an Excel serial date (44602 is 2022-02-10), discarding the time component."""
    days = floor(as_column(text).try_cast("decimal(38,20)"))
    is_in_range = days.between(
        (date.min - _SERIAL_EPOCH).days, (date.max - _SERIAL_EPOCH).days
    )
    return when(is_in_range, date_add(lit(_SERIAL_EPOCH), days.try_cast("int")))


def share_id(url: ColumnOrName) -> Column:
    """Extract the file ID from a share link, or return null if there is none."""
    return empty_to_null(regexp_extract(url, _SHARE_ID, 1))


def normalize_place_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a state or city name for grouping. Blank values become ``UNKNOWN``."""
    return when(is_blank(text), UNKNOWN).otherwise(lower(trim(text)))
