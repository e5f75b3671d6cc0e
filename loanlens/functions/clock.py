"""UTC date and timestamp helpers.

Dates and hours are derived from epoch time rather than by casting, so results are independent of
the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

from loanlens.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
DAYS_PER_YEAR = 365

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc_datetime(as_of: datetime | None = None) -> datetime:
    """Convert ``as_of`` (default: now) to UTC. Naive datetimes are assumed to be UTC."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of.replace(tzinfo=UTC) if as_of.tzinfo is None else as_of.astimezone(UTC)


def utc_today(as_of: datetime | None = None) -> date:
    """Return the UTC date of ``as_of`` (default: now)."""
    return to_utc_datetime(as_of).date()


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of ``day``'s month, shifted by ``month_offset`` (may be negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )


def fractional_days_since(day: ColumnOrName, as_of: datetime) -> Column:
    """Return fractional days from midnight UTC on ``day`` to ``as_of``; negative for later days."""
    as_of_micros = (to_utc_datetime(as_of) - _EPOCH) // timedelta(microseconds=1)
    midnight_micros = unix_date(day).cast("long") * MICROS_PER_DAY
    return (as_of_micros - midnight_micros) / MICROS_PER_DAY


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the dates in [start, end). ``end`` must be after ``start``."""
    return sequence(start, date_sub(end, 1))
