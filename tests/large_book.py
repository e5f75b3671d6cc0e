"""A synthetic loan book that is large relative to the batches merged into it."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.support import at, write_tables

PAYMENTS, LOANS = 20_000, 20
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_large_book(folder: Path) -> str:
    """Write loans with many equal same-day payments, plus a feed record that corrects one payment."""
    payment_date = date(2021, 1, 1)
    tables = {
        "loans": [("B", f"L{n}", *[None] * 7) for n in range(LOANS)],
        "payment_schedules": [
            (f"L{n}", f"S{n}", payment_date, Decimal(9)) for n in range(LOANS)
        ],
        "loan_payments": [
            (f"L{n % LOANS}", f"P{n}", payment_date, Decimal(9))
            for n in range(PAYMENTS)
        ],
        "payment_feed": [(1, at("2022-06-01"), "L0", "P0", "1/1/2021", "5")],
        "payment_reviews": [(1, at("2022-06-01"), "P0", "fraud")],
    }
    return write_tables(folder, tables)
