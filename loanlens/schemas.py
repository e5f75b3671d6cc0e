"""Schemas of the stored and landed tables.

Column order matters because columns in landed files are mapped by position. No source enforces
key or not-null constraints, so every field is nullable.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()

# Monetary amounts always use decimals so that sums do not depend on row order.
MONEY = DecimalType(18, 2)
UNROUNDED_MONEY = DecimalType(18, 4)
# Wide enough for both types above. Arithmetic is slower, so it is used only where both occur.
WIDE_MONEY = DecimalType(20, 4)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType(schema.fields + build_schema(**types).fields)


BORROWERS = build_schema(
    borrower_id=STRING,
    state=STRING,
    city=STRING,
    zip_code=STRING,
    borrower_credit_score=STRING,
)

LOANS = build_schema(
    borrower_id=STRING,
    loan_id=STRING,
    date_of_release=DATE,
    term=DOUBLE,
    interest_rate=DOUBLE,
    loan_amount=MONEY,
    down_payment=MONEY,
    payment_frequency=DOUBLE,
    maturity_date=DATE,
)

PAYMENT_SCHEDULES = build_schema(
    loan_id=STRING,
    schedule_id=STRING,
    expected_payment_date=DATE,
    expected_payment_amount=UNROUNDED_MONEY,
)

# Numeric workbook cells, unlike numbers parsed from text, can have up to 16 integer digits.
DELIVERED_SCHEDULES = extend_schema(
    PAYMENT_SCHEDULES[:-1], expected_payment_amount=WIDE_MONEY
)

LOAN_PAYMENTS = build_schema(
    loan_id=STRING, payment_id=STRING, date_paid=DATE, amount_paid=UNROUNDED_MONEY
)

RATES = build_schema(
    rate_timestamp=TIMESTAMP,
    currency_from=STRING,
    usd_to_currency_rate=DOUBLE,
    currency_to_usd_rate=DOUBLE,
    currency_to=STRING,
)

SOURCE_FILES = build_schema(
    file_id=LONG,
    landed_at=TIMESTAMP,
    source_url=STRING,
    target_table=STRING,
    file_type=STRING,
    file_bytes=BinaryType(),
)

PAYMENT_FEED = build_schema(
    feed_id=LONG,
    received_at=TIMESTAMP,
    loan_id=STRING,
    payment_id=STRING,
    date_paid=STRING,
    amount_paid=STRING,
)

FX_RESPONSES = build_schema(response_id=LONG, fetched_at=TIMESTAMP, payload=STRING)

PAYMENT_REVIEWS = build_schema(
    review_id=LONG, reviewed_at=TIMESTAMP, payment_id=STRING, verdict=STRING
)

LOAN_LOSSES = build_schema(
    entry_id=LONG, loan_id=STRING, entry_date=DATE, entry_type=STRING, amount=MONEY
)


@dataclass(frozen=True)
class LoanTable:
    """Metadata for one of the four loan book tables, including its source file type.

    ``key`` is the column expected to be unique. ``amount`` and ``date`` are the columns used to
    compute control totals.
    """

    name: str
    schema: StructType
    file_type: str
    key: str
    amount: str | None = None
    date: str | None = None


LOAN_TABLES = {
    table.name: table
    for table in (
        LoanTable("borrowers", BORROWERS, "sheet", key="borrower_id"),
        LoanTable(
            "loans",
            LOANS,
            "csv",
            key="loan_id",
            amount="loan_amount",
            date="date_of_release",
        ),
        LoanTable(
            "payment_schedules",
            DELIVERED_SCHEDULES,
            "xlsx",
            key="schedule_id",
            amount="expected_payment_amount",
            date="expected_payment_date",
        ),
        LoanTable(
            "loan_payments",
            LOAN_PAYMENTS,
            "csv",
            key="payment_id",
            amount="amount_paid",
            date="date_paid",
        ),
    )
}
