"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

from loanlens.functions.columns import ColumnOrName, as_column
from loanlens.schemas import MONEY, MONEY_TOTAL


def to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents, half away from zero. Amounts are rounded before aggregation."""
    return F.round(amount, 2).cast(MONEY)


def cast_to_total(amount: ColumnOrName) -> Column:
    """Cast a sum or difference of amounts to ``MONEY_TOTAL``, the type used for all totals."""
    return as_column(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 and cast to ``MONEY_TOTAL``."""
    return cast_to_total(coalesce(amount, lit(0)))


def clamp_non_negative(amount: ColumnOrName) -> Column:
    """Replace null and negative values with 0 and cast to ``MONEY_TOTAL``."""
    return cast_to_total(greatest(amount, lit(0)))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cast_to_total(F.sum(amount))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))
