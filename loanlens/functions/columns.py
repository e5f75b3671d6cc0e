"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to [lower, upper], preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_positive_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number greater than 0; otherwise false, including null and NaN."""
    value = as_column(value)
    return coalesce((value > 0) & (value < float("inf")), lit(False))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null unless the denominator is positive."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def first_row(*sort_columns: str) -> Column:
    """Aggregate to the first row ordered by ``sort_columns``, ascending with nulls last.

    Returns a struct containing those columns. Unlike a ranking window, this uses map-side partial
    aggregation, so it is not affected by key skew.
    """
    fields = []
    for name in sort_columns:
        fields += [col(name).isNull().alias(f"{name}_is_null"), col(name)]
    return F.min(struct(*fields))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse an expensive expression's result.

    Pushing a filter through a projection inlines the projected expression at every reference.
    Filters on a generator's output are not pushed down, so this explodes a single-element array.
    """
    return explode(array(value))
