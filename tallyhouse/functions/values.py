"""Numeric parsing, aggregation and ratio helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(16,2)"
MONEY_TOTAL = "decimal(38,2)"


def to_column(value: ColumnOrName) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions accept either."""
    return F.col(value) if isinstance(value, str) else value


def pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    The optimizer cannot push downstream filters past a generator, so it does not inline a costly expression into each.
    """
    return F.explode(F.array(value))


def money(text: ColumnOrName) -> Column:
    """Parse a string as a decimal, rounded half up to two places; null if invalid."""
    return to_column(text).try_cast(MONEY)


def quantity(text: ColumnOrName) -> Column:
    """Parse a string as an int; null if invalid."""
    return to_column(text).try_cast("int")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(to_column(value), F.lit(0))


def safe_sum(value: ColumnOrName) -> Column:
    """Sum producer-supplied integers, treating nulls as zero. Returns null instead of raising on overflow."""
    return F.try_sum(zero_if_null(value))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; zero if none match."""
    return zero_if_null(F.sum(F.when(condition, to_column(value))))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts as an exact decimal; zero if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
