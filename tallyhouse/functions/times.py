"""Date and time arithmetic on epoch values, always in UTC regardless of the session time zone.

Values outside Spark's supported range return null, so a single bad timestamp cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.values import ColumnOrName, to_column

SECONDS_PER_DAY = 86_400
# 9999-12-31 23:59:59, the latest time that fits yyyy-MM-dd HH:mm:ss.
MAX_DATETIME_EPOCH_SECONDS = 253_402_300_799

_MAX_EPOCH_SECONDS = 9_000_000_000_000
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _null_if_out_of_range(seconds: ColumnOrName) -> Column:
    return F.when(
        to_column(seconds).between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        to_column(seconds),
    )


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = to_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return F.try_subtract(to_column(value), F.pmod(to_column(value), F.lit(step)))


def second_of(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(millis, 1000)


def day_of(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).try_cast("int"))


def millis_to_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(
        floor_div(millis, SECONDS_PER_DAY * 1000).try_cast("int")
    )


def day_number(day: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return (
        F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    ).try_cast("int")


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(_null_if_out_of_range(seconds))


def clock_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", _null_if_out_of_range(seconds), epoch).cast(
        "string"
    )


def clock_second(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to epoch seconds; null for other formats and invalid dates."""
    utc_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(
        to_column(text).rlike(_DATETIME_PATTERN), F.unix_seconds(utc_timestamp)
    )


def clock_date(text: ColumnOrName) -> Column:
    """Extract ``yyyy-MM-dd`` from ``yyyy-MM-dd HH:mm:ss``; null for other formats and invalid dates."""
    return day_of(clock_second(text)).cast("string")
