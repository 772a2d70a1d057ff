"""Timestamp parsing, formatting and UTC bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    rlike,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` with ``Z`` or an offset. Return null if invalid."""
    return when(rlike(text, lit(_ISO_TIMESTAMP_PATTERN)), coalesce(text)).try_cast(
        "timestamp_ltz"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole ``period_micros`` intervals since the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def iso_utc(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting fractional seconds if zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add(
        "SECOND", period_number(timestamp, SECOND), epoch
    ).cast("string")
    micros = pmod(unix_micros(timestamp), lit(SECOND))
    fraction = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(replace(datetime_str, lit(" "), lit("T")), fraction, lit("+00:00"))
