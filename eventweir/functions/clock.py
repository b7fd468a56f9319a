"""Date and time arithmetic in UTC. Durations are integer microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division, so that timestamps before the Unix epoch are handled consistently."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def interval_index(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the index of the interval containing `timestamp`, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), interval_micros)


def interval_start(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the start of the epoch-aligned interval containing `timestamp`."""
    return timestamp_micros(
        interval_index(timestamp, interval_micros) * interval_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(interval_index(timestamp, HOUR), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    return trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def round_to_sql_datetime(timestamp: Column | str) -> Column:
    """Round to SQL `DATETIME` precision (1/300 second), where milliseconds end in 0, 3 or 7."""
    ticks = floor_div(unix_micros(timestamp) * 3 + 5_000, 10_000)
    return timestamp_millis(floor_div(ticks * 10 + 1, 3))
