"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Built-ins such as `date_trunc` and `unix_micros` first convert these timestamps to the session time zone, which
shifts them around daylight saving transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankaudit.functions.quoting import literal

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; `lit` would apply the session time zone."""
    return F.expr(literal(value))


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, interval(unit))


def floor_time(column: str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket of size `width`, such as one hour."""
    offset_us = F.pmod(
        elapsed(timestamp_ntz_literal(EPOCH), F.col(column), MICROSECOND),
        F.lit(width // MICROSECOND),
    )
    return F.col(column) - interval(MICROSECOND) * offset_us


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def explode_hours(start: datetime, end: datetime) -> Column:
    """Generate one row per hour from `start` (inclusive) to `end` (exclusive)."""
    hours = F.sequence(F.lit(0), F.lit((end - start - MICROSECOND) // HOUR))
    return F.explode(
        F.transform(
            hours, lambda hour: timestamp_ntz_literal(start) + interval(HOUR) * hour
        )
    )
