"""Calendar and time-slot keys computed from instants, in UTC.

All expressions work on epoch microseconds, so their results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_of_day(ts: str | Column) -> Column:
    """Microseconds since midnight UTC."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour 0..23 of the instant in UTC."""
    return (micros_of_day(ts) / (3600 * MICROS_PER_SECOND)).cast("int")


def utc_minute(ts: str | Column) -> Column:
    """Minute 0..59 of the instant in UTC."""
    return (F.pmod(micros_of_day(ts), F.lit(3600 * MICROS_PER_SECOND)) / (60 * MICROS_PER_SECOND)).cast("int")


def utc_second(ts: str | Column) -> Column:
    """Second 0..59 of the instant in UTC."""
    return (F.pmod(micros_of_day(ts), F.lit(60 * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("int")


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Instant truncated to a multiple of ``seconds`` since 1970-01-01 UTC."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def slot_of(hour: Column, minute: Column) -> Column:
    """Half-hour slot 1..48 of a service day that starts at 03:00.

    Hours 3..23 give 2*hour-5 and hours 0..2 give 2*hour+43, plus one when
    the minutes exceed 30, so odd slots last 31 minutes and even ones 29.
    """
    base = F.when(hour >= 3, hour * 2 - 5).otherwise(hour * 2 + 43)
    return (base + F.when(minute > 30, 1).otherwise(0)).cast("int")


def time_slot(ts: str | Column) -> Column:
    """Half-hour service slot 1..48 of the instant (see ``slot_of``)."""
    return slot_of(utc_hour(ts), utc_minute(ts))


def day_key(ts: str | Column) -> Column:
    """yyyyMMdd of the UTC calendar day, as INT."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(ts: str | Column) -> Column:
    """yyyyMM of the UTC calendar month, as INT."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def time_key(ts: str | Column) -> Column:
    """HHmmss on a 24-hour clock with leading zeros."""
    text = F.format_string("%02d%02d%02d", utc_hour(ts), utc_minute(ts), utc_second(ts))
    return F.when(_col(ts).isNotNull(), text)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, microsecond precision, as DOUBLE."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))
