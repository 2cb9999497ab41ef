"""UTC calendar helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``. Event
reports are defined on UTC calendar days, so these helpers work on epoch microseconds
instead, which gives the same answer under any session time zone. All of them are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column | str) -> Column:
    """Monday of the UTC week (weeks start Monday 00:00 UTC) of a timestamp."""
    day = utc_date(ts)
    # dayofweek: Sunday=1 ... Saturday=7, so days since Monday = (dow + 5) % 7.
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour 0..23 of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def truncate_to(ts: Column | str, unit_micros: int) -> Column:
    """Timestamp truncated to a multiple of ``unit_micros`` since the epoch (UTC-aligned)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # Spark's % keeps the dividend's sign, so subtracting it truncates toward zero.
    return ((diff - diff % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("bigint")
