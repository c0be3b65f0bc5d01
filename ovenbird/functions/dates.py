"""Calendar arithmetic in UTC, independent of the session time zone.

Days and months are derived from epoch seconds, so every executor agrees on
them whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; NULL stays NULL."""
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(SECONDS_PER_DAY))


def month_start(d: Column) -> Column:
    """First day of a date's month, as a date."""
    return F.trunc(d, "month")


def utc_month_start(d: Column) -> Column:
    """00:00 UTC on the first day of a date's month, as a timestamp."""
    return utc_midnight(month_start(d))


def whole_units(start: Column, end: Column, seconds: int) -> Column:
    """Whole units of ``seconds`` from ``start`` to ``end``, rounded down, so
    one microsecond before ``start`` is -1."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    unit = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, unit)) / unit).cast("long")


def iso_day(d: Column) -> Column:
    """A date written as ``yyyy-MM-dd``."""
    return d.cast("string")
