"""Time rendering in UTC, independent of the session time zone.

Dates and clock times are computed from epoch microseconds, so a job gives the same text whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000


# The years 1 to 9999 in epoch seconds, which dates in SQL engines and Python cover.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def in_calendar(ts: Column) -> Column:
    """The timestamp if it lies in the years 1 to 9999 (UTC), else null."""
    return F.when(F.unix_seconds(ts).between(_FIRST_SECOND, _LAST_SECOND), ts)


def landing_time(text: Column) -> Column:
    """The UTC time that a landing file's text states, or null.

    Four forms are read, digit for digit: ``2026-03-14T15:47:09Z``, ``2026-03-14 15:47:09``,
    ``14/03/2026 15:47`` (day first) and whole epoch seconds. Impossible dates are null.
    """
    year_first = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1 $4:00")
    clock = F.regexp_extract(year_first, r"\A(\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?=\z)|T\d\d:\d\d:\d\d(?=Z\z)))", 1)
    seconds = F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("long"))
    epoch = F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds))
    return F.coalesce(epoch, in_calendar(F.concat(clock, F.lit("Z")).try_cast("timestamp")))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour that holds a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; null stays null."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY)).cast("int"))


def _micros_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(_DAY))


def utc_clock(ts: Column, millis: bool = False) -> Column:
    """``HH:MM:SS`` (or ``HH:MM:SS.mmm`` with milliseconds truncated) of a timestamp in UTC."""
    m = _micros_of_day(ts)
    hh = F.floor(m / F.lit(3_600_000_000))
    mm = F.floor(F.pmod(m, F.lit(3_600_000_000)) / F.lit(60_000_000))
    ss = F.floor(F.pmod(m, F.lit(60_000_000)) / F.lit(1_000_000))
    if not millis:
        return F.format_string("%02d:%02d:%02d", hh, mm, ss)
    ms = F.floor(F.pmod(m, F.lit(1_000_000)) / F.lit(1_000))
    return F.format_string("%02d:%02d:%02d.%03d", hh, mm, ss, ms)
