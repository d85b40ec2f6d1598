"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(F.to_date(c), "month")


def year_month(d: Column | str) -> Column:
    """'YYYY-MM' label of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM")


def sunday_week_of_year(d: Column | str) -> Column:
    """Week number with weeks starting on Sunday, 0 before the year's first Sunday (0-53).

    ``weekofyear`` is the ISO week and disagrees on about 40% of days.
    """
    c = F.col(d) if isinstance(d, str) else d
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("long")


def whole_months_between(end: Column | str, start: Column | str) -> Column:
    """Month boundaries crossed going from ``start`` to ``end`` (signed)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed calendar days from ``start`` to ``end`` as BIGINT."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(F.to_date(e), F.to_date(s)).cast("long")


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("HOUR", s, e)


def wall_clock(moment: dt.datetime) -> Column:
    """A timestamp without time zone; built from text, so no session's zone can shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
