"""Date expressions and the calendar key.

A calendar key is the date written as the integer ``yyyyMMdd``.  The
calendar is every day between two bounds, so whether a date has a key is a
range test; no join to the calendar table is needed to look a key up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar bounds of the warehouse's time dimension, both included.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """``yyyyMMdd`` integer of a date or of a timestamp's date."""
    d = _col(d).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def _in_calendar(d: Column, start: dt.date, end: dt.date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def date_key_or_default(d: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, default: int = -1) -> Column:
    """Calendar key, or ``default`` when the date is NULL or outside the calendar."""
    day = _col(d).cast("date")
    return F.when(_in_calendar(day, start, end), date_key(day)).otherwise(F.lit(default)).cast("int")


def date_key_or_null(d: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key, or NULL when the date is NULL or outside the calendar."""
    day = _col(d).cast("date")
    return F.when(_in_calendar(day, start, end), date_key(day)).cast("int")


def key_to_date(k: str | Column) -> Column:
    """The date of a ``yyyyMMdd`` key; NULL for NULL."""
    k = _col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.pmod(F.floor(k / 100), F.lit(100)).cast("int"), F.pmod(k, F.lit(100)).cast("int"))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
