"""Calendar buckets used by the facts.

Week numbers follow the Sunday-based convention: week 1 starts on the first
Sunday of the year and the days before it are week 0 (range 0..53).  Week
*starts*, on the other hand, are Mondays.  ISO weeks are a third convention
used by the incident queries.  The three are deliberately kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(ts: Column) -> Column:
    return F.to_date(ts)


def year_of(ts: Column) -> Column:
    return F.year(ts)


def month_of(ts: Column) -> Column:
    return F.month(ts)


def week_sunday(ts: Column) -> Column:
    """Number of Sundays from 1 January up to the date (0..53)."""
    d = F.to_date(ts)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def week_iso(ts: Column) -> Column:
    """ISO 8601 week number: Monday weeks, week 1 holds the first Thursday."""
    return F.weekofyear(F.to_date(ts))


def month_end(ts: Column) -> Column:
    return F.last_day(F.to_date(ts))


def week_start(ts: Column) -> Column:
    """The Monday on or before the date."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def days_between(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))
