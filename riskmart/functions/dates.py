"""Date expressions for monthly snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(value: str | dt.date) -> dt.date:
    """A ``datetime.date`` from an ISO string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_starts(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First-of-month dates from the first of ``start``'s month to ``end``,
    inclusive.  An end before that first month gives no months.

    This is the run's calendar, a parameter list of a few dozen dates; the
    data-dependent work on it happens in Spark.
    """
    first = to_date(start).replace(day=1)
    last = to_date(end)
    months = []
    current = first
    while current <= last:
        months.append(current)
        current = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def date_lit(value: str | dt.date) -> Column:
    return F.lit(to_date(value))


def is_month_start_in(c: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """True when ``c`` is exactly one of the run's month starts.

    A row dated another day, outside the range, or with a NULL date is in no
    snapshot.  Written as a range test plus a day test so the range part is
    pushed to the Parquet scan.
    """
    months = month_starts(start, end)
    if not months:
        return F.lit(False)
    return c.between(F.lit(months[0]), F.lit(months[-1])) & (F.dayofmonth(c) == 1)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month,
    ignoring the day."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
