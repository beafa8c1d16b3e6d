"""Date parsing, date filters that support predicate pushdown, and date arithmetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = dt.date | str


def as_date(day: Day) -> dt.date:
    """Coerce a date or ``yyyy-MM-dd`` string to a date. Raise ValueError for anything else."""
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    if isinstance(day, dt.date) and not isinstance(day, dt.datetime):
        return day
    raise ValueError(f"not a day: {day!r}")


def days_between(start: Day, end: Day) -> list[dt.date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    start_date = as_date(start)
    end_date = as_date(end)
    if end_date <= start_date:
        raise ValueError(f"the range from {start_date} up to {end_date} holds no day")
    return [
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days)
    ]


def date_literal(day: Day) -> Column:
    """Return a date literal that is independent of the Python and JVM time zones."""
    return F.lit(as_date(day).isoformat()).cast("date")


def on_day(day: Day) -> Column:
    """Return a predicate matching rows on the given date."""
    return F.col("date") == date_literal(day)


def on_days(days: Iterable[Day]) -> Column:
    """Return a predicate matching rows on any of the given dates."""
    return F.col("date").isin([date_literal(day) for day in days])


def in_range(start: Day, end: Day) -> Column:
    """Return the predicate ``start <= date < end``."""
    return (F.col("date") >= date_literal(start)) & (F.col("date") < date_literal(end))


def monday_of(day: dt.date) -> dt.date:
    """Return the Monday on or before ``day``."""
    return day - dt.timedelta(days=day.weekday())


def week_start(date: Column | str = "date") -> Column:
    """Truncate a date column to the Monday of its week."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ columns, independent of the session time zone."""
    return (end - start).cast("decimal(20,6)")
