"""Helpers for date-partitioned tables: listing a DataFrame's dates and co-locating rows by date."""

from __future__ import annotations

import datetime as dt
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Days = Collection[dt.date]

# A task buffers one row group per date it writes, so limit the number of dates for which it holds many rows.
DAYS_PER_TASK = 16
_MAX_SCANS = 4

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Exceeds the maximum of 32 small files that Spark assigns to one read task by default.
_MAX_OPEN_FILES = 40
_running_writes: Counter[SparkSession] = Counter()
_running_writes_lock = threading.Lock()


def distinct_days(rows: DataFrame) -> list[dt.date]:
    """Return the sorted distinct dates. Date cardinality is bounded, so they are safe to collect."""
    days = [row.date for row in rows.select("date").distinct().collect()]
    if None in days:
        raise ValueError("a row without a date belongs to no day")
    return sorted(days)


def collect_date_strings() -> Column:
    """Aggregate distinct dates as strings for ``observe``, which would return old dates in a different calendar."""
    return F.collect_set("date").cast("array<string>")


def parse_date_strings(date_strings: Iterable[str]) -> list[dt.date]:
    """Parse the result of ``collect_date_strings`` into sorted dates."""
    return sorted(map(dt.date.fromisoformat, date_strings))


def gather_days(rows: DataFrame) -> DataFrame:
    """Rebalance rows by date for writing; a date with many rows is still split across tasks."""
    return rows.hint("rebalance", "date")


def scan_by_days(rows: DataFrame) -> DataFrame:
    """Limit the number of dates each task writes, for rows read directly from files.

    Scanning the files once per batch of dates needs no disk space, whereas the shuffle data would be many times
    larger than the files. Falls back to rebalancing only when a long history would require too many scans.
    """
    epoch_day = F.zeroifnull(F.unix_date("date"))
    epoch_days = sorted(row[0] for row in rows.select(epoch_day).distinct().collect())
    batches = [
        epoch_days[start : start + DAYS_PER_TASK]
        for start in range(0, len(epoch_days), DAYS_PER_TASK)
    ]
    if not 0 < len(batches) <= _MAX_SCANS:
        return gather_days(rows)
    return reduce(
        DataFrame.union,
        [rows.filter(epoch_day.between(batch[0], batch[-1])) for batch in batches],
    )


@contextmanager
def file_per_day(spark: SparkSession) -> Iterator[None]:
    """Let write tasks keep one file open per date, avoiding a sort by date that could spill.

    An explicit session setting takes precedence. Streams may write concurrently, so the last to finish unsets ours.
    """
    with _running_writes_lock:
        if (
            owns_setting := spark in _running_writes
            or spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _running_writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_MAX_OPEN_FILES_SETTING)
