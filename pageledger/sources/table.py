"""The storage-agnostic table interface used by jobs."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pageledger.plans.days import Days, distinct_days
from pageledger.schemas import PAGE_DAY_KEY


class Table(ABC):
    """A table with a ``date`` column that is read by date and upserted by key."""

    @abstractmethod
    def read(
        self, days: Days | None = None, needs: StructType | None = None
    ) -> DataFrame:
        """Read the rows for ``days`` (default: all), validating the schema against ``needs`` if given."""

    @abstractmethod
    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str] = PAGE_DAY_KEY,
        days: Days | None = None,
    ) -> None:
        """Upsert the columns of ``updates_df`` by ``key``, including null values.

        Other columns and rows are unchanged, and new keys are inserted with nulls in the other columns. ``key`` must
        include ``date`` and be unique in ``updates_df``. Passing all of its dates as ``days`` may avoid a scan.
        """

    @abstractmethod
    def is_same(self, other: Table) -> bool:
        """Return True if both objects refer to the same underlying table."""

    def write_back(
        self, df: DataFrame, columns: Sequence[str], days: Days, only: str | None = None
    ) -> None:
        """Upsert ``columns`` from ``df``, which holds all this table's rows for ``days`` with no other column changed.

        ``only`` names an extra boolean column that flags the changed rows. It is not written.
        """
        self.upsert(select_updates(df, columns, only), days=days)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty, readable table if none exists. Backends that can't create tables validate ``schema``."""
        self.read(needs=schema)

    def takes_column(self, name: str) -> bool:
        """Return True if the column exists or can be added on write."""
        return name in self.read().columns

    def day_stamps(self) -> dict[dt.date, object] | None:
        """Return a version stamp per date that changes on each write to that date, or None if unsupported."""
        return None

    def open_for_writing(self) -> Self:
        """Ensure the table is writable. Jobs call this before reading it."""
        return self

    def exists(self) -> bool:
        """Return True if the table exists, or False if the first write will create it."""
        return True

    def is_partitioned(self) -> bool:
        """Return True if the table is partitioned by date, so reads can prune partitions."""
        return False

    def days(self) -> list[dt.date]:
        """Return the table's distinct dates in sorted order."""
        return distinct_days(self.read())


def select_updates(
    df: DataFrame, columns: Sequence[str], only: str | None
) -> DataFrame:
    """Select the key and ``columns``, filtering on the boolean column ``only`` if given."""
    return (df if only is None else df.filter(only)).select(*PAGE_DAY_KEY, *columns)
