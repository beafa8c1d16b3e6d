"""Shared job helpers for opening tables and writing updated columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pageledger.plans.days import Days
from pageledger.plans.lookups import Lookup
from pageledger.schemas import PAGE_DAY_KEY, require_columns
from pageledger.sources.day_table import DayTable
from pageledger.sources.quarantine import Quarantine
from pageledger.sources.table import Table, select_updates

log = logging.getLogger(__name__)

_MAX_LOGGED_VALUES = 20

# A string is interpreted as a Parquet path.
FrameOrPath = DataFrame | str
TableOrPath = Table | str
DayTableOrPath = DayTable | str


def load_validated(
    spark: SparkSession, source: FrameOrPath, schema: StructType, label: str
) -> DataFrame:
    """Validate a DataFrame or Parquet dataset against ``schema`` and select the schema's columns."""
    if not isinstance(source, DataFrame | str):
        raise ValueError(f"{label} must be a DataFrame or a path, not {source!r}")
    df = spark.read.parquet(source) if isinstance(source, str) else source
    return require_columns(df, schema, label).select(*schema.names)


def as_table(spark: SparkSession, table: TableOrPath) -> Table:
    """Resolve a table or path to a ``Table``."""
    return table if isinstance(table, Table) else DayTable(spark, table)


def open_day_table(spark: SparkSession, table: DayTableOrPath) -> DayTable:
    """Open a table for overwriting whole date partitions, which only file-based tables support."""
    resolved_table = as_table(spark, table)
    if not isinstance(resolved_table, DayTable):
        raise ValueError(
            "this job writes whole days, so it needs a table that is kept in files"
        )
    return resolved_table.open_for_writing()


def open_distinct_tables(
    spark: SparkSession, input_table: TableOrPath, output_table: DayTableOrPath
) -> tuple[Table, DayTable]:
    """Open separate input and output tables, for jobs whose output schema differs and must not overwrite the input."""
    tables = Tables.open(spark, input_table, output_table)
    if tables.in_place:
        raise ValueError("this job can't write into its input")
    return tables.source, open_day_table(spark, output_table)


@dataclass(frozen=True)
class Tables:
    """A job's source and target tables, which may be the same table."""

    source: Table
    target: Table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_table: TableOrPath,
        output_table: TableOrPath | None = None,
    ) -> Tables:
        """Open the target for writing. This must happen before any read, as recovery may restore source rows."""
        source = as_table(spark, input_table)
        target = source if output_table is None else as_table(spark, output_table)
        if source.is_same(target):
            target = source
        elif (
            isinstance(source, DayTable)
            and isinstance(target, DayTable)
            and source.folder.overlaps(target.folder)
        ):
            raise ValueError(
                f"one of {source.folder.uri} and {target.folder.uri} lies inside the other"
            )
        return cls(source, target.open_for_writing())

    @property
    def in_place(self) -> bool:
        """True if the job writes into the table it reads."""
        return self.source is self.target

    def save(
        self, df: DataFrame, columns: Sequence[str], days: Days, only: str | None = None
    ) -> None:
        """Upsert ``columns`` from ``df``, which must hold all source rows for ``days`` with no other columns changed.

        ``only`` names an additional boolean column that flags the changed rows.
        """
        if self.in_place:
            self.target.write_back(df, columns, days, only)
        else:
            self.target.upsert(select_updates(df, columns, only), days=days)

    def output_like(self, source_df: DataFrame, days: Days) -> DataFrame:
        """Return a DataFrame with the target's schema, using ``source_df`` for in-place writes or a new target."""
        return (
            source_df
            if self.in_place or not self.target.exists()
            else self.target.read(days)
        )


def open_quarantine(spark: SparkSession, folder: str, table: Table) -> Quarantine:
    """Open the quarantine for records rejected by a job on ``table``."""
    return Quarantine(
        spark, folder, table.folder if isinstance(table, DayTable) else None
    )


def report_overflows(
    df: DataFrame, column: str, value: Column | str, quarantine: Quarantine | None
) -> DataFrame:
    """Report rows whose value overflows its column type, as ``url``, ``date``, ``column`` and ``value``.

    The report is computed eagerly and written to the quarantine, if given. Its row count and a sample are logged.
    """
    overflows = Lookup.of(
        df.select(*PAGE_DAY_KEY, F.lit(column), value).toDF(
            *PAGE_DAY_KEY, "column", "value"
        )
    )
    if overflows.count:
        sample = "; ".join(
            f"{row.value} for {row.url!r} on {row.date}"
            for row in overflows.rows.take(_MAX_LOGGED_VALUES)
        )
        log.warning(
            "%d values don't fit the column %s, among them: %s",
            overflows.count,
            column,
            sample,
        )
        if quarantine is not None:
            quarantine.add(overflows.rows)
    return overflows.rows
