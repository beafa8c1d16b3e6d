"""A date-partitioned, file-based table with crash-safe updates.

Spark overwrites a partition by deleting its directory and then moving the new one in. A crash between
the two steps would lose the partition permanently if the new rows were derived from the old ones. Such
rewrites are therefore staged under ``_pending`` and published from there, and the next writer
completes any interrupted publish. Assumes a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pageledger.folders import Folder, ManagedFolder, isolated_write_options
from pageledger.functions.dates import on_days
from pageledger.plans.days import Days, distinct_days, file_per_day, gather_days
from pageledger.plans.updates import upsert_columns
from pageledger.schemas import PAGE_DAY_KEY, require_columns
from pageledger.sources.table import Table

log = logging.getLogger(__name__)

# A row group is the smallest unit a task can read. These rows compress so well that a default-sized
# row group would hold millions of them, leaving a large partition to a few slow tasks.
ROWS_PER_ROW_GROUP = 131_072

_FILE_FORMATS = {"parquet", "orc", "json"}
_PARTITION_PREFIX = "date="
# Spark's partition for null dates. An empty table stores its schema in a zero-row file there.
_NULL_PARTITION = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"
_PENDING_DIR = "_pending"
_COMPLETE_MARKER = "_COMPLETE"
_OVERWRITTEN_MARKER = "_OVERWRITTEN"
_PUBLISHED_MARKER = "_PUBLISHED"


class UnfinishedWriteError(RuntimeError):
    """Some requested partitions may be missing rows because a rewrite is in progress or was interrupted."""


class DayTable(Table):
    """A file-based table. Reads accept any files with a ``date`` column; writes require partitioning by it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format
        self.schema = schema

    def is_same(self, other: Table) -> bool:
        """Return True if both tables' paths resolve to the same directory."""
        return isinstance(other, DayTable) and other.folder.uri == self.folder.uri

    def exists(self) -> bool:
        """Return True if the table has been created, even if it is empty."""
        names = self._visible_names()
        if names == [_NULL_PARTITION]:
            # A crash while creating an empty table can leave this partition without its schema file.
            return (self.folder / _NULL_PARTITION).holds(f"*.{self.file_format}")
        return bool(names)

    def is_partitioned(self) -> bool:
        """Return True if the table has date partition directories."""
        return bool(self._day_folders())

    def days(self) -> list[dt.date]:
        """Return the sorted partition dates, falling back to a scan for unpartitioned files."""
        dirs = self._day_folders()
        if not dirs and self.exists():
            return super().days()
        return [
            dt.date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in dirs
            if name != _NULL_PARTITION
        ]

    def takes_column(self, name: str) -> bool:
        """Return True, since file-based tables accept new columns through schema evolution."""
        return True

    def day_stamps(self) -> dict[dt.date, object]:
        """Return a version stamp per date. One listing per partition is enough, as Spark never reuses file names."""
        return {day: self._folder_of(day).stamp() for day in self.days()}

    def read(
        self, days: Days | None = None, needs: StructType | None = None
    ) -> DataFrame:
        """Read ``days`` without listing files in other partitions. Columns missing from a partition read as null."""
        if any(
            days is None or set(days).intersection(staged.days())
            for staged in self._unfinished()
        ):
            raise UnfinishedWriteError(
                f"{self.folder.uri}: wait for the job that writes it, or run that job again"
            )
        partitions = self._day_folders()
        if not partitions and not self.exists():
            raise ValueError(f"there is no table at {self.folder.uri}")
        if not partitions:
            df = self._reader().load(self.folder.uri)
        elif days is None:
            df = self._load([self.folder.uri])
        else:
            # If no requested partition exists, read the latest one for its schema; the date filter drops its rows.
            to_read = sorted(
                {_partition_name(d) for d in days}.intersection(partitions)
            ) or [_latest_partition(partitions)]
            df = self._load([f"{self.folder.uri}/{name}" for name in to_read])
        if needs is not None:
            require_columns(df, needs, self.folder.uri)
        return df if days is None else df.filter(on_days(days))

    def open_for_writing(self) -> Self:
        """Validate the partition layout and file format, then complete any interrupted rewrites."""
        names = self._visible_names()
        if not all(name.startswith(_PARTITION_PREFIX) for name in names):
            raise ValueError(
                f"{self.folder.uri} is not partitioned by date; copy it to a new table first"
            )
        other_formats = ",".join(_FILE_FORMATS - {self.file_format})
        if names and (self.folder / _latest_partition(names)).holds(
            f"*.{{{other_formats}}}"
        ):
            raise ValueError(
                f"{self.folder.uri} holds files in another format than {self.file_format}"
            )
        for staged in self._unfinished():
            self._publish(staged)
            log.warning(
                "finished an interrupted rewrite; %s is no longer needed",
                staged.folder.uri,
            )
        return self

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty, readable table with ``schema`` if none exists."""
        if not self.exists():
            self._save_no_rows(_NULL_PARTITION, schema)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self.open_for_writing()
        self._save(df, "append")

    def replace_days(self, df: DataFrame, days: Days = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any other ``days``. ``df`` must not read from this table."""
        self.open_for_writing()
        self._overwrite(df, days)

    def rewrite_days(self, df: DataFrame, days: Days = ()) -> None:
        """Like ``replace_days``, but stage the write so that ``df`` can be derived from this table."""
        self.open_for_writing()
        staging_dir = ManagedFolder(self.folder / _PENDING_DIR, "rewrite")
        staged = DayTable(self.spark, staging_dir.uri, self.file_format, df.schema)
        try:
            staged._overwrite(df, days)
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.mark(_COMPLETE_MARKER)
        self._publish(staged)
        staging_dir.remove()

    def write_back(
        self, df: DataFrame, columns: Sequence[str], days: Days, only: str | None = None
    ) -> None:
        """Rewrite the partitions in ``df``. It already holds their full contents, so no join is needed."""
        self.rewrite_days(df if only is None else df.drop(only))

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str] = PAGE_DAY_KEY,
        days: Days | None = None,
    ) -> None:
        """Upsert ``updates_df``, reading and rewriting only the affected partitions. New columns are added."""
        self.open_for_writing()
        if not self.exists():
            self._overwrite(gather_days(updates_df), ())
            return
        days = distinct_days(updates_df) if days is None else days
        existing_df = self.read(days)
        shared_fields = [
            field
            for field in updates_df.schema
            if field.name in key or field.name in existing_df.columns
        ]
        require_columns(existing_df, StructType(shared_fields), self.folder.uri)
        merged_df = upsert_columns(existing_df, updates_df, key)
        if len(days) > 1:
            merged_df = gather_days(merged_df)
        if set(days).isdisjoint(self.days()):
            self._overwrite(merged_df, ())
        else:
            self.rewrite_days(merged_df)

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format)
        return (
            reader.option("mergeSchema", "true")
            if self.schema is None
            else reader.schema(self.schema)
        )

    def _load(self, paths: list[str]) -> DataFrame:
        """Load files or directories under the table root, deriving ``date`` from the partition path."""
        df = self._reader().option("basePath", self.folder.uri).load(paths)
        return df.withColumn("date", F.col("date").cast("date"))

    def _visible_names(self) -> list[str]:
        return [name for name in self.folder.names() if not name.startswith(("_", "."))]

    def _day_folders(self) -> list[str]:
        return [
            name for name in self.folder.names() if name.startswith(_PARTITION_PREFIX)
        ]

    def _unfinished(self) -> list[DayTable]:
        """Return the rewrites that are fully staged but not yet marked as published."""
        staging_root = self.folder / _PENDING_DIR
        return [
            DayTable(self.spark, staging_dir.uri, self.file_format, self.schema)
            for staging_dir in (staging_root / name for name in staging_root.names())
            if (staging_dir / _COMPLETE_MARKER).exists()
            and not (staging_dir / _PUBLISHED_MARKER).exists()
        ]

    def _folder_of(self, day: dt.date) -> Folder:
        return self.folder / _partition_name(day)

    def _publish(self, staged: DayTable) -> None:
        """Overwrite each partition with its smallest staged file via Spark, then move the remaining files in.

        This re-encodes only one file per partition, regardless of partition size.
        """
        days = staged.days()
        partition_files = {
            name: (staged.folder / name).files_by_size()
            for name in map(_partition_name, days)
        }
        if not (staged.folder / _OVERWRITTEN_MARKER).exists():
            smallest_files = [
                f"{staged.folder.uri}/{part}/{names[0]}"
                for part, names in partition_files.items()
            ]
            self._overwrite(
                staged._load(smallest_files) if days else staged.read(), days
            )
            staged.folder.mark(_OVERWRITTEN_MARKER)
        for file in (
            f"{part}/{name}"
            for part, names in partition_files.items()
            for name in names[1:]
        ):
            (staged.folder / file).move_to(self.folder / file)
        staged.folder.mark(_PUBLISHED_MARKER)

    def _overwrite(self, df: DataFrame, days: Days) -> None:
        """Overwrite the partitions in ``df``, then truncate any of ``days`` whose file listing did not change."""
        files_before = {day: self._folder_of(day).names() for day in days}
        self._save(df, "overwrite")
        for day, names in files_before.items():
            if self._folder_of(day).names() == names:
                self._save_no_rows(_partition_name(day), df.schema)

    def _save(self, df: DataFrame, mode: str) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
        }
        if self.file_format == "parquet":
            # Every update rewrites whole partitions, so better compression pays off on each write.
            options["compression"] = df.sparkSession.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            )
        writer = (
            df.write.format(self.file_format)
            .mode(mode)
            .options(**options, **isolated_write_options())
        )
        with file_per_day(df.sparkSession):
            writer.partitionBy("date").save(self.folder.uri)
        self.create_if_missing(df.schema)

    def _save_no_rows(self, partition: str, schema: StructType) -> None:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in schema
            if field.name != "date"
        ]
        empty_df = self.spark.range(0).select(*columns)
        empty_df.write.format(self.file_format).mode("overwrite").save(
            f"{self.folder.uri}/{partition}"
        )


def _partition_name(day: dt.date) -> str:
    return f"{_PARTITION_PREFIX}{day.isoformat()}"


def _latest_partition(partitions: Sequence[str]) -> str:
    return max(partitions, key=lambda name: (name != _NULL_PARTITION, name))
