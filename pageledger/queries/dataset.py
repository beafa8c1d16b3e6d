"""Readers for a directory of publisher tables stored as ``<name>.parquet``, and default query dates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pageledger import schemas
from pageledger.functions.dates import Day, as_date, days_between
from pageledger.jobs.copy import copy_table
from pageledger.jobs.tables import load_validated
from pageledger.plans.days import gather_days
from pageledger.plans.scratch import create_app_scratch_dir
from pageledger.sources.campaigns import load_campaigns
from pageledger.sources.day_table import DayTable

REVENUE_DAY = "2015-10-08"
ENRICHMENT_DAY = "2015-10-10"
RANGE_START = "2015-10-01"
RANGE_END = "2015-10-10"


def read_table(
    spark: SparkSession, path: str, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Read a full table, the single day ``start``, or ``start <= date < end``, depending on the bounds given."""
    if start is None:
        return DayTable(spark, path).read()
    return DayTable(spark, path).read(
        [as_date(start)] if end is None else days_between(start, end)
    )


@dataclass(frozen=True)
class Dataset:
    """A directory of publisher tables whose schemas are validated on read."""

    spark: SparkSession
    folder: str

    def path(self, name: str = "url_day") -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def page_days(self, name: str = "url_day") -> DataFrame:
        """Read a page-day table, with one row per page and day."""
        return DayTable(self.spark, self.path(name)).read(needs=schemas.PAGE_DAY)

    def campaigns(self, name: str = "campaigns") -> DataFrame:
        """Read the named campaign list."""
        return load_campaigns(self.spark, self.path(name))

    def writes(self) -> DataFrame:
        """Read the pending column writes for the page-day table."""
        return load_validated(
            self.spark, self.path("url_day_writes"), schemas.COLUMN_WRITE, "writes"
        )

    def requests(self) -> DataFrame:
        """Read the requests sent to the share-count service."""
        return load_validated(
            self.spark, self.path("share_requests"), schemas.SHARE_REQUEST, "requests"
        )

    def responses(self) -> DataFrame:
        """Read the raw responses from the share-count service."""
        return load_validated(
            self.spark,
            self.path("share_responses"),
            schemas.SHARE_RESPONSE,
            "responses",
        )

    def replies(self, run: int) -> DataFrame:
        """Read the recorded share-count service replies for one lookup run."""
        replies = load_validated(
            self.spark, self.path("share_service"), schemas.RECORDED_REPLY, "replies"
        )
        return replies.filter(replies["run_no"] == run)

    def new_path(self, label: str) -> str:
        """Return an empty scratch path for output, valid for the lifetime of the Spark application."""
        return create_app_scratch_dir(self.spark, label)

    def working_copy(self, name: str = "url_day") -> str:
        """Copy a page-day table to a scratch directory for a job to modify, and return its path."""
        copy_path = self.new_path(name)
        copy_table(self.spark, self.path(name), copy_path)
        return copy_path

    def new_table(self, page_days: DataFrame) -> str:
        """Write ``page_days`` to a scratch table for a job to modify, and return its path."""
        path = self.new_path("url_day")
        DayTable(self.spark, path).replace_days(gather_days(page_days))
        return path
