"""Jobs that save tables derived from the page-days: tag totals, the tag index, the ledger and reach summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, as_date, days_between
from pageledger.jobs.tables import (
    DayTableOrPath,
    TableOrPath,
    Tables,
    as_table,
    open_distinct_tables,
)
from pageledger.operators.allocation import campaign_shares
from pageledger.operators.impressions import pages_by_tag, tag_totals
from pageledger.operators.sketches import (
    build_daily_reach_sketches,
    estimate_reach_between,
)
from pageledger.plans.days import Days, gather_days
from pageledger.plans.scratch import materialize
from pageledger.schemas import page_day_schema
from pageledger.sources.campaigns import CampaignSource, load_campaigns
from pageledger.sources.day_table import DayTable
from pageledger.sources.table import Table

REQUIRED_COLUMNS = page_day_schema("tags", "pif", "pi")


def save_tag_totals(
    spark: SparkSession,
    input_table: TableOrPath,
    totals_table: DayTableOrPath,
    *,
    start: Day,
    end: Day | None = None,
) -> None:
    """Write ``(tag, date, pi)`` for the day ``start``, or for ``start <= date < end``; other dates are unchanged.

    Each date partition is fully overwritten, so a tag removed from all of a day's pages leaves no stale total.
    """
    days = [as_date(start)] if end is None else days_between(start, end)
    source, target = open_distinct_tables(spark, input_table, totals_table)
    _overwrite_partitions(target, gather_days(_compute_tag_totals(source, days)), days)


def upsert_tag_totals(
    spark: SparkSession,
    input_table: TableOrPath,
    totals_table: TableOrPath,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> None:
    """Upsert ``(tag, date, pi)`` into a file-based or store-backed table keyed by tag and date, deleting nothing.

    Totals cover the day ``start``, the range ``start <= date < end``, or all dates if neither bound is given.
    """
    if start is None and end is None:
        days = None
    else:
        days = [as_date(start)] if end is None else days_between(start, end)
    tables = Tables.open(spark, input_table, totals_table)
    totals_df = _compute_tag_totals(tables.source, days)
    if tables.target.exists():
        tables.target.read([], needs=totals_df.schema)
    tables.target.upsert(materialize(totals_df), ["tag", "date"], days)


def _compute_tag_totals(source: Table, days: Days | None) -> DataFrame:
    return tag_totals(source.read(days, REQUIRED_COLUMNS)).select(
        "tag", "date", F.col("total").alias("pi")
    )


def save_tag_index(
    spark: SparkSession, input_table: TableOrPath, index_table: DayTableOrPath
) -> None:
    """Overwrite the index of pages by tag and date.

    Files are sorted by tag to enable data skipping on tag filters, then by URL to improve compression.
    """
    source, target = open_distinct_tables(spark, input_table, index_table)
    index_df = pages_by_tag(source.read(needs=REQUIRED_COLUMNS))
    _overwrite_partitions(target, index_df.sortWithinPartitions("date", "tag", "url"))


def save_ledger(
    spark: SparkSession,
    input_table: TableOrPath,
    ledger_table: DayTableOrPath,
    *,
    campaigns: CampaignSource,
) -> None:
    """Overwrite the ledger of payments per campaign, page and date."""
    campaigns = load_campaigns(spark, campaigns)
    source, target = open_distinct_tables(spark, input_table, ledger_table)
    ledger_df = campaign_shares(source.read(needs=REQUIRED_COLUMNS), campaigns)
    _overwrite_partitions(
        target, ledger_df if source.is_partitioned() else gather_days(ledger_df)
    )


def save_reach_summaries(
    spark: SparkSession,
    input_table: TableOrPath,
    summary_table: DayTableOrPath,
    *,
    campaigns: CampaignSource,
    day: Day | None = None,
) -> None:
    """Overwrite the reach sketches for one day or all days. They can be merged to estimate reach for any range."""
    days = None if day is None else [as_date(day)]
    campaigns = load_campaigns(spark, campaigns)
    source, target = open_distinct_tables(spark, input_table, summary_table)
    _overwrite_partitions(
        target,
        gather_days(
            build_daily_reach_sketches(source.read(days, REQUIRED_COLUMNS), campaigns)
        ),
        days,
    )


def read_reach(
    spark: SparkSession, summary_table: DayTableOrPath, *, start: Day, end: Day
) -> DataFrame:
    """Estimate each campaign's distinct page count for ``start <= date < end`` using only the saved sketches."""
    return estimate_reach_between(
        as_table(spark, summary_table).read(days_between(start, end)), start, end
    )


def _overwrite_partitions(
    target: DayTable, df: DataFrame, days: Days | None = None
) -> None:
    """Overwrite the given date partitions, or all. The schema check guards against overwriting the wrong table."""
    if target.exists():
        target.read([], needs=df.schema)
    target.replace_days(
        df, [day for day in target.days() if days is None or day in days]
    )
