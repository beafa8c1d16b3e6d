"""Jobs that allocate campaign budgets and write the resulting revenue."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.folders import Folder
from pageledger.functions.dates import Day, as_date, days_between
from pageledger.functions.maps import sum_amounts
from pageledger.functions.money import to_micros
from pageledger.jobs.tables import (
    TableOrPath,
    Tables,
    open_quarantine,
    report_overflows,
)
from pageledger.operators.allocation import allocate_revenue, with_rev, with_rev_micros
from pageledger.plans.days import Days
from pageledger.schemas import page_day_schema
from pageledger.sources.campaigns import CampaignSource, fingerprint, load_campaigns

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = page_day_schema("tags", "revs", "rev", "pif", "pi")
_REQUIRED_MICROS_COLUMNS = page_day_schema("tags", "revs", "pif", "pi")
_CAMPAIGN_VERSION_PREFIX = "campaigns-"


def allocate_day(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    day: Day,
    campaigns: CampaignSource,
) -> None:
    """Allocate campaign budgets across one day's pages, and upsert ``revs`` and their sum ``rev``."""
    days = [as_date(day)]
    campaigns = load_campaigns(spark, campaigns)
    _allocate(Tables.open(spark, input_table, output_table), days, campaigns)


def allocate_range(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    start: Day,
    end: Day,
    campaigns: CampaignSource,
    quarantine_folder: str | None = None,
) -> DataFrame | None:
    """Allocate the full budgets to each day in ``start <= date < end``; upsert ``revs`` and their sum in micro-units.

    The sum is written to a separate 64-bit column, ``rev_micros``, leaving ``rev`` unchanged. If the output's
    ``rev`` is a 32-bit integer, the sum is written to ``rev`` instead. Sums that overflow it are stored as null,
    returned in a report, and quarantined if ``quarantine_folder`` is set.
    """
    days = days_between(start, end)
    campaigns = load_campaigns(spark, campaigns)
    tables = Tables.open(spark, input_table, output_table)
    quarantine = (
        open_quarantine(spark, quarantine_folder, tables.target)
        if quarantine_folder
        else None
    )
    source_df = tables.source.read(days, _REQUIRED_MICROS_COLUMNS)
    allocated_df = allocate_revenue(source_df, campaigns)
    overflow_report = None
    if ("rev", "int") in tables.output_like(source_df, days).dtypes:
        totals_df = allocated_df.withColumn("rev", to_micros(sum_amounts("revs")))
        rev_as_int = F.col("rev").try_cast("int")
        overflow_report = report_overflows(
            totals_df.filter(rev_as_int.isNull()), "rev", "rev", quarantine
        )
        tables.save(totals_df.withColumn("rev", rev_as_int), ["revs", "rev"], days)
    else:
        tables.save(with_rev_micros(allocated_df), ["revs", "rev_micros"], days)
    log.info("saved revenue in micro-units from %s to %s", days[0], days[-1])
    return overflow_report


def rebuild_range(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    start: Day,
    end: Day,
    campaigns: CampaignSource,
) -> None:
    """Reallocate ``start <= date < end``, dropping all existing campaign entries, and upsert ``revs`` and ``rev``."""
    days = days_between(start, end)
    campaigns = load_campaigns(spark, campaigns)
    _allocate(
        Tables.open(spark, input_table, output_table),
        days,
        campaigns,
        clear_earlier=True,
    )


def backfill(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    campaigns: CampaignSource,
    progress_folder: str,
    stop_before: Day | None = None,
    days_per_step: int = 7,
) -> list[dt.date]:
    """Backfill revenue for the table's full history, oldest days first, and return the days written by this run.

    Each completed day gets a marker in ``progress_folder``. A restart skips the marked days and reprocesses
    the rest. It raises ``ValueError`` if the campaign list has changed, as the history would then mix two versions.
    ``stop_before`` ends the run early, so a long backfill can be spread over several nightly runs.
    """
    stop_date = dt.date.max if stop_before is None else as_date(stop_before)
    campaigns = load_campaigns(spark, campaigns)
    progress_dir = Folder(spark, progress_folder)
    return allocate_in_batches(
        Tables.open(spark, input_table, output_table),
        campaigns,
        progress_dir,
        days_per_step,
        stop_date,
    )


def allocate_in_batches(
    tables: Tables,
    campaigns: DataFrame,
    progress_dir: Folder,
    days_per_step: int,
    stop_date: dt.date = dt.date.max,
    clear_earlier: bool = False,
) -> list[dt.date]:
    """Run the ``backfill`` logic on open tables; ``clear_earlier`` first drops all existing campaign entries."""
    if days_per_step < 1:
        raise ValueError(f"a step needs at least one day, not {days_per_step}")
    _register_campaign_version(progress_dir, campaigns)
    markers = set(progress_dir.names())
    pending_days = [
        day
        for day in tables.source.days()
        if day < stop_date and day.isoformat() not in markers
    ]
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        _allocate(tables, batch_days, campaigns, clear_earlier)
        for day in batch_days:
            progress_dir.mark(day.isoformat())
    return pending_days


def _register_campaign_version(progress_dir: Folder, campaigns: DataFrame) -> None:
    version_marker = f"{_CAMPAIGN_VERSION_PREFIX}{fingerprint(campaigns)}"
    if any(
        name.startswith(_CAMPAIGN_VERSION_PREFIX) and name != version_marker
        for name in progress_dir.names()
    ):
        raise ValueError(
            f"{progress_dir.uri} records a backfill under another campaign list; name a new folder"
        )
    progress_dir.mark(version_marker)


def _allocate(
    tables: Tables, days: Days, campaigns: DataFrame, clear_earlier: bool = False
) -> None:
    allocated_df = allocate_revenue(
        tables.source.read(days, REQUIRED_COLUMNS), campaigns, clear_earlier
    )
    tables.save(with_rev(allocated_df), ["revs", "rev"], days)
    log.info("saved revenue from %s to %s", min(days), max(days))
