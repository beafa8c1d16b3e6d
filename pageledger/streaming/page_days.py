"""Streaming queries for the page-day table: tag totals, column writes, revenue and share counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pageledger.folders import Folder
from pageledger.jobs.revenue import allocate_in_batches
from pageledger.jobs.tables import (
    DayTableOrPath,
    TableOrPath,
    Tables,
    as_table,
    open_day_table,
    open_quarantine,
)
from pageledger.operators import share_counts
from pageledger.operators.allocation import allocate_revenue, with_rev
from pageledger.operators.column_writes import (
    METADATA_COLUMNS,
    WRITABLE_COLUMNS,
    apply_versioned_writes,
    has_key,
    get_latest_values,
)
from pageledger.operators.impressions import tag_totals
from pageledger.plans.days import distinct_days, gather_days
from pageledger.plans.lookups import Lookup
from pageledger.plans.scratch import materialize
from pageledger.plans.sieve import split_by_bloom_filter
from pageledger.schemas import (
    COLUMN_WRITE,
    COUNTS,
    NARROW_COUNTS,
    PAGE_DAY,
    PAGE_DAY_KEY,
    SHARE_RESPONSE,
    page_day_schema,
    require_column_type,
    require_columns,
)
from pageledger.sources.campaigns import CampaignSource, load_campaigns
from pageledger.sources.table import Table
from pageledger.streaming.batches import MicroBatch, for_each_batch, start_upsert_stream

_HISTORY_ALLOCATED_MARKER = "history-allocated"
_HISTORY_PROGRESS = "history"


def keep_tag_totals(
    page_days: DataFrame,
    totals_table: TableOrPath,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``total`` and ``pages`` per date and tag from a stream of page-days.

    Spark keeps the running sums in state and emits those that changed, so the table receives totals, never deltas.
    """
    require_columns(page_days, page_day_schema("tags", "pif", "pi"), "page-day stream")
    totals_df = tag_totals(page_days).withColumnRenamed("page_days", "pages")
    return start_upsert_stream(
        totals_df, totals_table, ["date", "tag"], checkpoint, every
    )


def keep_applying_writes(
    writes: DataFrame,
    table: TableOrPath,
    *,
    quarantine_folder: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert streaming column writes into a table, creating it if needed. Writes without a key are quarantined.

    A version column is added for each written column, so an older write never overwrites a newer value.
    A keyed store must already have those columns.
    """
    require_columns(writes, COLUMN_WRITE, "write stream")
    target = as_table(writes.sparkSession, table).open_for_writing()
    quarantine = open_quarantine(writes.sparkSession, quarantine_folder, target)

    def merge_batch(batch: MicroBatch) -> None:
        quarantine.add(batch.rows.filter(~has_key()))
        updated_df = apply_versioned_writes(
            target.read(batch.days, page_day_schema(*WRITABLE_COLUMNS)), batch.rows
        )
        target.write_back(
            updated_df,
            [*WRITABLE_COLUMNS, *METADATA_COLUMNS],
            batch.days,
            only="written",
        )

    target.create_if_missing(
        StructType(
            [*PAGE_DAY, *get_latest_values(writes).select(*METADATA_COLUMNS).schema]
        )
    )
    return for_each_batch(writes, merge_batch, checkpoint, every)


def keep_revenue_current(
    writes: DataFrame,
    table: TableOrPath,
    *,
    campaigns: CampaignSource,
    checkpoint: str,
    every: str | None = None,
    days_per_step: int = 31,
) -> StreamingQuery:
    """Apply streaming column writes and fully reallocate revenue for each affected date.

    Campaign entries are replaced, so removing a page's tag also removes that revenue. The first run backfills
    the table's full history in the same way, to cover dates that receive no writes. The backfill runs in steps
    of ``days_per_step`` days and resumes after the last saved step if interrupted.
    """
    spark = writes.sparkSession
    require_columns(writes, COLUMN_WRITE, "write stream")
    campaigns, tables = load_campaigns(spark, campaigns), Tables.open(spark, table)

    def merge_batch(batch: MicroBatch) -> None:
        updated_df = apply_versioned_writes(
            tables.source.read(batch.days, PAGE_DAY), batch.rows
        ).drop("written")
        allocated_df = with_rev(
            allocate_revenue(updated_df, campaigns, clear_earlier=True)
        )
        tables.save(
            allocated_df,
            [*WRITABLE_COLUMNS, *METADATA_COLUMNS, "revs", "rev"],
            batch.days,
        )

    checkpoint_dir = Folder(spark, checkpoint)
    if not (checkpoint_dir / _HISTORY_ALLOCATED_MARKER).exists():
        allocate_in_batches(
            tables,
            campaigns,
            checkpoint_dir / _HISTORY_PROGRESS,
            days_per_step,
            clear_earlier=True,
        )
        checkpoint_dir.mark(_HISTORY_ALLOCATED_MARKER)
    return for_each_batch(writes.filter(has_key()), merge_batch, checkpoint, every)


def keep_enriching(
    responses: DataFrame,
    table: TableOrPath,
    *,
    applied_table: DayTableOrPath,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each URL's latest page-day with its latest valid share count and the marker tag as responses arrive.

    Spark keeps the latest response per URL in state, so an older one arriving late has no effect. Unknown URLs and
    counts that overflow the table's counter type are ignored. Dates loaded between batches are picked up by the next
    batch. ``applied_table`` logs which response was applied to which page-day; see ``read_applied_responses``.
    """
    spark = responses.sparkSession
    require_columns(responses, SHARE_RESPONSE, "response stream")
    target = as_table(spark, table).open_for_writing()
    applied_log = open_day_table(spark, applied_table)
    counts_type = require_column_type(
        target.read([], page_day_schema("tags")), "counts", COUNTS, NARROW_COUNTS
    )
    latest_counts_df = share_counts.get_latest_counts(responses).filter(
        F.col("shares").try_cast(counts_type.valueType).isNotNull()
    )
    date_cache = _LatestDateCache(target)

    def enrich_batch(batch: MicroBatch) -> None:
        counts = Lookup.of(date_cache.add_to(batch.rows))
        if days := distinct_days(counts.rows):
            target.write_back(
                _apply_counts_to_stored(target.read(days), counts),
                ["counts", "tags"],
                days,
                only="enriched",
            )
            date_cache.keys_unchanged(days)
            applied_log.append(gather_days(counts.rows))

    applied_log.create_if_missing(
        latest_counts_df.withColumn("date", F.lit(None).cast("date")).schema
    )
    return for_each_batch(latest_counts_df, enrich_batch, checkpoint, every)


def _apply_counts_to_stored(stored_df: DataFrame, counts: Lookup) -> DataFrame:
    """Run ``apply_counts`` on stored page-days, shuffling at most the rows that may match a count."""
    if counts.is_small:
        return share_counts.apply_counts(stored_df, counts.join_side, PAGE_DAY_KEY)
    candidates_df, unmatched_df = split_by_bloom_filter(stored_df, counts, PAGE_DAY_KEY)
    enriched_df = gather_days(
        share_counts.apply_counts(candidates_df, counts.rows, PAGE_DAY_KEY)
    )
    return enriched_df.unionByName(unmatched_df.withColumn("enriched", F.lit(False)))


class _LatestDateCache:
    """Cache of each URL's latest date in a table that other writers may modify between batches.

    If the table tracks writes per day, the dates are cached and only the keys of new days are scanned.
    All keys are rescanned only if another writer has rewritten a known day, which may have removed rows.
    """

    def __init__(self, table: Table):
        self._table = table
        self._dates: DataFrame | None = None
        self._stamps: dict[dt.date, object] = {}

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the latest ``date`` for each ``url``, dropping rows whose URL is not in the table."""
        lookup = Lookup.of(df)
        stamps = self._table.day_stamps()
        df = lookup.join_side
        if stamps is None:
            return self._newest(self._table.read().join(df, "url", "left_semi")).join(
                df, "url"
            )
        if self._dates is None or not self._stamps.items() <= stamps.items():
            self._dates = materialize(self._newest(self._table.read()))
        elif new_days := stamps.keys() - self._stamps.keys():
            new_keys_df = self._table.read(new_days).select(*PAGE_DAY_KEY)
            self._dates = materialize(
                self._newest(self._dates.unionByName(new_keys_df))
            )
        self._stamps = stamps
        dates_df = (
            self._dates
            if lookup.is_small
            else split_by_bloom_filter(self._dates, lookup, ["url"])[0]
        )
        return dates_df.join(df, "url")

    def keys_unchanged(self, days: list[dt.date]) -> None:
        """Record that these days were just rewritten with the same keys, so the cache stays valid."""
        if stamps := self._table.day_stamps():
            self._stamps |= {day: stamps[day] for day in days}

    @staticmethod
    def _newest(page_days: DataFrame) -> DataFrame:
        return page_days.groupBy("url").agg(F.max("date").alias("date"))


def read_applied_responses(log_df: DataFrame) -> DataFrame:
    """Return the ``request_id`` that supplied each enriched page-day's count, from the ``keep_enriching`` log."""
    latest_request_id = F.max_by("request_id", F.struct("received_at", "request_id"))
    return log_df.groupBy(*PAGE_DAY_KEY).agg(latest_request_id.alias("request_id"))
