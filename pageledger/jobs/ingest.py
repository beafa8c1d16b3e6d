"""Ingestion jobs for page-day tables: load dumps, apply column writes and run the daily close."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, as_date, on_day
from pageledger.jobs.tables import (
    DayTableOrPath,
    FrameOrPath,
    TableOrPath,
    Tables,
    as_table,
    load_validated,
    open_day_table,
    open_quarantine,
)
from pageledger.operators import dump_lines
from pageledger.operators.allocation import allocate_revenue, with_rev
from pageledger.operators.column_writes import (
    METADATA_COLUMNS,
    WRITABLE_COLUMNS,
    apply_versioned_writes,
    has_key,
)
from pageledger.operators.share_counts import enrich
from pageledger.plans.days import (
    collect_date_strings,
    parse_date_strings,
    distinct_days,
)
from pageledger.plans.scratch import materialize, materialize_with_metrics
from pageledger.schemas import (
    COLUMN_WRITE,
    DUMP_LINE,
    PAGE_DAY,
    SHARE_RESPONSE,
    page_day_schema,
)
from pageledger.sources.campaigns import CampaignSource, load_campaigns

log = logging.getLogger(__name__)


def load_dump(
    spark: SparkSession,
    dump: FrameOrPath,
    table: DayTableOrPath,
    *,
    quarantine_folder: str,
) -> DataFrame:
    """Upsert the last valid line per key from a dump, and return every line with its ``status``.

    Invalid lines are quarantined with their line number, text and status. Reloading a dump adds no rows
    to the table or the quarantine.
    """
    lines = load_validated(spark, dump, DUMP_LINE, "dump")
    page_days = open_day_table(spark, table)
    quarantine = open_quarantine(spark, quarantine_folder, page_days)

    parsed_df, metrics = materialize_with_metrics(
        dump_lines.parse_lines(lines),
        lines=F.count("*"),
        faulty=F.count("fault"),
        days=collect_date_strings(),
    )
    log.info("%d lines read, %d of them faulty", metrics["lines"], metrics["faulty"])
    status_df = dump_lines.with_status(parsed_df)
    loaded_df = status_df.filter(F.col("status") == dump_lines.LOADED).select(
        *PAGE_DAY.names
    )
    page_days.upsert(loaded_df, days=parse_date_strings(metrics["days"]))
    quarantine.add(
        parsed_df.filter(F.col("fault").isNotNull()).select(
            "line_no", "line", F.col("fault").alias("status")
        )
    )
    return status_df


def apply_write_log(
    spark: SparkSession,
    table: TableOrPath,
    *,
    writes: FrameOrPath,
    quarantine_folder: str,
) -> None:
    """Merge a column write log into the table using last-write-wins per cell, regardless of log arrival order.

    To track write order, a version is stored alongside each written column. Only affected dates are rewritten.
    Writes with a missing URL or date are quarantined.
    """
    writes = load_validated(spark, writes, COLUMN_WRITE, "writes")
    page_days = as_table(spark, table).open_for_writing()
    quarantine = open_quarantine(spark, quarantine_folder, page_days)

    days = distinct_days(writes.filter(has_key()))
    existing_df = page_days.read(days, page_day_schema(*WRITABLE_COLUMNS))
    quarantine.add(writes.filter(~has_key()))
    page_days.write_back(
        apply_versioned_writes(existing_df, writes),
        [*WRITABLE_COLUMNS, *METADATA_COLUMNS],
        days,
        only="written",
    )
    log.info("applied writes to %d days", len(days))


def close_day(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    day: Day,
    writes: FrameOrPath,
    responses: FrameOrPath,
    campaigns: CampaignSource,
) -> None:
    """Apply a day's pending writes, enrich its pages with share counts, allocate revenue and upsert the rows.

    The table is written once, at the end, so the job is safe to rerun after a failure at any stage.
    """
    days = [as_date(day)]
    campaigns = load_campaigns(spark, campaigns)
    writes = load_validated(spark, writes, COLUMN_WRITE, "writes")
    responses = load_validated(spark, responses, SHARE_RESPONSE, "responses")
    tables = Tables.open(spark, input_table, output_table)

    source_df = tables.source.read(days, PAGE_DAY)
    updated_df = materialize(
        apply_versioned_writes(source_df, writes.filter(on_day(day))).drop("written")
    )
    output_df = with_rev(
        allocate_revenue(enrich(updated_df, responses).drop("enriched"), campaigns)
    )
    if not all(map(tables.target.takes_column, METADATA_COLUMNS)):
        log.warning(
            "the output has no columns for cell versions, so it can't tell older writes from newer ones"
        )
        output_df = output_df.drop(*METADATA_COLUMNS)
    tables.save(output_df, output_df.drop("url", "date").columns, days)
    log.info("closed %s", days[0])
