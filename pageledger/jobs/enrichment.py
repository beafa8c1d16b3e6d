"""Share count enrichment jobs: export requests, call the service, and apply its responses to pages."""

from __future__ import annotations

import datetime as dt
import logging
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, as_date, date_literal
from pageledger.jobs.tables import (
    DayTableOrPath,
    FrameOrPath,
    TableOrPath,
    Tables,
    load_validated,
    open_distinct_tables,
    open_quarantine,
    report_overflows,
)
from pageledger.operators import share_counts
from pageledger.plans.lookups import Lookup
from pageledger.plans.scratch import create_scratch_dir
from pageledger.schemas import (
    COUNTS,
    NARROW_COUNTS,
    PAGE_DAY_KEY,
    REQUEST_BODY,
    SHARE_RESPONSE,
    page_day_schema,
    require_column_type,
    require_columns,
)
from pageledger.sources.day_table import DayTable
from pageledger.sources.share_service import Service

log = logging.getLogger(__name__)

# Each day has its own request ID range, so unused IDs can be assigned without reading other days' calls.
_IDS_PER_DAY = 1 << 40


@dataclass(frozen=True)
class EnrichmentReport:
    """The number of pages selected and enriched by a run, and any share counts that overflowed the column type."""

    selected: int
    enriched: int
    unfit: DataFrame | None = field(default=None, compare=False)


def enrich_day(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    day: Day,
    responses: FrameOrPath,
    limit: int | None = None,
    quarantine_folder: str | None = None,
) -> EnrichmentReport:
    """Add the latest valid share count and the marker tag to one day's pages, and upsert ``counts`` and ``tags``.

    Pages without a valid response are left unchanged. ``limit`` restricts a trial run to the first pages by URL.
    Counts may be stored as 64-bit or 32-bit integers. A count that overflows the type also leaves its page
    unchanged; it is reported, and quarantined if ``quarantine_folder`` is set.
    """
    days = [as_date(day)]
    responses = load_validated(spark, responses, SHARE_RESPONSE, "responses")
    tables = Tables.open(spark, input_table, output_table)
    quarantine = (
        open_quarantine(spark, quarantine_folder, tables.target)
        if quarantine_folder
        else None
    )
    pages = _read_pages_to_enrich(tables, days[0])
    selected_urls = Lookup.of(
        (pages if limit is None else share_counts.limit_page_days(pages, limit)).select(
            "url"
        )
    )
    counts = share_counts.build_counts_lookup(selected_urls, responses)

    overflows = counts.rows.filter(
        F.col("shares").try_cast(pages.schema["counts"].dataType.valueType).isNull()
    )
    overflow_count = overflows.count()
    overflow_report = None
    if overflow_count:
        overflow_report = report_overflows(
            overflows.withColumn("date", date_literal(day)),
            "counts",
            "shares",
            quarantine,
        )
    report = EnrichmentReport(
        selected_urls.count, counts.count - overflow_count, overflow_report
    )
    log.info(
        "%s: %d pages selected, %d of them enriched",
        days[0],
        report.selected,
        report.enriched,
    )
    if report.enriched:
        tables.save(
            share_counts.apply_counts(pages, counts.join_side),
            ["counts", "tags"],
            days,
            only="enriched",
        )
    return report


def _read_pages_to_enrich(tables: Tables, day: dt.date) -> DataFrame:
    """Read one day's rows and validate that the input and output schemas match for the enrichment columns."""
    pages = tables.source.read([day], page_day_schema("tags"))
    require_column_type(pages, "counts", COUNTS, NARROW_COUNTS)
    output_df = tables.output_like(pages, [day])
    required_columns = [
        name
        for name in ("counts", "tags")
        if name in output_df.columns or not tables.target.takes_column(name)
    ]
    require_columns(
        output_df, pages.select(*PAGE_DAY_KEY, *required_columns).schema, "output table"
    )
    return pages


def request_files(spark: SparkSession, request_folder: str) -> DayTable:
    """Return the table of exported requests: JSON Lines with ``url`` and ``body``, partitioned by date."""
    return DayTable(spark, request_folder, "json", REQUEST_BODY)


def export_requests(
    spark: SparkSession, input_table: TableOrPath, request_folder: str, *, day: Day
) -> None:
    """Write a share count request for each of one day's pages, overwriting that date partition.

    Request bodies exclude the access key, which the sender must add.
    """
    days = [as_date(day)]
    source, target = open_distinct_tables(
        spark, input_table, request_files(spark, request_folder)
    )
    pages = source.read(days, page_day_schema()).select(*PAGE_DAY_KEY)
    target.replace_days(
        pages.withColumn("body", share_counts.build_request_body()), days
    )


def look_up_day(
    spark: SparkSession,
    input_table: TableOrPath,
    call_table: DayTableOrPath,
    *,
    day: Day,
    service: Service,
    tasks: int = 8,
    limit: int | None = None,
    pages_per_step: int = 50_000,
) -> int:
    """Fetch share counts for one day's pages, append the calls to ``call_table`` and return the call count.

    The table has both the request log and response columns, so it can be used as either. Responses are written
    in batches of about ``pages_per_step``, and pages that already have a valid response for the day are skipped.
    A rerun therefore resumes an interrupted run and retries failed calls. Concurrency is capped at ``tasks`` times
    the client's ``calls_per_task``. Calls from a lost task are sent again but written only once.
    ``limit`` restricts a trial run to the pages that ``enrich_day`` selects with the same limit.
    """
    if tasks < 1 or pages_per_step < 1:
        raise ValueError(
            f"the lookup needs at least one task and one page per step, not {tasks} and {pages_per_step}"
        )
    if not isinstance(service, Service):
        raise ValueError("the lookup needs a service with its access key")
    days = [as_date(day)]
    source, call_log = open_distinct_tables(spark, input_table, call_table)
    pages = source.read(days, page_day_schema()).select(*PAGE_DAY_KEY)
    if limit is not None:
        pages = share_counts.limit_page_days(pages, limit)
    last_id = days[0].toordinal() * _IDS_PER_DAY
    if call_log.exists():
        existing_calls = call_log.read(days, SHARE_RESPONSE)
        pages = pages.join(
            share_counts.get_latest_counts(existing_calls), "url", "left_anti"
        )
        last_id = max(existing_calls.agg(F.max("request_id")).first()[0] or 0, last_id)

    pending_pages = Lookup.of(pages)
    num_steps = max(math.ceil(pending_pages.count / pages_per_step), 1)
    row_number = (
        F.row_number().over(Window.partitionBy("step").orderBy("url")).cast("bigint")
    )
    plan_df = pending_pages.rows.withColumn(
        "step", F.pmod(F.xxhash64("url"), F.lit(num_steps))
    )
    plan_df = plan_df.withColumn(
        "request_id", last_id + row_number * num_steps + F.col("step")
    )
    # Write the plan partitioned by step, so each step reads only its own pages and retried tasks reuse the same IDs.
    plan_dir = create_scratch_dir(spark, "lookup")
    try:
        plan_df.write.mode("append").partitionBy("step").parquet(plan_dir.uri)
        plan_df = spark.read.schema(plan_df.schema).parquet(plan_dir.uri)
        for step in range(num_steps):
            requests = plan_df.filter(F.col("step") == step).select(
                "request_id", *PAGE_DAY_KEY
            )
            call_log.append(
                service.answer(
                    requests.withColumn("body", share_counts.build_request_body()),
                    tasks,
                )
            )
    finally:
        plan_dir.remove()
    log.info("%s: asked about %d pages", days[0], pending_pages.count)
    return pending_pages.count


def look_up_and_enrich(
    spark: SparkSession,
    input_table: TableOrPath,
    output_table: TableOrPath | None = None,
    *,
    day: Day,
    service: Service,
    call_table: DayTableOrPath,
    tasks: int = 8,
    limit: int | None = None,
    pages_per_step: int = 50_000,
) -> EnrichmentReport:
    """Fetch share counts and enrich one day's pages in a single resumable run.

    Runs ``look_up_day`` followed by ``enrich_day``. All tables are validated before the first service call.
    """
    tables = Tables.open(spark, input_table, output_table)
    _read_pages_to_enrich(tables, as_date(day))
    _, call_log = open_distinct_tables(spark, tables.target, call_table)
    look_up_day(
        spark,
        tables.source,
        call_log,
        day=day,
        service=service,
        tasks=tasks,
        limit=limit,
        pages_per_step=pages_per_step,
    )
    return enrich_day(
        spark,
        tables.source,
        tables.target,
        day=day,
        responses=call_log.read([as_date(day)]),
        limit=limit,
    )
