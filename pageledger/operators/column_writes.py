"""Merge a change log of partial column writes into page-days, using last-write-wins per column.

Writes are ordered by ``written_at``, then ``write_id``. A null means "not written"; an empty collection
is a value. Duplicate and out-of-order writes don't affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.functions.dates import on_days
from pageledger.operators.allocation import with_campaign_revenue
from pageledger.plans.days import distinct_days
from pageledger.plans.scratch import materialize
from pageledger.plans.updates import join_change_log
from pageledger.schemas import COLUMN_WRITE, PAGE_DAY_KEY

WRITABLE_COLUMNS = ("pi", "pif", "tags", "counts")
VERSION_COLUMNS = tuple(f"{name}_version" for name in WRITABLE_COLUMNS)
# Columns that track the writes applied to a table.
METADATA_COLUMNS = (*VERSION_COLUMNS, "last_written_at")


def has_key() -> Column:
    """Return true if the write's page-day key columns are both non-null."""
    return F.col("url").isNotNull() & F.col("date").isNotNull()


def affects_revenue() -> Column:
    """Return true if the write sets a column used in budget allocation."""
    return (
        F.col("pi").isNotNull() | F.col("pif").isNotNull() | F.col("tags").isNotNull()
    )


def _version(name: str) -> Column:
    """Return the write's sortable version for this column, or null if it doesn't set the column."""
    return F.when(F.col(name).isNotNull(), F.struct("written_at", "write_id"))


def get_latest_values(writes: DataFrame) -> DataFrame:
    """Return each column's latest value and version, plus ``last_written_at``, for each page-day in the log.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    agg_exprs = []
    for name, version_name in zip(WRITABLE_COLUMNS, VERSION_COLUMNS):
        version = _version(name)
        agg_exprs += [
            F.max_by(name, version).alias(name),
            F.max(version).alias(version_name),
        ]
    return (
        writes.filter(has_key())
        .groupBy(*PAGE_DAY_KEY)
        .agg(*agg_exprs, F.max("written_at").alias("last_written_at"))
    )


def deciding_writes(writes: DataFrame) -> DataFrame:
    """Compact the log to the writes that ``get_latest_values`` needs.

    For each page-day, keep the latest write to each column and the latest write overall, without duplicates.
    """

    def get_dedup_key(write: Column) -> Column:
        return F.struct(
            write["written_at"],
            write["write_id"],
            *[write[name].isNull() for name in WRITABLE_COLUMNS],
        )

    sort_keys = [*map(_version, WRITABLE_COLUMNS), F.struct("written_at", "write_id")]
    latest_writes = F.array_compact(
        F.array(
            *[F.max_by(F.struct(*writes.columns), sort_key) for sort_key in sort_keys]
        )
    )
    # Spark can't compare maps, so deduplicate writes by their version and the columns they set.
    deduplicated = F.filter(
        "last",
        lambda write, index: F.array_position(
            F.transform("last", get_dedup_key), get_dedup_key(write)
        )
        == index + 1,
    )
    return (
        writes.groupBy(*PAGE_DAY_KEY)
        .agg(latest_writes.alias("last"))
        .select(F.inline(deduplicated))
    )


def apply_writes(page_days: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert writes into the page-days, assuming every write is newer than the stored values."""
    updates = get_latest_values(writes).select(
        *PAGE_DAY_KEY, F.struct(*WRITABLE_COLUMNS).alias("_written")
    )
    merged_columns = {
        name: F.coalesce(F.col("_written")[name], F.col(name))
        for name in WRITABLE_COLUMNS
    }
    return (
        page_days.join(updates, list(PAGE_DAY_KEY), "full")
        .withColumns(merged_columns)
        .drop("_written")
    )


def apply_versioned_writes(page_days: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert like ``apply_writes``, but allow writes to arrive out of order across logs or batches.

    Each value stores the version of the write that set it, so stale writes are ignored and replays are
    idempotent. An unversioned value is treated as older than any write. The added ``written`` column flags
    rows that received a write. The output stays clustered by date.
    """
    change_log = writes.filter(has_key()).select(*COLUMN_WRITE.names)
    value_fields = [
        field
        for field in get_latest_values(change_log).schema
        if field.name not in PAGE_DAY_KEY
    ]
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in value_fields
        if field.name not in page_days.columns
    }

    def aggregate_changes(batch: DataFrame) -> DataFrame:
        return get_latest_values(batch).select(
            *PAGE_DAY_KEY,
            F.struct(*[field.name for field in value_fields]).alias("written"),
        )

    update = F.col("written")
    merged_columns = {
        name: F.greatest(name, update[name]) for name in METADATA_COLUMNS
    } | {"written": update.isNotNull()}
    for name, version_name in zip(WRITABLE_COLUMNS, VERSION_COLUMNS):
        merged_columns[name] = F.when(
            merged_columns[version_name].eqNullSafe(F.col(version_name)), F.col(name)
        ).otherwise(update[name])
    joined = join_change_log(
        page_days.withColumns(missing_columns),
        change_log,
        PAGE_DAY_KEY,
        fold=aggregate_changes,
        thin=deciding_writes,
    )
    return joined.withColumns(merged_columns)


def revenue_before_and_after(
    page_days: DataFrame, writes: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return each page-day's campaign revenue before and after the writes, for affected dates only.

    Correcting one page changes its tags' totals, so each affected date is reallocated in full. No other
    dates are read. ``revenue_before`` is null for page-days inserted by the writes.
    """
    is_affected_date = on_days(
        distinct_days(writes.filter(has_key() & affects_revenue()))
    )
    before = with_campaign_revenue(
        page_days.filter(is_affected_date), campaigns, "revenue_before"
    )
    corrected = apply_writes(before, writes.filter(is_affected_date))
    corrected = materialize(
        corrected.select(*PAGE_DAY_KEY, "tags", "pi", "pif", "revenue_before")
    )
    after = with_campaign_revenue(corrected, campaigns, "revenue_after")
    return after.select(*PAGE_DAY_KEY, "revenue_before", "revenue_after")


def summarize_late_writes(writes: DataFrame) -> DataFrame:
    """Summarize revenue-affecting writes per date: total writes, late writes, late pages and maximum days late."""
    days_late = F.greatest(
        F.datediff(F.col("written_at").cast("date"), "date"), F.lit(0)
    )
    is_late = F.col("days_late") > 0
    return (
        writes.filter(has_key() & affects_revenue())
        .select("write_id", *PAGE_DAY_KEY, days_late.alias("days_late"))
        .distinct()
        .groupBy("date")
        .agg(
            F.count("*").alias("writes"),
            F.count_if(is_late).alias("late_writes"),
            F.count_distinct(F.when(is_late, F.col("url"))).alias("late_pages"),
            F.max("days_late").alias("settled_after_days"),
        )
    )
