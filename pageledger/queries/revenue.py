"""Campaign budget allocation queries: read-only previews and jobs that write revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, days_between, in_range, on_day
from pageledger.functions.maps import non_null_entries
from pageledger.functions.money import campaign_entries, campaign_key, other_entries
from pageledger.functions.tags import tag_set
from pageledger.jobs.derived_tables import save_ledger
from pageledger.jobs.revenue import (
    allocate_day,
    allocate_range,
    backfill,
    rebuild_range,
)
from pageledger.operators.allocation import (
    Allocation,
    allocate_revenue,
    campaign_shares,
    with_rev,
    with_rev_micros,
)
from pageledger.operators.column_writes import revenue_before_and_after
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import (
    RANGE_END,
    RANGE_START,
    REVENUE_DAY,
    Dataset,
    read_table,
)
from pageledger.schemas import PAGE_DAY_WITH_MICROS
from pageledger.sources.campaigns import Campaign, load_campaigns
from pageledger.sources.day_table import DayTable

PREVIEW_CAMPAIGNS = (
    Campaign("android", "channel:android", 100),
    Campaign("software", "channel:software", 150),
)


def _compute_payments(data: Dataset, days: Column) -> DataFrame:
    shares = campaign_shares(data.page_days().filter(days), data.campaigns())
    return shares.select(
        "url", "date", campaign_key().alias("key"), F.col("share").alias("value")
    )


def _allocate_days(data: Dataset, days: Column) -> DataFrame:
    return allocate_revenue(data.page_days().filter(days), data.campaigns())


def _explode_revenue_entries() -> Column:
    return F.explode_outer("revs").alias("rev_key", "amount")


def payments_of_day(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Preview the entries that a single-day run would write to each page's revenue map."""
    return _compute_payments(Dataset(spark, data_dir), on_day(day))


PAYMENTS_OF_DAY_SQL = f"""
    WITH {sql.shares(sql.ON_REVENUE_DAY)} SELECT url, date, 'cp_' || name AS key, share AS value FROM shares"""


def payments_in_range(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Preview the entries that a run over ``start <= date < end`` would write. Budgets apply in full to each day."""
    return _compute_payments(Dataset(spark, data_dir), in_range(start, end))


PAYMENTS_IN_RANGE_SQL = f"""
    WITH {sql.shares(sql.IN_RANGE)} SELECT url, date, 'cp_' || name AS key, share AS value FROM shares"""


def spend_per_day(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Preview total spend per campaign key and day over a date range."""
    return (
        payments_in_range(spark, data_dir, start, end)
        .groupBy("date", "key")
        .agg(F.sum("value").alias("spent"))
    )


SPEND_PER_DAY_SQL = (
    f"SELECT date, key, sum(value) AS spent FROM ({PAYMENTS_IN_RANGE_SQL}) GROUP BY ALL"
)


def revenue_entries_of_day(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Preview one day's revenue map entries after merging new allocations with the stored entries."""
    return _allocate_days(Dataset(spark, data_dir), on_day(day)).select(
        "url", "date", F.explode(non_null_entries("revs"))
    )


REVENUE_ENTRIES_OF_DAY_SQL = f"""
    WITH {sql.revenue_ctes(sql.ON_REVENUE_DAY)} SELECT url, date, rev_key AS key, amount AS value FROM entries"""


def revenue_of_day(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Preview each page's total revenue from all sources after allocating one day."""
    return with_rev(_allocate_days(Dataset(spark, data_dir), on_day(day))).select(
        "url", "date", "rev"
    )


REVENUE_OF_DAY_SQL = (
    f"WITH {sql.revenue_ctes(sql.ON_REVENUE_DAY)} SELECT url, date, rev FROM allocated"
)


def revenue_in_range(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Preview each page-day's total revenue from all sources after allocating ``start <= date < end``."""
    return with_rev(
        _allocate_days(Dataset(spark, data_dir), in_range(start, end))
    ).select("url", "date", "rev")


REVENUE_IN_RANGE_SQL = (
    f"WITH {sql.revenue_ctes(sql.IN_RANGE)} SELECT url, date, rev FROM allocated"
)


def revenue_micros_in_range(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Preview each page-day's revenue in integer micro-units after allocating ``start <= date < end``."""
    allocated = _allocate_days(Dataset(spark, data_dir), in_range(start, end))
    return with_rev_micros(allocated).select("url", "date", "rev_micros")


REVENUE_MICROS_IN_RANGE_SQL = f"""
    WITH {sql.revenue_ctes(sql.IN_RANGE)}
    SELECT url, date, floor(rev * 1000000 + 0.5)::BIGINT AS rev_micros FROM allocated"""


def inline_campaign_shares(
    spark: SparkSession,
    data_dir: str,
    day: Day = REVENUE_DAY,
    campaigns: Sequence[Campaign] = PREVIEW_CAMPAIGNS,
) -> DataFrame:
    """Preview one day's shares for a short inline campaign list. ``share`` is null if a tag has no impressions."""
    allocation = Allocation(
        Dataset(spark, data_dir).page_days().filter(on_day(day)),
        load_campaigns(spark, campaigns),
    )
    return allocation.matches().select("url", "tag", "weight", "share")


INLINE_CAMPAIGN_SHARES_SQL = f"""
    WITH {sql.tagged_ctes(sql.ON_REVENUE_DAY)}
    SELECT url, tag, weight, weight / nullif(sum(weight) OVER (PARTITION BY tag), 0) * budget AS share
    FROM tagged JOIN (VALUES ('channel:android', 100), ('channel:software', 150)) AS given (tag, budget) USING (tag)"""


def _run_revenue_day(data: Dataset, day: Day) -> str:
    table_path = data.working_copy()
    allocate_day(data.spark, table_path, day=day, campaigns=data.campaigns())
    return table_path


def revenue_day_job(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Allocate one day in place on a working copy and return the saved revenue entries with per-page totals."""
    table_path = _run_revenue_day(Dataset(spark, data_dir), day)
    return read_table(spark, table_path, day).select(
        "url", "date", _explode_revenue_entries(), "rev"
    )


REVENUE_DAY_JOB_SQL = f"""
    WITH {sql.revenue_ctes(sql.ON_REVENUE_DAY)}
    SELECT url, date, rev_key, amount, rev FROM allocated LEFT JOIN entries USING (url, date)"""


def table_after_revenue_day(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Allocate one day in place on a working copy and return all rows. Other dates and columns are unchanged."""
    return read_table(spark, _run_revenue_day(Dataset(spark, data_dir), day)).select(
        "url", "date", "pi", "rev"
    )


TABLE_AFTER_REVENUE_DAY_SQL = f"""
    WITH {sql.revenue_ctes(sql.ON_REVENUE_DAY)}
    SELECT url, date, pi, coalesce(allocated.rev, url_day.rev) AS rev
    FROM url_day LEFT JOIN allocated USING (url, date)"""


def revenue_range_job(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Allocate a date range in place on a working copy and return the saved entries with totals in micro-units."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy()
    allocate_range(
        spark, table_path, start=start, end=end, campaigns=dataset.campaigns()
    )
    saved_page_days = DayTable(spark, table_path, schema=PAGE_DAY_WITH_MICROS).read(
        days_between(start, end)
    )
    return saved_page_days.select(
        "url", "date", _explode_revenue_entries(), "rev_micros"
    )


REVENUE_RANGE_JOB_SQL = f"""
    WITH {sql.revenue_ctes(sql.IN_RANGE)}
    SELECT url, date, rev_key, amount, floor(rev * 1000000 + 0.5)::BIGINT AS rev_micros
    FROM allocated LEFT JOIN entries USING (url, date)"""


def revenue_day_into_mirror(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Upsert one day's allocated revenue into a copy of the populated mirror table and return all of its rows."""
    dataset = Dataset(spark, data_dir)
    mirror_path = dataset.working_copy("url_day_mirror")
    allocate_day(
        spark, dataset.path(), mirror_path, day=day, campaigns=dataset.campaigns()
    )
    size_cols = [
        F.size(tag_set()).alias("n_tags"),
        F.size(non_null_entries("revs")).alias("n_revs"),
    ]
    return read_table(spark, mirror_path).select(
        "url", "date", "pi", "pif", "rev", *size_cols
    )


REVENUE_DAY_INTO_MIRROR_SQL = f"""
    WITH {sql.revenue_ctes(sql.ON_REVENUE_DAY)}
    SELECT url, date, pi, pif, coalesce(allocated.rev, mirror.rev) AS rev, len({sql.TAG_SET})::INT AS n_tags,
           coalesce(n_revs, list_count(map_values(revs)), 0)::INT AS n_revs
    FROM url_day_mirror AS mirror FULL JOIN allocated USING (url, date)"""


def revenue_rebuild_revised(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Rebuild a date range with the revised campaign list, dropping stale payments, and return the saved rows."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy()
    rebuild_range(
        spark,
        table_path,
        start=start,
        end=end,
        campaigns=dataset.campaigns("campaigns_revised"),
    )
    size_cols = [
        F.size(campaign_entries()).alias("campaign_entries"),
        F.size(other_entries()).alias("other_entries"),
    ]
    return read_table(spark, table_path, start, end).select(
        "url", "date", *size_cols, "rev"
    )


REVENUE_REBUILD_REVISED_SQL = f"""
    WITH {sql.revenue_ctes(sql.IN_RANGE, campaigns="campaigns_revised", keep="NOT starts_with(rev_key, 'cp_')")}
    SELECT url, date, n_shares::INT AS campaign_entries, (n_revs - n_shares)::INT AS other_entries, rev
    FROM allocated JOIN earnings USING (url, date)"""


def revenue_backfill_resume(
    spark: SparkSession, data_dir: str, stop_before: Day = RANGE_START
) -> DataFrame:
    """Backfill up to ``stop_before``, resume for the remaining history, and return per-date totals."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy()
    progress_dir = dataset.new_path("progress")
    campaigns = dataset.campaigns()
    for end in (stop_before, None):
        backfill(
            spark,
            table_path,
            campaigns=campaigns,
            progress_folder=progress_dir,
            stop_before=end,
            days_per_step=31,
        )
    agg_exprs = [
        F.count("*").alias("pages"),
        F.sum(F.size("revs")).alias("entries"),
        F.sum("rev").alias("rev_total"),
    ]
    return read_table(spark, table_path).groupBy("date").agg(*agg_exprs)


REVENUE_BACKFILL_RESUME_SQL = f"""
    WITH {sql.revenue_ctes()}
    SELECT date, count(*) AS pages, sum(n_revs)::BIGINT AS entries, sum(rev) AS rev_total
    FROM allocated GROUP BY date"""


def revenue_after_late_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's campaign revenue before and after applying pending writes, for the affected dates."""
    dataset = Dataset(spark, data_dir)
    return revenue_before_and_after(
        dataset.page_days(), dataset.writes(), dataset.campaigns()
    )


_AFFECTED_DATES = """date IN (
    SELECT date FROM url_day_writes
    WHERE url IS NOT NULL AND (pi IS NOT NULL OR pif IS NOT NULL OR tags IS NOT NULL))"""

REVENUE_AFTER_LATE_WRITES_SQL = f"""
    WITH {sql.CORRECTED_CTES},
    stored AS (WITH {sql.shares(_AFFECTED_DATES)} SELECT url, date, revenue AS revenue_before FROM earnings),
    rewritten AS (
        WITH {sql.shares(_AFFECTED_DATES, "corrected")} SELECT url, date, revenue AS revenue_after FROM earnings)
    SELECT url, date, revenue_before, revenue_after FROM rewritten LEFT JOIN stored USING (url, date)"""


def campaign_share_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of payments per campaign, page and day."""
    dataset = Dataset(spark, data_dir)
    ledger_path = dataset.new_path("ledger")
    save_ledger(spark, dataset.path(), ledger_path, campaigns=dataset.campaigns())
    return read_table(spark, ledger_path).select(
        "url", "date", "name", "list_pos", "tag", "weight", "total", "share"
    )


CAMPAIGN_SHARE_LEDGER_SQL = f"WITH {sql.shares()} SELECT * FROM shares"
