"""Jobs that shrink a page-day table while preserving impressions and revenue: archiving and URL deduplication."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from pageledger.folders import Folder, isolated_write_options
from pageledger.functions.dates import Day, as_date, monday_of, on_days
from pageledger.jobs.tables import DayTableOrPath, open_distinct_tables, open_day_table
from pageledger.operators import folding
from pageledger.plans.days import (
    collect_date_strings,
    parse_date_strings,
    distinct_days,
    gather_days,
)
from pageledger.plans.lookups import Lookup
from pageledger.plans.scratch import materialize, materialize_with_metrics
from pageledger.plans.sizing import estimate_num_tasks
from pageledger.schemas import PAGE_DAY_KEY, page_day_schema, require_column_type

log = logging.getLogger(__name__)

_REDIRECT_SCHEMA = "url string, main_url string, run int"
# Approximate memory per row during the weekly rollup.
_WEEK_BYTES = 1000


def archive_days(
    spark: SparkSession,
    table: DayTableOrPath,
    archive_table: DayTableOrPath,
    *,
    cut_off: Day,
) -> None:
    """Move the page-days before ``cut_off`` into an archive with one row per URL and week.

    The archive is written first and tracks which days each row covers. Rows are deleted from the daily table only
    after being verified against the written archive, so the job is safe to interrupt and rerun at any point. Rows
    that conflict with an already archived page-day remain in the daily table, and a warning is logged.
    """
    cut_off, daily_table = as_date(cut_off), open_day_table(spark, table)
    _, archive = open_distinct_tables(spark, daily_table, archive_table)
    required_schema = page_day_schema("tags", "revs", "pif", "pi", "counts")
    daily_df = daily_table.read(
        [day for day in daily_table.days() if day < cut_off], required_schema
    )
    archive_schema = folding.as_weeks(daily_df).schema
    archive.create_if_missing(archive_schema)
    days = distinct_days(daily_df)
    if not days:
        return

    weeks = {monday_of(day) for day in days}
    weekly_df = archive.read(weeks, archive_schema).select(*archive_schema.names)
    combined_df = weekly_df.unionByName(
        folding.as_weeks(_find_unmerged_rows(daily_df, weekly_df, days))
    )
    # Range partitioning clusters rows by week, so the aggregation and the write share one shuffle.
    num_partitions = estimate_num_tasks(
        spark, (weekly_df.count() + daily_df.count()) * _WEEK_BYTES
    )
    archive.rewrite_days(
        folding.merge_weeks(
            combined_df.repartitionByRange(num_partitions, "date", "url")
        )
    )

    conflicts = Lookup.of(_find_unarchived_rows(daily_df, archive.read(weeks)))
    if conflicts.count:
        log.warning(
            "%d page-days differ from what was archived for them earlier, and stay where they are",
            conflicts.count,
        )
        daily_table.rewrite_days(gather_days(conflicts.rows), days)
    else:
        daily_table.replace_days(conflicts.rows, days)
    log.info("archived %d days into %d weeks", len(days), len(weeks))


def _find_unmerged_rows(
    daily_df: DataFrame, weekly_df: DataFrame, days: list[dt.date]
) -> DataFrame:
    """Return page-days in ``days`` whose key is not archived. Only dates with archived rows need the anti join."""
    archived_df = folding.archived_page_days(weekly_df)
    is_archived_date = on_days(
        sorted(set(days).intersection(distinct_days(archived_df)))
    )
    late_df = daily_df.filter(is_archived_date).join(
        archived_df.filter(is_archived_date), list(PAGE_DAY_KEY), "left_anti"
    )
    return daily_df.filter(~is_archived_date).unionByName(late_df)


def _find_unarchived_rows(daily_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Return page-days that are missing from the archive or were archived with different content.

    The row-level comparison runs only for dates whose row counts or checksums differ.
    """
    hashed_df = daily_df.withColumn("content", folding.content_hash())
    archived_df = folding.archived_page_days(weekly_df)
    checksum = F.sum(F.xxhash64("url", "content").cast("decimal(20,0)"))
    expected_df, actual_df = (
        df.groupBy("date").agg(F.count("*"), checksum)
        for df in (hashed_df, archived_df)
    )
    has_mismatch = on_days(distinct_days(expected_df.subtract(actual_df)))
    return (
        hashed_df.filter(has_mismatch)
        .join(archived_df.filter(has_mismatch), archived_df.columns, "left_anti")
        .drop("content")
    )


def merge_twins(
    spark: SparkSession, table: DayTableOrPath, *, redirect_folder: str
) -> None:
    """Merge the page-days of duplicate URLs under their main URL and record the redirects.

    Redirects are saved first, then all affected date partitions are replaced in one rewrite, so an interrupted run is
    safe to retry. ``pi`` keeps its 32- or 64-bit type; a sum that overflows raises ValueError before any write.
    """
    daily_table = open_day_table(spark, table)
    redirect_dir = Folder(spark, redirect_folder)
    if redirect_dir.overlaps(daily_table.folder):
        raise ValueError(
            f"the redirects {redirect_dir.uri} must lie apart from the table {daily_table.folder.uri}"
        )
    daily_df = daily_table.read(
        needs=page_day_schema("tags", "revs", "rev", "pic", "pif", "counts")
    )
    pi = F.col("pi").try_cast(
        require_column_type(daily_df, "pi", IntegerType(), LongType())
    )

    url_lookup = Lookup.of(folding.find_main_urls(daily_df))
    merged_df = folding.merge_duplicate_urls(
        materialize(daily_df.join(url_lookup.join_side, "url"))
    ).withColumn("pi", pi)
    merged_df, metrics = materialize_with_metrics(
        merged_df, days=collect_date_strings(), unfit=F.count_if(F.col("pi").isNull())
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} merged page-days have more impressions than pi can hold; make it bigint"
        )

    _save_redirects(url_lookup.rows, redirect_dir)
    if days := parse_date_strings(metrics["days"]):
        unchanged_df = daily_table.read(days).join(
            url_lookup.join_side, "url", "left_anti"
        )
        unchanged_df = (
            unchanged_df if url_lookup.is_small else gather_days(unchanged_df)
        )
        daily_table.rewrite_days(
            unchanged_df.unionByName(gather_days(merged_df), allowMissingColumns=True)
        )
    log.info("merged %d spellings on %d days", url_lookup.count, len(days))


def read_redirects(spark: SparkSession, redirect_folder: str) -> DataFrame:
    """Return each ``url`` replaced by ``merge_twins`` with its current ``main_url``."""
    history_df = spark.read.schema(_REDIRECT_SCHEMA).parquet(redirect_folder)
    latest_df = history_df.groupBy("url").agg(
        F.max_by("main_url", "run").alias("main_url")
    )
    return latest_df.filter(F.col("url") != F.col("main_url"))


def _save_redirects(redirects_df: DataFrame, redirect_dir: Folder) -> None:
    """Append this run's redirects, plus updated redirects for URLs whose previous target is now also redirected."""
    spark, run_id = redirects_df.sparkSession, 1
    if redirect_dir.exists():
        run_id += (
            spark.read.schema(_REDIRECT_SCHEMA)
            .parquet(redirect_dir.uri)
            .agg(F.max("run"))
            .first()[0]
            or 0
        )
        chained_df = read_redirects(spark, redirect_dir.uri).join(
            redirects_df.toDF("main_url", "new_main_url"), "main_url"
        )
        redirects_df = redirects_df.union(
            chained_df.select("url", "new_main_url")
        ).distinct()
    redirects_df.withColumn("run", F.lit(run_id)).write.mode("append").options(
        **isolated_write_options()
    ).parquet(redirect_dir.uri)
