"""In-place data repair jobs. Each returns the rows it changed and rewrites only the affected date partitions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import on_days
from pageledger.functions.maps import sum_amounts
from pageledger.functions.money import weight
from pageledger.jobs.tables import DayTableOrPath, open_day_table
from pageledger.operators import quality
from pageledger.plans.days import collect_date_strings, parse_date_strings
from pageledger.plans.scratch import materialize_with_metrics
from pageledger.plans.updates import update_where
from pageledger.schemas import page_day_schema
from pageledger.sources.campaigns import CampaignSource, load_campaigns

log = logging.getLogger(__name__)


def repair_revenue_sums(spark: SparkSession, table: DayTableOrPath) -> DataFrame:
    """Set ``rev`` to the sum of ``revs`` wherever it is missing, stale or stored in micro-units."""
    page_days = open_day_table(spark, table)
    existing_df = page_days.read(needs=page_day_schema("revs", "rev"))
    report, days = _materialize_report(quality.find_revenue_sum_mismatches(existing_df))
    if days:
        df = existing_df.filter(on_days(days)).withColumn("_right", sum_amounts("revs"))
        expected_rev = F.col("_right")
        page_days.rewrite_days(
            update_where(
                df, quality.is_stale("rev", expected_rev), {"rev": expected_rev}
            ).drop("_right")
        )
    return report


def refresh_effective_impressions(
    spark: SparkSession, table: DayTableOrPath
) -> DataFrame:
    """Recompute ``pic`` as impressions times the impression factor wherever it is missing or stale."""
    page_days = open_day_table(spark, table)
    existing_df = page_days.read(needs=page_day_schema("pic", "pif", "pi"))
    report, days = _materialize_report(
        quality.find_effective_impression_mismatches(existing_df)
    )
    if days:
        refreshed_df = update_where(
            existing_df.filter(on_days(days)),
            quality.is_stale("pic", weight()),
            {"pic": weight()},
        )
        page_days.rewrite_days(refreshed_df)
    return report


def purge_withdrawn_campaigns(
    spark: SparkSession, table: DayTableOrPath, *, campaigns: CampaignSource
) -> DataFrame:
    """Remove ``revs`` entries for campaigns not in ``campaigns``, and recompute ``rev`` for the affected rows."""
    campaigns = load_campaigns(spark, campaigns)
    page_days = open_day_table(spark, table)
    split_df = quality.split_withdrawn_revenue(
        page_days.read(needs=page_day_schema("revs", "rev")), campaigns
    )
    report, days = _materialize_report(quality.summarize_withdrawn_entries(split_df))
    if days:
        updates = {"revs": F.col("_kept"), "rev": sum_amounts("_kept")}
        purged_df = update_where(
            split_df.filter(on_days(days)), F.size("_withdrawn") > 0, updates
        )
        page_days.rewrite_days(purged_df.drop("_kept", "_withdrawn"))
    return report


def _materialize_report(report: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """Materialize the report before its source rows change, and return it with the affected dates."""
    materialized_df, metrics = materialize_with_metrics(
        report, rows=F.count("*"), days=collect_date_strings()
    )
    log.info(
        "%d rows on %d days need correcting", metrics["rows"], len(metrics["days"])
    )
    return materialized_df, parse_date_strings(metrics["days"])
