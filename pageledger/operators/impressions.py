"""Effective impressions by tag: totals for budget allocation, and trends over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pageledger.functions.money import weight
from pageledger.functions.tags import is_untagged, tag_set
from pageledger.plans.days import gather_days
from pageledger.plans.lookups import Lookup
from pageledger.plans.sizing import estimate_num_tasks

# Control tags. They count rows, not impressions, and their totals are combined with real tags of the same name.
UNTAGGED = "invalid"
PROCESSED = "processed"

# A tag is rare on a date if it appears on at most this many pages. Affects performance only, not results.
RARE_TAG_PAGES = 100
# Approximate memory used by one (page, tag) row during a sort.
_ENTRY_BYTES = 300


def explode_tags(page_days: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns``, ``weight`` and ``tag`` for each page-day and distinct tag. Untagged rows are dropped."""
    weighted = page_days.select(
        *columns, weight().alias("weight"), tag_set().alias("tag")
    )
    # With a plain explode, the optimizer would infer a filter that evaluates the tag set two more times.
    return weighted.withColumn("tag", F.explode_outer("tag")).filter(
        F.col("tag").isNotNull()
    )


def tag_contributions(
    page_days: DataFrame, *columns: str, count_processed: bool = False
) -> DataFrame:
    """Return each page-day's contributions to the tag totals: its weight per tag, or 1 to ``invalid`` if untagged.

    With ``count_processed``, each tagged row also contributes 1 to ``processed``, so that the two control
    totals sum to the row count.
    """
    tags = (
        F.array_append(tag_set(), F.lit(None).cast("string"))
        if count_processed
        else tag_set()
    )
    tag_rows = page_days.select(
        *columns,
        weight().alias("weight"),
        is_untagged().alias("untagged"),
        tags.alias("tag"),
    )
    tag_rows = tag_rows.withColumn("tag", F.explode_outer("tag"))
    control_tag = F.when(F.col("untagged"), UNTAGGED).otherwise(PROCESSED)
    return tag_rows.select(
        *columns,
        F.coalesce("tag", control_tag).alias("tag"),
        F.when(F.col("tag").isNull(), 1.0).otherwise(F.col("weight")).alias("weight"),
    )


def tag_totals(
    page_days: DataFrame, per: Sequence[str] = ("date",), count_processed: bool = False
) -> DataFrame:
    """Return the ``total`` weight and count of contributing ``page_days``, grouped by tag and the ``per`` columns.

    Also supports streaming DataFrames.
    """
    contributions = tag_contributions(page_days, *per, count_processed=count_processed)
    return contributions.groupBy(*per, "tag").agg(
        F.sum("weight").alias("total"), F.count("*").alias("page_days")
    )


def pages_by_tag(page_days: DataFrame) -> DataFrame:
    """Return the pages for each tag and date with their weight and fraction of the total, clustered by date.

    The number of rare tags grows with the number of pages, so their totals use a window over their few rows. The
    totals for common tags can then be broadcast, so each page-day is shuffled only once for all its common tags.
    """
    join_keys = ["date", "tag"]
    is_common = F.col("page_days") > RARE_TAG_PAGES
    rare_observation = Observation()
    totals = tag_totals(page_days).observe(
        rare_observation, F.sum(F.when(~is_common, F.col("page_days"))).alias("entries")
    )
    common_totals = Lookup.of(totals.filter(is_common).drop("page_days"))
    contributions = tag_contributions(page_days, "url", "date")
    if common_totals.is_small:
        clustered = gather_days(page_days.select("url", "date", "tags", "pi", "pif"))
        common_tag_rows = tag_contributions(clustered, "url", "date").join(
            common_totals.join_side, join_keys
        )
    else:
        common_tag_rows = gather_days(contributions.join(common_totals.rows, join_keys))
    rare_tag_rows = (
        contributions.join(common_totals.join_side, join_keys, "left_anti")
        .repartitionByRange(
            estimate_num_tasks(
                page_days.sparkSession,
                (rare_observation.get["entries"] or 0) * _ENTRY_BYTES,
            ),
            *join_keys,
        )
        .withColumn("total", F.sum("weight").over(Window.partitionBy(*join_keys)))
    )
    fraction = F.try_divide("weight", "total").alias("fraction")
    return common_tag_rows.unionByName(rare_tag_rows).select(
        "tag", "date", "url", "weight", fraction
    )


def daily_impressions(page_days: DataFrame) -> DataFrame:
    """Sum effective impressions for each tag and date on which it occurs, without adding control tags."""
    return (
        explode_tags(page_days, "date")
        .groupBy("tag", "date")
        .agg(F.sum("weight").alias("impressions"))
    )


def rolling_impressions(page_days: DataFrame) -> DataFrame:
    """Return daily impressions per tag with the rolling 7-day total and its ratio to the prior 7 days."""
    # After aggregation each tag has one row per date, so popular tags don't skew this window.
    tag_window = Window.partitionBy("tag").orderBy("day_number")
    rolling_totals = {
        "last_7_days": F.sum("impressions").over(tag_window.rangeBetween(-6, 0)),
        "prior_7_days": F.coalesce(
            F.sum("impressions").over(tag_window.rangeBetween(-13, -7)), F.lit(0.0)
        ),
    }
    return (
        daily_impressions(page_days)
        .withColumn("day_number", F.unix_date("date"))
        .withColumns(rolling_totals)
        .select(
            "tag",
            "date",
            "impressions",
            *rolling_totals,
            F.try_divide("last_7_days", "prior_7_days").alias("trend"),
        )
    )
