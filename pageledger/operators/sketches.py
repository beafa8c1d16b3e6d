"""Reach, quantiles and heavy-hitter tags, computed from sketches whose size doesn't grow with the page count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, in_range, week_start
from pageledger.functions.tags import tag_set
from pageledger.operators.allocation import with_campaign_revenue
from pageledger.operators.impressions import explode_tags
from pageledger.operators.inventory import with_matching_campaigns
from pageledger.plans.scratch import materialize

# 2^13 registers take 8 KB and have a standard error of about 1.2%; estimates are near exact at low cardinality.
HLL_LG_CONFIG_K = 13
QUANTILE_ACCURACY = 2000
HASH_BUCKETS = 8192


def _url_sketch() -> Column:
    # Use the url hash because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg("url_hash", HLL_LG_CONFIG_K)


def _url_hash() -> Column:
    return F.xxhash64("url").alias("url_hash")


def weekly_tag_reach(page_days: DataFrame) -> DataFrame:
    """Return the exact page-day count and approximate distinct page count per tag and week."""
    return (
        explode_tags(page_days, _url_hash(), week_start().alias("week_start"))
        .groupBy("tag", "week_start")
        .agg(
            F.count("*").alias("page_days"),
            F.hll_sketch_estimate(_url_sketch()).alias("pages"),
        )
        .withColumn("pages", F.least("pages", "page_days"))
    )


def build_daily_reach_sketches(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the exact ``pages_today`` count and a mergeable HLL ``sketch`` of urls per campaign name and date."""
    matched = with_matching_campaigns(page_days, campaigns).select(
        "date", _url_hash(), "names"
    )
    return (
        matched.select("date", "url_hash", F.explode_outer("names").alias("name"))
        .filter(F.col("name").isNotNull())
        .groupBy("name", "date")
        .agg(F.count("*").alias("pages_today"), _url_sketch().alias("sketch"))
    )


def _estimate_merged_reach() -> Column:
    """Estimate reach from the merged sketches, clamped between the maximum and the sum of the daily counts."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return F.greatest(F.max("pages_today"), F.least(estimate, F.sum("pages_today")))


def estimate_reach_between(sketches: DataFrame, start: Day, end: Day) -> DataFrame:
    """Estimate distinct ``pages`` per campaign name for ``start <= date < end``, using only the daily sketches."""
    return (
        sketches.filter(in_range(start, end))
        .groupBy("name")
        .agg(_estimate_merged_reach().alias("pages"))
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct pages over a rolling window of ``days`` days ending on each sketch's date."""
    if days < 1:
        raise ValueError(f"a span needs at least one day, not {days}")
    windowed = sketches.withColumn(
        "last_day", F.explode(F.sequence("date", F.date_add("date", days - 1)))
    )
    last_day_pages = F.max(
        F.when(F.col("date") == F.col("last_day"), F.col("pages_today"))
    )
    return (
        windowed.groupBy("name", "last_day")
        .agg(
            last_day_pages.alias("on_last_day"),
            _estimate_merged_reach().alias(f"pages_{days}_days"),
        )
        .filter(F.col("on_last_day").isNotNull())
        .withColumnsRenamed({"last_day": "date", "on_last_day": "pages_today"})
    )


def estimate_revenue_quantiles(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the number of pages with a budget share and their approximate p50, p90 and p99 revenue per date."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        with_campaign_revenue(page_days, campaigns, unpaid=None)
        .groupBy("date")
        .agg(
            F.count("revenue").alias("pages"),
            F.percentile_approx(
                "revenue", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
        .filter(F.col("pages") > 0)
        .select(
            "date",
            "pages",
            *[
                F.col("found")[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def find_heavy_hitter_tags(
    page_days: DataFrame, min_fraction: float = 0.005
) -> DataFrame:
    """Find tags with at least ``min_fraction`` of all tag impressions, without aggregating every tag.

    The first pass sums impressions into a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, and at most ``1 / min_fraction`` buckets can, so the second pass aggregates only
    the tags in those buckets. The reported totals are exact.
    """
    if not 0 < min_fraction <= 1:
        raise ValueError(f"not a fraction: {min_fraction}")
    tag_impressions = page_days.filter(F.col("pi") > 0).select(
        "pi", F.explode(tag_set()).alias("tag")
    )
    tag_impressions = tag_impressions.withColumn(
        "bucket", F.pmod(F.xxhash64("tag"), F.lit(HASH_BUCKETS))
    )
    impressions = F.sum("pi").alias("impressions")
    bucket_totals = materialize(tag_impressions.groupBy("bucket").agg(impressions))
    meets_threshold = (
        F.col("impressions") / bucket_totals.agg(F.sum("impressions")).scalar()
        >= min_fraction
    )
    # Safe to broadcast: the row count is bounded by the number of buckets.
    candidates = tag_impressions.join(
        F.broadcast(bucket_totals.filter(meets_threshold)), "bucket", "left_semi"
    )
    return candidates.groupBy("tag").agg(impressions).filter(meets_threshold)
