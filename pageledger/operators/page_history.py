"""Per-page history of tags, traffic and counters.

Windows and collected arrays are keyed by url. A url has at most one row per date, which bounds their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.money import weight
from pageledger.functions.tags import has_tag, is_untagged, tag_set
from pageledger.plans.sizing import estimate_num_tasks
from pageledger.plans.url_keys import aggregate_per_url, url_window, with_url_hash

# Approximate memory per page-day needed to sort its tags and their interval boundaries.
_TAG_INTERVAL_BYTES = 600


def lifetime_tags(page_days: DataFrame) -> DataFrame:
    """Return one row per url with its distinct ``tags`` across all dates."""
    return aggregate_per_url(page_days, all_tags().alias("tags"))


def all_tags() -> Column:
    """Return the aggregate used by ``lifetime_tags``. Tags rarely change between days, so few arrays are buffered."""
    return tag_set(F.flatten(F.collect_set("tags")))


def untagged_backlog(page_days: DataFrame) -> DataFrame:
    """Summarize untagged page-days per url: count, date range, impressions and whether it is still untagged."""
    untagged = F.col("untagged")
    untagged_date = F.when(untagged, F.col("date"))
    return (
        page_days.withColumn("untagged", is_untagged())
        .groupBy("url")
        .agg(
            F.count_if(untagged).alias("untagged_days"),
            F.min(untagged_date).alias("first_date"),
            F.max(untagged_date).alias("last_date"),
            F.sum(F.when(untagged, weight())).alias("impressions"),
            (F.max(untagged_date) == F.max("date")).alias("still_untagged"),
        )
        .filter(F.col("untagged_days") > 0)
    )


def tag_intervals(page_days: DataFrame) -> DataFrame:
    """Return intervals of consecutive page-days per url and tag. A row without the tag ends one; a date gap doesn't."""
    date_window = url_window().orderBy("date")
    num_partitions = estimate_num_tasks(
        page_days.sparkSession, page_days.count() * _TAG_INTERVAL_BYTES
    )
    with_adjacent = with_url_hash(
        page_days.select("url", "date", "tags").repartition(num_partitions, "url")
    ).select(
        "*",
        F.row_number().over(date_window).alias("row"),
        F.lag("tags").over(date_window).alias("tags_before"),
        F.lead("tags").over(date_window).alias("tags_after"),
        F.lead("date").over(date_window).alias("next_date"),
    )
    is_start, is_end = F.col("opens"), F.col("closes")
    boundaries = (
        with_adjacent.withColumn("tag", F.explode(tag_set()))
        .withColumns(
            {
                "opens": ~has_tag(F.col("tag"), "tags_before"),
                "closes": ~has_tag(F.col("tag"), "tags_after"),
            }
        )
        .filter(is_start | is_end)
    )
    # Only boundary rows remain, so an interval ends on either its start row or the next row.
    current_row = F.struct("date", "row", "next_date")
    end_row = F.when(is_end, current_row).otherwise(
        F.lead(current_row).over(url_window("tag").orderBy("date"))
    )
    return (
        boundaries.withColumn("end", end_row)
        .filter(is_start)
        .select(
            "url",
            "tag",
            F.col("date").alias("first_date"),
            F.col("end.date").alias("last_date"),
            (F.col("end.row") - F.col("row") + 1).cast("bigint").alias("page_days"),
            F.col("end.next_date").alias("ended_on"),
        )
    )


def traffic_spikes(
    page_days: DataFrame,
    look_back_days: int = 7,
    min_history: int = 3,
    min_impressions: int = 100,
    factor: float = 5.0,
) -> DataFrame:
    """Return page-days whose impressions are at least ``factor`` times the page's median over the preceding days."""
    lookback_window = (
        url_window().orderBy(F.unix_date("date")).rangeBetween(-look_back_days, -1)
    )
    sorted_history = F.sort_array("history")
    length = F.size("history")
    lower, upper = (
        F.get(sorted_history, F.shiftright(n, 1)).cast("double")
        for n in (length - 1, length)
    )
    return (
        with_url_hash(page_days.filter(F.col("pi") >= 0))
        .select(
            "url",
            "date",
            "pi",
            F.collect_list("pi").over(lookback_window).alias("history"),
        )
        .filter((F.col("pi") >= min_impressions) & (length >= min_history))
        .withColumns(
            {"history_days": length.cast("bigint"), "baseline": (lower + upper) / 2}
        )
        .filter(F.col("pi") >= factor * F.col("baseline"))
        .drop("history")
    )


def counter_increments(page_days: DataFrame) -> DataFrame:
    """Compute each cumulative counter's increase over its previous maximum, to avoid double counting after a drop."""
    value = F.col("count_value")
    entries = page_days.select(
        "url", "date", F.explode("counts").alias("count_key", "count_value")
    )
    counter_window = url_window("count_key").orderBy("date")
    previous_max = F.max(value).over(
        counter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_url_hash(entries.filter(value.isNotNull())).select(
        *entries.columns,
        (F.greatest(value, previous_max) - previous_max).alias("gain"),
        F.datediff("date", F.lag("date").over(counter_window)).alias("days_since"),
        F.coalesce(value < F.lag(value).over(counter_window), F.lit(False)).alias(
            "dropped"
        ),
    )
