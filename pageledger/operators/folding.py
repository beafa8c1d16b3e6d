"""Merge multiple page-days into one row, for weekly rollups and for deduplicating url variants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.functions import urls
from pageledger.functions.dates import week_start
from pageledger.functions.maps import non_null_entries, sorted_entries, sum_amounts
from pageledger.functions.money import to_micros, weight
from pageledger.functions.tags import tag_set
from pageledger.plans.lookups import broadcast_if_small
from pageledger.plans.scratch import materialize
from pageledger.plans.url_keys import aggregate_per_url
from pageledger.schemas import PAGE_DAY, PAGE_DAY_KEY


def content_hash() -> Column:
    """Hash the page-day values that are retained in the archive."""
    collections = [
        F.sort_array(tag_set()),
        sorted_entries("revs"),
        sorted_entries("counts"),
    ]
    return F.xxhash64(F.zeroifnull("pi"), weight(), *collections)


def as_weeks(page_days: DataFrame) -> DataFrame:
    """Convert each page-day to a single-day weekly row, with ``date`` set to that week's Monday.

    ``counted_on`` records each counter's source date, so that later runs can tell which value is newer.
    ``folded`` records the ``content_hash`` of each day in the row, so that no day is merged twice.
    """
    return page_days.select(
        "url",
        week_start().alias("date"),
        F.lit(1).alias("days"),
        F.zeroifnull("pi").cast("bigint").alias("pi"),
        weight().alias("impressions"),
        tag_set().alias("tags"),
        non_null_entries("revs").alias("revs"),
        non_null_entries("counts").alias("counts"),
        F.transform_values(
            non_null_entries("counts"), lambda _, __: page_days["date"]
        ).alias("counted_on"),
        F.create_map("date", content_hash()).alias("folded"),
    )


def archived_page_days(weeks: DataFrame) -> DataFrame:
    """Return the ``url``, ``date`` and ``content`` hash of every page-day rolled up into these weekly rows."""
    return weeks.select("url", F.explode("folded").alias("date", "content"))


def merge_weeks(weeks: DataFrame) -> DataFrame:
    """Merge the rows for each url and week (at most seven) into one.

    Metrics and revenue are summed, tags are unioned, and each counter keeps its latest value by date.
    """
    dated_counts = F.map_zip_with(
        "counted_on",
        "counts",
        lambda _, day, value: F.struct(day.alias("on"), value.alias("n")),
    )
    sums = [
        F.sum("days").cast("int").alias("days"),
        F.sum("pi").alias("pi"),
        F.sum("impressions").alias("impressions"),
    ]
    merged = aggregate_per_url(
        weeks,
        *sums,
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"),
        _merge_maps(
            F.col("revs"), lambda left, right: F.coalesce(left + right, left, right)
        ).alias("revs"),
        _merge_maps(dated_counts, F.greatest).alias("readings"),
        _merge_maps(F.col("folded"), F.coalesce).alias("folded"),
        per=["date"],
    )
    counter_columns = {
        "counts": F.transform_values(
            "readings", lambda _, dated_count: dated_count["n"]
        ),
        "counted_on": F.transform_values(
            "readings", lambda _, dated_count: dated_count["on"]
        ),
    }
    return merged.withColumns(counter_columns).select(*weeks.columns)


def _merge_maps(
    map_column: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Aggregate a small group of maps by key. ``combine`` receives null for the side that lacks a key."""
    maps = F.collect_list(map_column)

    def merge(acc: Column, next_map: Column) -> Column:
        return F.map_zip_with(
            acc, next_map, lambda _, left, right: combine(left, right)
        )

    return F.aggregate(
        F.slice(maps, 2, F.size(maps)),
        F.map_zip_with(maps[0], maps[0], lambda _, value, __: value),
        merge,
    )


def find_main_urls(page_days: DataFrame) -> DataFrame:
    """Map each ``url`` that shares a merge key to its canonical ``main_url``, the variant with the most impressions."""
    pages = page_days.groupBy("url").agg(F.zeroifnull(F.sum("pi")).alias("pi"))
    pages = materialize(pages.withColumn("address", urls.url_merge_key()))
    duplicate_keys = pages.groupBy("address").count().filter(F.col("count") > 1)
    duplicates = materialize(
        pages.join(broadcast_if_small(duplicate_keys), "address", "left_semi")
    )
    main_urls = duplicates.groupBy("address").agg(
        F.min_by("url", F.struct(-F.col("pi"), "url")).alias("main_url")
    )
    return duplicates.join(broadcast_if_small(main_urls), "address").select(
        "url", "main_url"
    )


def merge_duplicate_urls(duplicates: DataFrame) -> DataFrame:
    """Merge duplicates into one page-day per ``main_url`` and date, widening ``pi`` to bigint.

    Impressions and revenue are summed, ``pif`` is recomputed as ``pic / pi``, tags are unioned, and each counter
    keeps its maximum. Extra columns come from the main url's own row. The number of url variants is unbounded, so
    maps are exploded and aggregated by key rather than collected.
    """
    extra_columns = [
        name for name in duplicates.columns if name not in (*PAGE_DAY.names, "main_url")
    ]
    main_url_values = {
        name: F.when(F.col("url") == F.col("main_url"), F.col(name))
        for name in extra_columns
    }
    rekeyed = duplicates.withColumns({**main_url_values, "url": F.col("main_url")})
    key_columns = list(PAGE_DAY_KEY)

    def aggregate_map(name: str, agg_func: Callable[[str], Column]) -> DataFrame:
        entries = (
            rekeyed.select(*key_columns, F.explode(non_null_entries(name)))
            .groupBy(*key_columns, "key")
            .agg(agg_func("value").alias("value"))
        )
        return entries.groupBy(*key_columns).agg(
            F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias(name)
        )

    sums = [F.zeroifnull(F.sum("pi")).alias("pi"), F.sum(weight()).alias("pic")]
    merged = rekeyed.groupBy(*key_columns).agg(
        *sums, *[F.first(name, ignorenulls=True).alias(name) for name in extra_columns]
    )
    tags = (
        rekeyed.select(*key_columns, F.explode("tags"))
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_set("col")).alias("tags"))
    )
    for collection in (
        tags,
        aggregate_map("revs", F.sum),
        aggregate_map("counts", F.max),
    ):
        merged = merged.join(collection, key_columns, "left")

    output_columns = {
        "tags": tag_set(),
        "revs": non_null_entries("revs"),
        "counts": non_null_entries("counts"),
        "rev": sum_amounts("revs"),
    }
    if "rev_micros" in extra_columns:
        output_columns["rev_micros"] = to_micros(sum_amounts("revs"))
    return merged.withColumns(
        {**output_columns, "pif": F.zeroifnull(F.try_divide("pic", "pi"))}
    )
