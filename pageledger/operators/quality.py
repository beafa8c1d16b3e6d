"""Data quality checks for page-day tables: invalid rows, stale derived values and source-to-copy reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.functions import urls
from pageledger.functions.maps import non_null_entries, sorted_entries, sum_amounts
from pageledger.functions.money import (
    MICROS_PER_UNIT,
    TOLERANCE,
    campaign_key,
    is_campaign_key,
    weight,
)
from pageledger.functions.tags import has_tag, is_untagged, tag_set
from pageledger.operators.impressions import PROCESSED, UNTAGGED
from pageledger.plans.lookups import (
    Lookup,
    broadcast_if_small,
    is_short_list,
    with_lookup_matches,
)
from pageledger.plans.scratch import materialize
from pageledger.plans.url_keys import full_outer_join
from pageledger.schemas import PAGE_DAY, PAGE_DAY_KEY, page_day_schema, require_columns


def count_daily_violations(page_days: DataFrame) -> DataFrame:
    """Count, per date and rule, the data quality violations that would distort a revenue run."""
    require_columns(page_days, page_day_schema("tags", "pi", "pif"), "page-day table")
    pi = F.col("pi")
    pif = F.col("pif")
    url = F.col("url")
    rules = {
        "no_weight": pi.isNull() | pif.isNull(),
        "negative": (pi < 0) | (pif < 0),
        "zero_weight": pi * pif == 0,
        "untagged": is_untagged(),
        "repeated_tag": F.size(F.array_compact("tags")) > F.size(tag_set()),
        "reserved_tag": has_tag(UNTAGGED) | has_tag(PROCESSED),
        "untidy_tag": F.exists(
            "tags", lambda tag: (tag == "") | tag.startswith(" ") | tag.endswith(" ")
        ),
        "bad_url": url.contains(" ")
        | ~(url.startswith("http://") | url.startswith("https://")),
    }
    flagged = page_days.select(
        "date", *[condition.alias(name) for name, condition in rules.items()]
    )
    return flagged.groupBy("date").agg(
        F.count("*").alias("pages"), *[F.count_if(name).alias(name) for name in rules]
    )


def find_duplicate_urls(page_days: DataFrame) -> DataFrame:
    """Find urls that share a canonical form, with ``main_url`` set to the variant with the most impressions.

    Duplicates are treated as separate pages everywhere else, so each holds only part of the page's
    revenue and is looked up separately.
    """
    impressions = F.col("impressions")
    pages = page_days.groupBy("url").agg(F.sum(weight()).alias("impressions"))
    pages = materialize(pages.withColumn("address", urls.canonicalize_url()))
    # Count first so the more expensive main url selection runs only on the few canonical urls with duplicates.
    duplicate_keys = (
        pages.groupBy("address")
        .agg(F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    duplicates = materialize(pages.join(broadcast_if_small(duplicate_keys), "address"))
    main_urls = duplicates.groupBy("address").agg(
        F.min_by("url", F.struct(-impressions, "url")).alias("main_url"),
        F.sum(impressions).alias("all_impressions"),
    )
    return duplicates.join(broadcast_if_small(main_urls), "address").select(
        "url", "main_url", "spellings", "impressions", "all_impressions"
    )


def diff_page_days(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the page-days that are ``missing``, ``extra`` or ``different`` in the target, with the differing columns.

    Collections are compared by content: order is ignored, and null equals empty.
    """
    value_cols = [name for name in PAGE_DAY.names if name not in PAGE_DAY_KEY]
    joined = full_outer_join(
        source.select(*PAGE_DAY_KEY, F.struct(*value_cols).alias("source")),
        target.select(*PAGE_DAY_KEY, F.struct(*value_cols).alias("copy")),
        PAGE_DAY_KEY,
    )
    source_row = F.col("source")
    target_row = F.col("copy")
    mismatches = [
        F.when(
            ~_normalize_column(source_row, name).eqNullSafe(
                _normalize_column(target_row, name)
            ),
            name,
        )
        for name in value_cols
    ]
    status = (
        F.when(target_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .otherwise("different")
    )
    differing_cols = F.when(status == "different", F.concat_ws(",", *mismatches))
    report = joined.select(
        *PAGE_DAY_KEY, status.alias("status"), differing_cols.alias("differing")
    )
    return report.filter(~F.col("differing").eqNullSafe(""))


def _normalize_column(row: Column, name: str) -> Column:
    """Normalize a page-day column so that equivalent values compare equal."""
    if name == "tags":
        return F.sort_array(tag_set(row[name]))
    return sorted_entries(row[name]) if name in ("revs", "counts") else row[name]


def is_stale(stored_col: str, expected: Column) -> Column:
    """Return true if the stored value is null or differs from the expected value by more than the tolerance."""
    return F.col(stored_col).isNull() | (
        F.abs(F.col(stored_col) - expected) > TOLERANCE
    )


def find_revenue_sum_mismatches(page_days: DataFrame) -> DataFrame:
    """Find page-days whose ``rev`` isn't the sum of ``revs``, with reason ``missing``, ``micros`` or ``outdated``."""
    stored, expected = F.col("old_rev"), F.col("rev")
    is_in_micros = F.abs(stored - expected * MICROS_PER_UNIT) <= 0.5
    reason = (
        F.when(stored.isNull(), "missing")
        .when(is_in_micros, "micros")
        .otherwise("outdated")
    )
    return (
        page_days.select(
            *PAGE_DAY_KEY,
            F.col("rev").alias("old_rev"),
            sum_amounts("revs").alias("rev"),
        )
        .filter(is_stale("old_rev", expected))
        .withColumn("reason", reason)
    )


def find_effective_impression_mismatches(page_days: DataFrame) -> DataFrame:
    """Find page-days whose ``pic`` isn't impressions times factor, with the stored and expected values."""
    stale = page_days.filter(is_stale("pic", weight()))
    return stale.select(
        *PAGE_DAY_KEY, F.col("pic").alias("old_pic"), weight().alias("pic")
    )


def split_withdrawn_revenue(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Split ``revs`` into ``_withdrawn`` (entries from campaigns not in the list) and ``_kept`` (the rest)."""
    lookup = Lookup.of(campaigns.select(campaign_key().alias("key")).distinct())
    is_short = is_short_list(lookup.rows)
    matched = with_lookup_matches(
        page_days,
        F.map_keys("revs"),
        lookup,
        element="key",
        row_key=PAGE_DAY_KEY,
        short=is_short,
    )
    retained = F.map_filter(
        non_null_entries("revs"),
        lambda key, _: ~is_campaign_key(key) | F.array_contains("_matches.key", key),
    )
    withdrawn = F.map_filter(
        non_null_entries("revs"), lambda key, _: ~F.map_contains_key("_kept", key)
    )
    return (
        matched.withColumn("_kept", retained)
        .withColumn("_withdrawn", withdrawn)
        .drop("_matches")
    )


def summarize_withdrawn_entries(split_revenue: DataFrame) -> DataFrame:
    """Count and sum the removed and retained entries of each ``split_withdrawn_revenue`` row with withdrawn entries."""
    return split_revenue.filter(F.size("_withdrawn") > 0).select(
        *PAGE_DAY_KEY,
        F.size("_withdrawn").alias("removed_entries"),
        sum_amounts("_withdrawn").alias("removed_amount"),
        F.size("_kept").alias("kept_entries"),
        sum_amounts("_kept").alias("rev"),
    )
