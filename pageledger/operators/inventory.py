"""How a campaign list meets the pages: what it covers, what it leaves unsold and what it just misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.functions.money import weight
from pageledger.functions.tags import has_tag, normalize_tag
from pageledger.operators.allocation import explode_campaign_tags
from pageledger.operators.impressions import explode_tags
from pageledger.plans.lookups import (
    Lookup,
    broadcast_if_small,
    is_short_list,
    with_lookup_matches,
)
from pageledger.plans.pairs import sum_by_pair
from pageledger.plans.scratch import materialize
from pageledger.schemas import PAGE_DAY_KEY


def with_matching_campaigns(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The page-days with ``names``: the sorted, distinct names of the campaigns whose tag they carry."""
    lookup = Lookup.of(campaigns.select("tag", "name"))
    short = is_short_list(lookup.rows)
    matched = with_lookup_matches(
        page_days,
        F.col("tags"),
        lookup,
        element="tag",
        row_key=PAGE_DAY_KEY,
        short=short,
    )
    return matched.withColumn(
        "names", F.sort_array(F.array_distinct("_matches.name"))
    ).drop("_matches")


def validate_campaigns(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign row with the page-days and impressions of its tag, and the first fault found in it."""
    reach = (
        explode_campaign_tags(page_days, campaigns)
        .groupBy("tag")
        .agg(F.count("*").alias("page_days"), F.sum("weight").alias("impressions"))
    )
    repeats = campaigns.groupBy("name", "tag").agg(F.max("list_pos").alias("last_pos"))
    names = campaigns.groupBy("name").agg(
        (F.min("tag") != F.max("tag")).alias("several_tags")
    )
    finding = (
        F.when(F.col("list_pos") < F.col("last_pos"), "overridden")
        .when(F.col("several_tags"), "name_reused")
        .when(F.col("budget") <= 0, "no_budget")
        .when(F.col("page_days") == 0, "no_pages")
        .when(F.col("impressions") == 0, "no_impressions")
        .otherwise("ok")
    )
    return (
        campaigns.join(repeats, ["name", "tag"])
        .join(names, "name")
        .join(reach, "tag", "left")
        .fillna(0, ["page_days", "impressions"])
        .select(
            "list_pos",
            "name",
            "tag",
            "budget",
            "page_days",
            "impressions",
            finding.alias("finding"),
        )
    )


def unsold_impressions(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per date and tag, the page-days that no funded campaign pays for, beside all of the tag's impressions."""
    covered = with_matching_campaigns(page_days, campaigns.filter(F.col("budget") > 0))
    unsold = F.col("unsold")
    return (
        explode_tags(covered, "date", (F.size("names") == 0).alias("unsold"))
        .groupBy("date", "tag")
        .agg(
            F.count_if(unsold).alias("unsold_pages"),
            F.sum(F.when(unsold, F.col("weight"))).alias("unsold_impressions"),
            F.sum("weight").alias("all_impressions"),
        )
        .filter(F.col("unsold_pages") > 0)
    )


def overlapping_campaigns(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per pair of campaign names that cover a common page-day: what they share, and its Jaccard index.

    Page-days are first summed by the set of names that covers them, so pairs are formed once per set.
    """
    covers = materialize(
        with_matching_campaigns(page_days, campaigns)
        .groupBy("names")
        .agg(F.count("*").alias("page_days"), F.sum(weight()).alias("impressions"))
    )
    by_name = covers.select(F.explode("names").alias("name"), "page_days")
    sizes = broadcast_if_small(
        by_name.groupBy("name").agg(F.sum("page_days").alias("size"))
    )
    shared = F.col("shared_page_days")
    return (
        sum_by_pair(covers, "names", "page_days", "impressions")
        .toDF("name_a", "name_b", "shared_page_days", "shared_impressions")
        .join(sizes.toDF("name_a", "size_a"), "name_a")
        .join(sizes.toDF("name_b", "size_b"), "name_b")
        .withColumn("jaccard", shared / (F.col("size_a") + F.col("size_b") - shared))
        .select("name_a", "name_b", shared, "shared_impressions", "jaccard")
    )


def near_miss_tags(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Page tags that are one slip away from a campaign's tag, with the page-days that miss it for that."""
    page_tags = page_days.select(F.explode("tags").alias("tag"))
    lookalikes = similar_tags(campaigns.select("tag"), page_tags).toDF(
        "campaign_tag", "tag"
    )
    return (
        explode_tags(page_days, "tags")
        .join(broadcast_if_small(lookalikes), "tag")
        .filter(~has_tag(F.col("campaign_tag")))
        .groupBy("campaign_tag", F.col("tag").alias("page_tag"))
        .agg(
            F.count("*").alias("missed_page_days"),
            F.sum("weight").alias("missed_impressions"),
        )
    )


def similar_tags(wanted: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs of different ``wanted`` and ``found`` tags whose plain forms are at most one edit apart.

    Two such texts become equal when at most one character is left out of each, so those variants serve
    as join keys and no tag is compared with all the others.
    """
    # Left in one plan with what follows, the plain form would be worked out for every repeat of a tag.
    distinct = wanted.distinct(), materialize(found.distinct())
    wanted, found = (
        side.withColumn("plain", normalize_tag("tag")) for side in distinct
    )
    length = F.length("plain")
    fitting_lengths = wanted.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    found = found.withColumn("length", length).join(
        fitting_lengths, "length", "left_semi"
    )

    def variants(tags: DataFrame, side: str) -> DataFrame:
        gap = F.col("gap")
        variant = F.concat(
            F.substring("plain", 1, gap), F.substring("plain", gap + 2, length)
        )
        return tags.withColumn("gap", F.explode(F.sequence(F.lit(0), length))).select(
            F.col("tag").alias(side),
            F.col("plain").alias(f"plain_{side}"),
            F.xxhash64(variant).alias("variant"),
        )

    return (
        variants(wanted, "wanted")
        .join(variants(found, "found"), "variant")
        .filter(
            (F.col("wanted") != F.col("found"))
            & (F.levenshtein("plain_wanted", "plain_found", 1) >= 0)
        )
        .select("wanted", "found")
        .distinct()
    )
