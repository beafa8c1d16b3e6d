"""Campaign spend and revenue reports by campaign, page, tag, site and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions import urls
from pageledger.functions.dates import week_start
from pageledger.functions.maps import non_null_entries
from pageledger.functions.money import (
    TOLERANCE,
    campaign_entries,
    campaign_key,
    per_thousand,
    to_micros,
    weight,
    integer_divide,
)
from pageledger.functions.tags import has_tag
from pageledger.operators.allocation import (
    Allocation,
    campaign_shares,
    with_campaign_revenue,
)
from pageledger.operators.impressions import explode_tags
from pageledger.plans.lookups import broadcast_if_small
from pageledger.plans.ordering import with_running_totals
from pageledger.plans.scratch import materialize


def reconcile_budgets(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare spend with budget for each campaign row and date, with a status explaining any underspend."""
    allocation = Allocation(page_days, campaigns)
    join_keys = ["date", "list_pos"]
    dates = page_days.agg(F.collect_set("date")).scalar()
    daily_budgets = campaigns.select(
        "list_pos", "name", "budget", dates.alias("date")
    ).withColumn("date", F.explode("date"))
    daily_spend = (
        allocation.shares()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("paid_pages"), F.sum("share").alias("spent"))
    )
    status = (
        F.when(F.col("pages") == 0, "no_pages")
        .when(F.col("total") == 0, "zero_total")
        .when(F.col("paid_pages") < F.col("pages"), "overridden")
        .otherwise("spent")
    )
    return (
        daily_budgets.join(
            allocation.rates().select(*join_keys, "pages", "total"), join_keys, "left"
        )
        .join(daily_spend, join_keys, "left")
        .fillna(0, ["pages", "paid_pages", "spent"])
        .select(
            *join_keys,
            "name",
            "budget",
            "pages",
            "paid_pages",
            "spent",
            status.alias("status"),
        )
    )


def payment_drift(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare stored campaign entries with the payouts expected from the current campaign list, per date.

    An entry is ``missing`` if it is expected but not stored, ``unearned`` if it is stored but not expected, and
    ``outdated`` if the amounts differ. Dates with none of these don't need to be reallocated.
    """
    amount_pairs = F.map_zip_with(
        non_null_entries(campaign_entries()),
        F.map_from_entries("_payouts"),
        lambda _, stored, expected: F.struct(
            stored.alias("stored"), expected.alias("due")
        ),
    )
    stored, expected = F.col("stored"), F.col("due")
    return (
        Allocation(page_days, campaigns.withColumn("name", campaign_key()))
        .with_payouts()
        .select("date", F.inline_outer(F.map_values(amount_pairs)))
        .groupBy("date")
        .agg(
            F.count_if(stored.isNull() & expected.isNotNull()).alias("missing"),
            F.count_if(stored.isNotNull() & expected.isNull()).alias("unearned"),
            F.count_if(F.abs(stored - expected) > TOLERANCE).alias("outdated"),
            F.zeroifnull(F.sum(stored)).alias("stored_amount"),
            F.zeroifnull(F.sum(expected)).alias("due_amount"),
        )
    )


def delivery_report(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return active days, pages, impressions, spend and CPM for each campaign name."""
    delivery_metrics = (
        campaign_shares(page_days, campaigns)
        .groupBy("name")
        .agg(
            F.count_distinct("date").alias("active_days"),
            F.count_distinct("url").alias("pages"),
            F.sum("weight").alias("impressions"),
            F.sum("share").alias("spend"),
        )
    )
    report = (
        campaigns.select("name")
        .distinct()
        .join(delivery_metrics, "name", "left")
        .fillna(0)
    )
    return report.withColumn("cpm", per_thousand("spend", "impressions"))


def top_pages(page_days: DataFrame, campaigns: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` urls by revenue per campaign name. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("name").orderBy(F.desc("revenue_micros"), "url")
    return (
        campaign_shares(page_days, campaigns)
        .groupBy("name", "url")
        .agg(
            F.sum(to_micros(F.col("share"))).alias("revenue_micros"),
            F.count("*").alias("paid_days"),
        )
        .select(
            "name",
            F.row_number().over(rank_window).alias("place"),
            "url",
            "revenue_micros",
            "paid_days",
        )
        .filter(F.col("place") <= limit)
    )


def restate(page_days: DataFrame, current: DataFrame, revised: DataFrame) -> DataFrame:
    """Return the payments added, removed or changed when ``revised`` replaces the ``current`` campaign list.

    Only campaign names affected by the revision are allocated, with both versions computed in the same pass.
    """
    versioned_campaigns = (
        _changed_campaigns(current, revised)
        .withColumn("name", F.struct("name", "revised"))
        .drop("revised")
    )
    share = F.col("share")
    is_revised = F.col("name.revised")
    old, new = F.col("old_share"), F.col("new_share")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.abs(old - new) > TOLERANCE, "changed")
    )
    return (
        campaign_shares(page_days, materialize(versioned_campaigns))
        .groupBy("url", "date", "name.name")
        .agg(
            F.max(F.when(~is_revised, share)).alias("old_share"),
            F.max(F.when(is_revised, share)).alias("new_share"),
        )
        .withColumn("kind", change_type)
        .filter(F.col("kind").isNotNull())
    )


def _changed_campaigns(current: DataFrame, revised: DataFrame) -> DataFrame:
    """Union both lists with a ``revised`` flag, excluding names that occur once in each with equal tag and budget."""
    combined = current.withColumn("revised", F.lit(False)).unionByName(
        revised.withColumn("revised", F.lit(True))
    )
    terms = F.struct("tag", "budget")
    is_unchanged = (
        (F.count("*") == 2)
        & (F.count_if("revised") == 1)
        & (F.min(terms) == F.max(terms))
    )
    return combined.join(
        combined.groupBy("name")
        .agg(is_unchanged.alias("as_before"))
        .filter("as_before"),
        "name",
        "left_anti",
    )


def revenue_by_tag(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the full campaign revenue of each tag's pages, in total and per thousand effective impressions (RPM)."""
    return (
        explode_tags(with_campaign_revenue(page_days, campaigns), "revenue")
        .groupBy("tag")
        .agg(
            F.count("*").alias("page_days"),
            F.sum("weight").alias("impressions"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("rpm", per_thousand("revenue", "impressions"))
    )


def _lifetime_metrics(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sum ``impressions``, campaign ``revenue`` and ``revenue_micros`` (converted per share) for each url."""
    impressions = page_days.select(
        "url", weight().alias("weight"), F.lit(0.0).alias("share")
    )
    payments = campaign_shares(page_days, campaigns).select(
        "url", F.lit(0.0).alias("weight"), "share"
    )
    return (
        impressions.unionByName(payments)
        .groupBy("url")
        .agg(
            F.sum("weight").alias("impressions"),
            F.sum("share").alias("revenue"),
            F.sum(to_micros(F.col("share"))).alias("revenue_micros"),
        )
    )


def revenue_by_site(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Roll up page counts, impressions and campaign revenue by section, by host and overall."""
    # Each url belongs to one section, so pre-aggregating by url avoids distinct counts.
    pages = _lifetime_metrics(page_days, campaigns).withColumns(
        {"host": urls.host(), "section": urls.section()}
    )
    grain = (
        F.when(F.col("host").isNull(), "all")
        .when(F.col("section").isNull(), "host")
        .otherwise("section")
    )
    return (
        pages.rollup("host", "section")
        .agg(
            F.count("*").alias("pages"),
            F.sum("impressions").alias("impressions"),
            F.sum("revenue").alias("revenue"),
        )
        .select(grain.alias("grain"), "*")
    )


def weekly_revenue_by_source(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return newly allocated and carried-over revenue per week and revenue key.

    A stored amount carries over unless a campaign with the same name matches the page-day, so there is no
    need to build the updated map.
    """
    allocated = campaign_shares(page_days, campaigns).select(
        "date",
        campaign_key().alias("rev_key"),
        F.col("share").alias("allocated"),
        F.lit(0.0).alias("carried"),
    )
    campaign_keys = broadcast_if_small(
        campaigns.select(campaign_key().alias("listed_key"), "tag")
    )
    carried_over = (
        page_days.select("date", "tags", F.explode("revs").alias("rev_key", "carried"))
        .filter(F.col("carried").isNotNull())
        .join(
            campaign_keys,
            (F.col("rev_key") == F.col("listed_key")) & has_tag(F.col("tag")),
            "left_anti",
        )
        .select("date", "rev_key", F.lit(0.0).alias("allocated"), "carried")
    )
    return (
        allocated.unionByName(carried_over)
        .groupBy(week_start().alias("week_start"), "rev_key")
        .agg(
            F.count("*").alias("page_days"),
            F.sum("allocated").alias("allocated"),
            F.sum("carried").alias("carried"),
        )
    )


def revenue_concentration(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rank all urls by lifetime campaign revenue, with the cumulative fraction of total revenue at each rank."""
    revenue = F.col("revenue_micros")
    pages = _lifetime_metrics(page_days, campaigns).select("url", revenue)
    ranked = with_running_totals(
        pages,
        [],
        [revenue.desc(), "url"],
        running={"place": F.lit(1), "so_far": revenue},
        overall={"in_all": revenue},
    )
    return ranked.select(
        "url",
        revenue,
        "place",
        F.try_divide("so_far", "in_all").alias("running_fraction"),
    )


def audit_sample(
    page_days: DataFrame, campaigns: DataFrame, interval_micros: int = 50_000_000
) -> DataFrame:
    """Return a monetary-unit sample: payments where running spend per name reaches a multiple of the interval."""
    if interval_micros < 1:
        raise ValueError(
            f"the sampling interval must be positive, not {interval_micros}"
        )
    micros = F.col("micros")
    running_micros = F.col("running_micros")
    payments = (
        campaign_shares(page_days, campaigns)
        .select("name", "date", "url", to_micros(F.col("share")).alias("micros"))
        .filter(micros > 0)
    )
    interval = F.lit(interval_micros)
    return (
        with_running_totals(
            payments, ["name"], ["date", "url"], {"running_micros": micros}
        )
        .withColumn(
            "hits",
            integer_divide(running_micros, interval)
            - integer_divide(running_micros - micros, interval),
        )
        .filter(F.col("hits") > 0)
    )
