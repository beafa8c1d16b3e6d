"""Allocate daily campaign budgets to the pages with matching tags.

A campaign pays a page-day ``weight / total * budget``, where ``total`` is the summed weight of that
date's page-days with the campaign's tag. Nothing is paid if the total is 0. If several campaigns with the
same name match a page-day, only the last one in the list applies to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.maps import apply_map_updates, sum_amounts
from pageledger.functions.money import (
    campaign_key,
    other_entries,
    prorate_budget,
    to_micros,
    weight,
)
from pageledger.operators.impressions import explode_tags
from pageledger.plans.lookups import Lookup, is_short_list, with_lookup_matches
from pageledger.schemas import PAGE_DAY_KEY


def explode_campaign_tags(
    page_days: DataFrame, campaigns: DataFrame, *columns: str
) -> DataFrame:
    """Apply ``explode_tags``, prefiltering to campaign tags if the campaign list is small enough to broadcast.

    With a small list, other tags are dropped before any shuffle. With a large list they are kept, and the
    caller's join with the campaigns drops them after aggregation.
    """
    return _prefilter_campaign_tags(
        explode_tags(page_days, *columns), campaigns, is_short_list(campaigns)
    )


def _prefilter_campaign_tags(
    tag_rows: DataFrame, campaigns: DataFrame, can_broadcast: bool
) -> DataFrame:
    return (
        tag_rows.join(F.broadcast(campaigns.select("tag")), "tag", "left_semi")
        if can_broadcast
        else tag_rows
    )


class Allocation:
    """Budget allocation of one campaign list over page-days, which must be complete for each date.

    The constructor scans the page-days once and materializes the totals, so that retried tasks use the
    same values. With a small campaign list, a second pass computes payouts without shuffling the
    page-days, regardless of tag skew.
    """

    def __init__(self, page_days: DataFrame, campaigns: DataFrame):
        self.page_days = page_days
        self._short = is_short_list(campaigns)
        totals = (
            _prefilter_campaign_tags(
                explode_tags(page_days, "date"), campaigns, self._short
            )
            .groupBy("date", "tag")
            .agg(F.sum("weight").alias("total"), F.count("*").alias("pages"))
        )
        if self._short:
            later_rows_window = (
                Window.partitionBy("name")
                .orderBy(F.desc("list_pos"))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            campaigns = campaigns.withColumn(
                "later_tags", F.collect_set("tag").over(later_rows_window)
            )
        self._rates = Lookup.of(totals.join(campaigns, "tag"))

    def rates(self) -> DataFrame:
        """Return the tag's ``total`` and ``pages`` count for each campaign row and date on which its tag occurs."""
        return self._rates.rows.drop("later_tags")

    def matches(self) -> DataFrame:
        """Return one row per page-day and matching campaign name; ``share`` is null where the total is 0."""
        matched = explode_tags(self.page_days, "url", "date", "tags").join(
            self._rates.join_side, ["date", "tag"]
        )
        share_columns = [
            "list_pos",
            "tag",
            "weight",
            "total",
            prorate_budget("weight", "total", F.col("budget")).alias("share"),
        ]
        if self._short:
            is_overridden = F.coalesce(
                F.arrays_overlap("tags", "later_tags"), F.lit(False)
            )
            return matched.filter(~is_overridden).select(
                "url", "date", "name", *share_columns
            )
        last_matches = matched.groupBy("url", "date", "name").agg(
            F.max_by(F.struct(*share_columns), "list_pos").alias("last")
        )
        return last_matches.select("url", "date", "name", "last.*")

    def shares(self) -> DataFrame:
        """Return the ledger entries: matches with a non-zero total, including those whose share is 0."""
        return self.matches().filter(F.col("total") != 0)

    def with_payouts(self) -> DataFrame:
        """Add each page-day's ``matches`` as ``_payouts``, an array of (``name``, ``share``) sorted by name."""
        rates = self._rates.select("date", "name", "list_pos", "tag", "total", "budget")
        # Duplicate tags produce duplicate matches, which is harmless because only the last match per name is kept.
        matched = with_lookup_matches(
            self.page_days,
            F.col("tags"),
            rates,
            element="tag",
            row_key=PAGE_DAY_KEY,
            per=["date"],
            short=self._short,
        )

        def is_last_for_name(match: Column, index: Column) -> Column:
            return ~match["name"].eqNullSafe(F.get("_matches", index + 1)["name"])

        def to_payout(match: Column) -> Column:
            share = prorate_budget(weight(), match["total"], match["budget"])
            return F.struct(match["name"].alias("name"), share.alias("share"))

        return (
            matched.withColumn("_matches", F.sort_array("_matches"))
            .withColumn(
                "_payouts",
                F.transform(F.filter("_matches", is_last_for_name), to_payout),
            )
            .drop("_matches")
        )


def campaign_shares(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the share each campaign name pays each page-day, with the inputs used to compute it."""
    return Allocation(page_days, campaigns).shares()


def with_campaign_revenue(
    page_days: DataFrame,
    campaigns: DataFrame,
    output_column: str = "revenue",
    unpaid: float | None = 0.0,
) -> DataFrame:
    """Add the sum of each page-day's shares, or ``unpaid`` if it has none. Stored revenue is ignored."""
    initial_value = F.lit(unpaid).cast("double")
    revenue = F.aggregate(
        "_payouts.share",
        initial_value,
        lambda acc, share: F.coalesce(acc + share, acc, share),
    )
    return (
        Allocation(page_days, campaigns)
        .with_payouts()
        .withColumn(output_column, revenue)
        .drop("_payouts")
    )


def allocate_revenue(
    page_days: DataFrame, campaigns: DataFrame, clear_earlier: bool = False
) -> DataFrame:
    """Upsert each page-day's campaign shares into its ``revs`` map.

    A match with a total of 0 removes its key, so that no stale payment is left behind. All other entries
    are preserved, unless ``clear_earlier`` is set, which first drops all existing campaign entries.
    """
    existing_revs = other_entries() if clear_earlier else F.col("revs")
    return (
        Allocation(page_days, campaigns.withColumn("name", campaign_key()))
        .with_payouts()
        .withColumn("_payouts", F.map_from_entries("_payouts"))
        .withColumn("revs", apply_map_updates(existing_revs, F.col("_payouts")))
        .drop("_payouts")
    )


def with_rev(page_days: DataFrame) -> DataFrame:
    """Set ``rev`` to the sum of ``revs``."""
    return page_days.withColumn("rev", sum_amounts("revs"))


def with_rev_micros(page_days: DataFrame) -> DataFrame:
    """Set ``rev_micros`` to the sum of ``revs`` in integer micro-units."""
    return page_days.withColumn("rev_micros", to_micros(sum_amounts("revs")))
