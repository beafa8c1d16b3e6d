"""Alternative budget allocation rules: pooled across days, in exact micro-units, and capped per page.

Each campaign row is allocated independently, even if its name is duplicated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.money import (
    prorate_budget,
    to_fixed_point,
    to_micros,
    integer_divide,
)
from pageledger.operators.allocation import explode_campaign_tags
from pageledger.plans.lookups import broadcast_if_small
from pageledger.plans.ordering import with_running_totals
from pageledger.plans.scratch import materialize

UNITS_PER_IMPRESSION = 10_000
REMAINDER_BANDS = 32
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_MAX_BIGINT = 2**63 - 1


def compute_pooled_shares(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Allocate each budget once across all input dates, returning one row per campaign and url."""
    tagged = explode_campaign_tags(page_days, campaigns, "url")
    pages = materialize(
        tagged.groupBy("tag", "url").agg(F.sum("weight").alias("impressions"))
    )
    totals = (
        pages.groupBy("tag")
        .agg(F.sum("impressions").alias("total"))
        .filter(F.col("total") != 0)
    )
    share = prorate_budget("impressions", "total", F.col("budget"))
    return pages.join(broadcast_if_small(totals.join(campaigns, "tag")), "tag").select(
        "list_pos", "url", "name", "impressions", share.alias("share")
    )


def compute_exact_micro_shares(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Allocate each daily budget in integer micro-units that sum to it exactly (largest remainder method).

    Each page gets the integer part of its quota. Leftover micro-units go to the largest remainders,
    with ties broken by ascending url. Remainders are first bucketed into bands, so only the pages in
    the cutoff band, where the leftover is exhausted, need to be sorted.
    """
    quotas = materialize(_compute_integer_quotas(page_days, campaigns))
    group_keys = ["list_pos", "date"]
    bands = quotas.groupBy(*group_keys, "budget_micros", "band").agg(
        F.count("*").alias("pages"), F.sum("whole").alias("paid")
    )
    budget_window = Window.partitionBy(*group_keys)
    higher_bands_window = budget_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    unallocated_micros = F.col("budget_micros") - F.sum("paid").over(budget_window)
    cutoff_bands = (
        bands.withColumn(
            "spare",
            unallocated_micros
            - F.coalesce(F.sum("pages").over(higher_bands_window), F.lit(0)),
        )
        .filter((F.col("spare") > 0) & (F.col("spare") <= F.col("pages")))
        .select(
            *group_keys,
            F.col("band").alias("last_band"),
            "spare",
            (F.col("spare") < F.col("pages")).alias("runs_out"),
        )
    )
    quotas = quotas.join(broadcast_if_small(cutoff_bands), group_keys, "left")

    needs_ranking = F.coalesce(
        (F.col("band") == F.col("last_band")) & F.col("runs_out"), F.lit(False)
    )
    unranked = quotas.filter(~needs_ranking).withColumn(
        "gains", F.col("band") >= F.col("last_band")
    )
    ranked = with_running_totals(
        quotas.filter(needs_ranking),
        group_keys,
        [F.desc("remainder"), "url"],
        {"place": F.lit(1)},
    )
    ranked = ranked.withColumn("gains", F.col("place") <= F.col("spare")).drop("place")
    micros = F.col("whole") + F.when(F.col("gains"), 1).otherwise(0)
    return unranked.unionByName(ranked).select(
        *group_keys, "url", micros.alias("micros")
    )


def _compute_integer_quotas(page_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each page's quota as integer part and remainder, plus a ``band`` non-decreasing in the remainder."""
    budget = F.col("budget_micros")
    units = F.col("units")
    total = F.col("total")
    funded = campaigns.filter(F.col("budget") >= 0).withColumn(
        "budget_micros", to_micros(F.col("budget"))
    )
    eligible_pages = (
        explode_campaign_tags(page_days, funded, "url", "date")
        .withColumn("units", to_fixed_point(F.col("weight"), UNITS_PER_IMPRESSION))
        .filter(units > 0)
    )
    totals = eligible_pages.groupBy("date", "tag").agg(
        F.sum(units.cast(_EXACT_DECIMAL_TYPE)).alias("total")
    )
    daily_budgets = totals.join(funded, "tag").select(
        "date", "tag", "list_pos", budget, total
    )

    # Decimal arithmetic is slow, so fall back to it only when a numerator or total overflows 64 bits.
    bigint_cols = {
        "narrow_total": total.try_cast("bigint"),
        "most_units": integer_divide(F.lit(_MAX_BIGINT), F.greatest(budget, F.lit(1))),
    }
    daily_budgets = broadcast_if_small(daily_budgets.withColumns(bigint_cols))
    bigint_numerator = F.when(units <= F.col("most_units"), units) * budget
    bigint_total = F.col("narrow_total")
    decimal_numerator = units.cast(_EXACT_DECIMAL_TYPE) * budget
    quotas = eligible_pages.join(daily_budgets, ["date", "tag"]).withColumns(
        {
            "whole": F.coalesce(
                integer_divide(bigint_numerator, bigint_total),
                integer_divide(decimal_numerator, total),
            ),
            "remainder": F.coalesce(
                bigint_numerator % bigint_total, decimal_numerator % total
            ),
        }
    )
    band = F.floor(
        F.col("remainder").cast("double") / total.cast("double") * REMAINDER_BANDS
    )
    return quotas.select(
        "list_pos", "date", "url", budget, "whole", "remainder", band.alias("band")
    )


def compute_capped_shares(
    page_days: DataFrame, campaigns: DataFrame, cap: float = 0.05
) -> DataFrame:
    """Allocate each daily budget by weight, limiting each page to the fraction ``cap`` of the budget.

    If there are too few pages to exhaust the budget, each gets the cap.
    """
    if not 0 < cap <= 1:
        raise ValueError(f"the cap is a fraction of the budget, not {cap}")
    funded = campaigns.filter(F.col("budget") > 0).select("list_pos", "tag", "budget")
    eligible_pages = explode_campaign_tags(page_days, funded, "url", "date").filter(
        F.col("weight") > 0
    )
    rates = broadcast_if_small(
        _compute_capped_rates(eligible_pages, cap).join(funded, "tag")
    )
    weighted_fraction = F.least(F.lit(cap), F.col("rate") * F.col("weight"))
    fraction = F.when(F.col("all_pages") <= 1 / cap, cap).otherwise(weighted_fraction)
    return eligible_pages.join(rates, ["date", "tag"]).select(
        "list_pos", "date", "url", "weight", (fraction * F.col("budget")).alias("share")
    )


def _compute_capped_rates(eligible_pages: DataFrame, cap: float) -> DataFrame:
    """Compute ``all_pages`` and ``rate``, the budget fraction per unit of weight, for each date and tag.

    Iteratively redistributing the excess converges to a single rate. With the top k pages by weight
    capped, the rest share ``1 - k * cap``, and the final rate is the maximum over all k. Fewer than
    ``1 / cap`` pages can exceed the cap, so only that many top weights are needed, and Spark selects
    them within each task before the shuffle.
    """
    group_keys = ["date", "tag"]
    weight_counts = materialize(
        eligible_pages.groupBy(*group_keys, "weight").agg(F.count("*").alias("pages"))
    )
    subtotal = F.col("weight") * F.col("pages")
    totals = weight_counts.groupBy(*group_keys).agg(
        F.sum(subtotal).alias("total"), F.sum("pages").alias("all_pages")
    )

    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("weight"))
    higher_weights_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        weight_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= math.ceil(1 / cap))
        .withColumn(
            "budget_left",
            1 - cap * F.zeroifnull(F.sum("pages").over(higher_weights_window)),
        )
        .withColumn(
            "capped_weight", F.zeroifnull(F.sum(subtotal).over(higher_weights_window))
        )
        .filter(F.col("budget_left") > 0)
        .join(totals, group_keys)
        .groupBy(*group_keys, "all_pages")
        .agg(
            F.max(
                F.try_divide("budget_left", F.col("total") - F.col("capped_weight"))
            ).alias("rate")
        )
    )
