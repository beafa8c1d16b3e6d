"""Tests for allocating campaign budgets to pages under both query plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pageledger.operators.allocation import (
    allocate_revenue,
    campaign_shares,
    with_campaign_revenue,
    with_rev,
)
from pageledger.operators.impressions import tag_totals
from pageledger.schemas import CAMPAIGN, SchemaError
from pageledger.sources.campaigns import Campaign, load_campaigns
from tests.support import by_hand
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    collect_by_key,
    make_campaigns_df,
    make_df,
    page,
    make_df_from_tuples,
)


def test_revenue_maps_match_reference_implementation(spark, odd_rows, either_plan):
    rows = odd_rows["url_day"]
    campaigns = odd_rows["campaigns"]
    allocated_df = with_rev(
        allocate_revenue(make_df(spark, rows), make_df(spark, campaigns, CAMPAIGN))
    )
    actual = collect_by_key(allocated_df.select("url", "date", "revs", "rev"), 2)
    assert len(actual) == len(rows)
    for row in rows:
        expected = by_hand.revenue_map(row, rows, campaigns)
        assert actual[row["url"], row["date"]] == (
            expected,
            pytest.approx(sum(expected.values())),
        )


def test_allocates_full_budget_per_day(spark):
    pages = [
        page("a", ["t"], 1),
        page("b", ["t", "t"], 6, pif=0.5),
        page("a", ["t"], 9, NEXT_DAY),
        page("c", ["T"]),
    ]
    shares_df = campaign_shares(
        make_df(spark, pages), make_campaigns_df(spark, ("ad", "t", 100.0))
    )
    assert collect_by_key(shares_df.select("url", "date", "share"), 2) == {
        ("a", DAY): 25,
        ("b", DAY): 75,
        ("a", NEXT_DAY): 100,
    }


def test_duplicate_campaign_names_use_last_match_without_changing_totals(
    spark, either_plan
):
    pages = [
        page("first", ["x"]),
        page("both", ["y", None, "x"]),
        page("second", ["y"], 3),
    ]
    campaigns_df = make_campaigns_df(
        spark, ("ad", "x", 999.0), ("ad", "x", 10.0), ("ad", "y", 100.0)
    )
    shares_df = campaign_shares(make_df(spark, pages), campaigns_df)
    assert collect_by_key(shares_df.select("url", "list_pos", "share")) == {
        "first": (2, 5),
        "both": (3, 25),
        "second": (3, 75),
    }


def test_zero_total_removes_previous_allocation(spark):
    previous_revs = {"cp_ad": 7.0, "cp_gone": 2.0}
    pages = [
        page("up", ["t"], 1, revs=previous_revs),
        page("down", ["t"], -1),
        page("elsewhere", ["u"], revs=previous_revs),
    ]
    allocated_df = allocate_revenue(
        make_df(spark, pages), make_campaigns_df(spark, ("ad", "t", 100.0))
    )
    assert collect_by_key(allocated_df.select("url", "revs")) == {
        "up": {"cp_gone": 2.0},
        "down": {},
        "elsewhere": previous_revs,
    }


def test_clear_earlier_drops_only_campaign_keys(spark):
    pages = [
        page(
            "a", ["t"], revs={"cp_gone": 1.0, "cp_": 1.0, "cpm_house": 2.0, "CP_x": 3.0}
        )
    ]
    allocated_df = allocate_revenue(
        make_df(spark, pages),
        make_campaigns_df(spark, ("ad", "t", 5.0)),
        clear_earlier=True,
    )
    assert allocated_df.first().revs == {"cp_ad": 5.0, "cpm_house": 2.0, "CP_x": 3.0}


def test_control_tag_campaign_excludes_untagged_pages(spark):
    pages = [
        page("none", None),
        page("real", ["invalid"], 4),
        page("idle", ["invalid"], None),
    ]
    revenue_df = with_campaign_revenue(
        make_df(spark, pages),
        make_campaigns_df(spark, ("ad", "invalid", 8.0)),
        unpaid=None,
    )
    assert collect_by_key(revenue_df.select("url", "revenue")) == {
        "none": None,
        "real": 8.0,
        "idle": 0.0,
    }


def test_empty_campaign_list_allocates_nothing_and_preserves_rows(spark):
    pages_df = make_df(spark, [page("a", ["t"], revs={"display": 1.0}), page("b")])
    allocated_df = allocate_revenue(pages_df, load_campaigns(spark, []))
    assert collect_by_key(allocated_df.select("url", "revs")) == {
        "a": {"display": 1.0},
        "b": {},
    }


def test_control_tag_row_counts_add_to_totals_of_same_named_tags(spark):
    pages = [
        page("a", [], 50),
        page("b", [None], 50),
        page("c", ["invalid", "t", "t"], 7),
        page("d", ["processed"], 5),
    ]
    totals_df = tag_totals(make_df(spark, pages), per=(), count_processed=True)
    assert collect_by_key(totals_df.select("tag", "total")) == {
        "invalid": 2 + 7,
        "processed": 2 + 5,
        "t": 7,
    }


def test_shares_are_invariant_to_uniform_factor_scaling(spark, odd_rows):
    pages_df = make_df(spark, odd_rows["url_day"])
    campaigns_df = make_df(spark, odd_rows["campaigns"], CAMPAIGN)
    baseline, scaled = (
        collect_by_key(
            campaign_shares(df, campaigns_df).select("url", "date", "name", "share"), 3
        )
        for df in (pages_df, pages_df.withColumn("pif", 2 * F.col("pif")))
    )
    assert baseline == scaled


@pytest.mark.parametrize(
    "fields",
    [
        ("a", None, 1),
        ("a", 5, 1),
        (None, "t", 1),
        ("a", "t", "1"),
        ("a", "t", True),
        ("a", "t", math.nan),
    ],
)
def test_campaign_requires_string_fields_and_finite_budget(fields):
    with pytest.raises(ValueError, match="campaign"):
        Campaign(*fields)


def test_load_campaigns_rejects_invalid_type_or_schema(spark):
    with pytest.raises(ValueError, match="not a campaign list"):
        load_campaigns(spark, [{"name": "a", "tag": "t", "budget": 1}])
    with pytest.raises(SchemaError, match="list_pos .* is missing; budget is string"):
        load_campaigns(
            spark,
            make_df_from_tuples(spark, [], "name string, tag string, budget string"),
        )
