"""Tests for reports and page histories, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from pageledger.operators import (
    campaign_reports,
    column_writes,
    inventory,
    page_history,
    quality,
)
from pageledger.operators.allocation import allocate_revenue
from pageledger.schemas import CAMPAIGN, COLUMN_WRITE, SchemaError
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    collect_by_key,
    make_campaigns_df,
    date_at,
    make_df,
    page,
    write,
)


def test_reconcile_budgets_reports_reason_for_unspent_budget(spark):
    pages = make_df(
        spark, [page("a", ["x"], 1), page("b", ["x", "y"], 3), page("c", ["idle"], 0)]
    )
    campaigns = make_campaigns_df(
        spark,
        ("ad", "x", 8.0),
        ("ad", "y", 5.0),
        ("b", "idle", 1.0),
        ("c", "unused", 1.0),
    )
    report = campaign_reports.reconcile_budgets(pages, campaigns)
    assert collect_by_key(
        report.select("list_pos", "pages", "paid_pages", "spent", "status")
    ) == {
        1: (2, 1, 2, "overridden"),
        2: (1, 1, 5, "spent"),
        3: (1, 0, 0, "zero_total"),
        4: (0, 0, 0, "no_pages"),
    }


def test_validate_campaigns_reports_first_failed_check(spark):
    expected_findings = {
        ("again", "x", 0.0): "overridden",
        ("again", "x", 1.0): "ok",
        ("reused", "x", 0.0): "name_reused",
        ("reused", "unused", 1.0): "name_reused",
        ("Again", "unused", -1.0): "no_budget",
        ("lost", "X", 1.0): "no_pages",
        ("unseen", "idle", 1.0): "no_impressions",
    }
    pages = make_df(spark, [page("a", ["x"]), page("b", ["idle"], None)])
    report = inventory.validate_campaigns(
        pages, make_campaigns_df(spark, *expected_findings)
    )
    assert (
        collect_by_key(report.select("name", "tag", "budget", "finding"), 3)
        == expected_findings
    )


def test_restate_detects_reordering_but_ignores_position_shifts(spark):
    pages = make_df(spark, [page("a", ["x", "y"])])
    swapped = [("swapped", "x", 1.0), ("swapped", "y", 2.0)]
    unchanged = ("same", "x", 5.0)
    current_df = make_campaigns_df(spark, *swapped, unchanged, ("gone", "x", 0.0))
    revised_df = make_campaigns_df(
        spark, unchanged, *reversed(swapped), ("new", "y", 3.0)
    )
    assert collect_by_key(
        campaign_reports.restate(pages, current_df, revised_df).drop("url", "date")
    ) == {
        "swapped": (2, 1, "changed"),
        "gone": (0, None, "removed"),
        "new": (None, 3, "added"),
    }
    assert campaign_reports.restate(pages, current_df, current_df).isEmpty()


def test_rebuilt_table_has_no_payment_drift(spark, odd_rows):
    campaigns = make_df(spark, odd_rows["campaigns"], CAMPAIGN)
    rebuilt_df = allocate_revenue(
        make_df(spark, odd_rows["url_day"]), campaigns, clear_earlier=True
    )
    for row in campaign_reports.payment_drift(rebuilt_df, campaigns).collect():
        assert (row.missing, row.unearned, row.outdated, row.stored_amount) == (
            0,
            0,
            0,
            row.due_amount,
        )


def test_audit_sample_selects_payments_at_cumulative_spend_intervals(spark):
    pages = make_df(
        spark,
        [
            page(url, ["t"], pi)
            for url, pi in {"a": 49, "b": 1, "c": 0, "d": 10, "e": 140}.items()
        ],
    )
    sample = campaign_reports.audit_sample(
        pages, make_campaigns_df(spark, ("ad", "t", 200.0))
    )
    assert collect_by_key(sample.select("url", "running_micros", "hits")) == {
        "b": (50_000_000, 1),
        "e": (200_000_000, 3),
    }


def test_revenue_is_reallocated_only_for_affected_dates(spark):
    pages = make_df(spark, [page("a", ["t"]), page("a", ["t"], date=NEXT_DAY)])
    writes = [
        write(1, "new", pi=3, pif=1.0, tags=["t"]),
        write(2, "a", date=NEXT_DAY, counts={"comments": 1}),
    ]
    campaigns = make_campaigns_df(spark, ("ad", "t", 100.0))
    report = column_writes.revenue_before_and_after(
        pages, make_df(spark, writes, COLUMN_WRITE), campaigns
    )
    assert collect_by_key(report, 2) == {
        ("a", DAY): (100, 25),
        ("new", DAY): (None, 75),
    }


def test_tag_interval_spans_date_gaps_and_ends_when_tag_is_absent(spark):
    history = {0: ["t"], 5: ["t", "t"], 6: None, 7: ["t"]}
    intervals = page_history.tag_intervals(
        make_df(
            spark, [page("a", tags, date=date_at(n)) for n, tags in history.items()]
        )
    )
    assert collect_by_key(intervals.drop("url", "tag")) == {
        date_at(0): (date_at(5), 2, date_at(6)),
        date_at(7): (date_at(7), 1, None),
    }


def test_traffic_spikes_use_trailing_week_median_as_baseline(spark):
    impressions = {0: 999, 1: 10, 2: 30, 3: None, 4: -1, 5: 0, 6: 90, 8: 100}
    spikes = page_history.traffic_spikes(
        make_df(
            spark, [page("a", None, pi, date_at(n)) for n, pi in impressions.items()]
        )
    )
    assert spikes.collect() == [("a", date_at(8), 100, 4, 20.0)]


def test_counter_recovery_after_drop_is_not_double_counted(spark):
    rows = [
        page("a", date=date_at(n), counts={"comments": value})
        for n, value in enumerate([10, 4, None, 12])
    ]
    increments = page_history.counter_increments(make_df(spark, rows)).select(
        "count_value", "gain", "days_since", "dropped"
    )
    assert collect_by_key(increments) == {
        10: (None, None, False),
        4: (0, 1, True),
        12: (2, 2, False),
    }


def test_diff_page_days_reports_only_semantic_differences(spark):
    source_rows = [
        page("same", ["a", "b"], revs={"x": 1.0, "y": 2.0}),
        page("changed", ["a"], rev=0.0),
        page("lost"),
    ]
    target_rows = [
        page(
            "same",
            ["b", None, "a", "b"],
            revs={"y": 2.0, "x": 1.0},
            counts={"none": None},
        )
    ]
    target_rows += [page("changed", ["A"]), page("added")]
    assert collect_by_key(
        quality.diff_page_days(
            make_df(spark, source_rows), make_df(spark, target_rows)
        ).drop("date")
    ) == {
        "changed": ("different", "tags,rev"),
        "lost": ("missing", None),
        "added": ("extra", None),
    }


def test_quality_report_rejects_invalid_schema(spark):
    with pytest.raises(SchemaError, match="tags .* is missing; pi is string, not int"):
        quality.count_daily_violations(
            make_df(spark, []).selectExpr("url", "date", "pif", "string(pi) AS pi")
        )
