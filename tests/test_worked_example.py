"""Test reports against hand-calculated results for a small single-publisher dataset.

page       day    tags     weight   phones share  tools share
NEWS       first  x, y     10       25            30
APPS       first  x, y, z  30       75            90
FRONT      first  none     7
LOUD_FRONT first  X        4
NEWS       next   x        5        100
OTHER      later  x, y     0        (its tag totals are 0)
"""

from __future__ import annotations

import pytest

from pageledger.queries.catalog import all_queries
from tests.support import odd_tables
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    answer,
    timestamp_at,
    make_campaign_rows,
    date_at,
    page,
    make_request,
    make_response,
    write,
)

NEWS = "https://a.example/news/1"
APPS = "https://a.example/apps/2"
FRONT = "https://a.example/"
LOUD_FRONT = "http://A.example/"
OTHER = "https://b.example/news/3"
MONDAY = date_at(-3)
LATER = date_at(7)
ONE_DAY = 24 * 3600

TABLES = {
    "url_day": [
        page(NEWS, ["x", "y", "x"], 10, revs={"display": 2.0, "cp_phones": 99.0}),
        page(APPS, ["x", "y", "z"], 15, pif=2.0),
        page(FRONT, None, 7, revs={"cp_phones": 1.0}),
        page(LOUD_FRONT, ["X"], 4),
        page(NEWS, ["x"], 5, NEXT_DAY),
        page(OTHER, ["x", "y"], None, LATER),
    ],
    "campaigns": make_campaign_rows(
        ("phones", "x", 100.0), ("tools", "y", 120.0), ("idle", "unused", 9.0)
    ),
    "share_requests": [
        make_request(1, NEWS),
        make_request(2, APPS, 5),
        make_request(3, APPS, 60),
    ],
    "share_responses": [
        make_response(1, NEWS, answer(3)),
        make_response(2, APPS, answer(3), status=500),
    ],
    "url_day_writes": [
        write(1, NEWS, pi=1),
        *[write(2, NEWS, ONE_DAY, tags=[])] * 2,
        write(3, NEWS, 3 * ONE_DAY, pif=1.0),
        write(4, APPS, 9 * ONE_DAY, counts={}),
        write(5, None, 9 * ONE_DAY, pi=1),
    ],
}
EXPECTED = {
    "campaign_delivery_report": [
        ("idle", 0, 0, 0, 0, None),
        ("phones", 2, 2, 45, 200, 200_000 / 45),
        ("tools", 1, 2, 40, 120, 3000),
    ],
    "top_pages_per_campaign": [
        ("phones", 1, NEWS, 125_000_000, 2),
        ("phones", 2, APPS, 75_000_000, 1),
        ("tools", 1, APPS, 90_000_000, 1),
        ("tools", 2, NEWS, 30_000_000, 1),
    ],
    "tag_revenue_yield": [
        ("X", 1, 4, 0, 0),
        ("x", 4, 45, 320, 320_000 / 45),
        ("y", 3, 40, 220, 5500),
        ("z", 1, 30, 165, 5500),
    ],
    "site_revenue_rollup": [
        ("all", None, None, 5, 56, 320),
        ("host", "a.example", None, 4, 56, 320),
        ("host", "b.example", None, 1, 0, 0),
        ("section", "a.example", "", 2, 11, 0),
        ("section", "a.example", "apps", 1, 30, 165),
        ("section", "a.example", "news", 1, 15, 155),
        ("section", "b.example", "news", 1, 0, 0),
    ],
    "revenue_by_source_weekly": [
        (MONDAY, "cp_phones", 4, 200, 1),
        (MONDAY, "cp_tools", 2, 120, 0),
        (MONDAY, "display", 1, 0, 2),
    ],
    "page_revenue_pareto": [
        (APPS, 165_000_000, 1, 165 / 320),
        (NEWS, 155_000_000, 2, 1),
        (LOUD_FRONT, 0, 3, 1),
        (FRONT, 0, 4, 1),
        (OTHER, 0, 5, 1),
    ],
    "unsold_inventory": [(DAY, "X", 1, 4, 4)],
    "campaign_overlap": [("phones", "tools", 3, 40, 3 / 4)],
    "campaign_tag_near_misses": [("x", "X", 1, 4), ("y", "X", 1, 4), ("y", "x", 1, 5)],
    "tag_rolling_impressions": [
        ("X", DAY, 4, 4, 0, None),
        ("x", DAY, 40, 40, 0, None),
        ("x", NEXT_DAY, 5, 45, 0, None),
        ("x", LATER, 0, 5, 40, 5 / 40),
        ("y", DAY, 40, 40, 0, None),
        ("y", LATER, 0, 0, 40, 0),
        ("z", DAY, 30, 30, 0, None),
    ],
    "tag_cooccurrence": [("x", "y", 3, 3, 3, 3 * 5 / (3 * 3))],
    "tag_page_index": [
        ("X", DAY, LOUD_FRONT, 4, 1),
        ("invalid", DAY, FRONT, 1, 1),
        *[
            (tag, DAY, url, weight, weight / 40)
            for tag in "xy"
            for url, weight in [(NEWS, 10), (APPS, 30)]
        ],
        ("x", NEXT_DAY, NEWS, 5, 1),
        *[(tag, LATER, OTHER, 0, None) for tag in "xy"],
        ("z", DAY, APPS, 30, 1),
    ],
    "untagged_page_backlog": [(FRONT, 1, DAY, DAY, 7, True)],
    "share_lookup_backlog": [
        (APPS, DAY, 30, 2, timestamp_at(60)),
        (FRONT, DAY, 7, 0, None),
        (LOUD_FRONT, DAY, 4, 0, None),
        (OTHER, LATER, 0, 0, None),
    ],
    "page_day_quality_report": [
        (DAY, 4, 0, 0, 0, 1, 1, 0, 0, 0),
        (NEXT_DAY, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (LATER, 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ],
    "url_twins": [(FRONT, FRONT, 2, 7, 11), (LOUD_FRONT, FRONT, 2, 4, 11)],
    "write_lateness": [(DAY, 3, 2, 1, 3)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return odd_tables.save(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_results(spark, folder, name):
    def round_floats(rows) -> set[tuple]:
        return {
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    actual = all_queries()[name](spark, folder).collect()
    assert (len(actual), round_floats(actual)) == (
        len(EXPECTED[name]),
        round_floats(EXPECTED[name]),
    )
