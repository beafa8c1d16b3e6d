"""Test exact and capped budget allocation against reference implementations that use exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from pageledger.operators.split_rules import (
    compute_capped_shares,
    compute_exact_micro_shares,
    compute_pooled_shares,
)
from tests.support import by_hand
from tests.support.builders import (
    NEXT_DAY,
    collect_by_key,
    make_campaigns_df,
    make_df,
    page,
)


def allocate_by_largest_remainder(budget: int, units: dict[str, int]) -> dict[str, int]:
    quotas = {
        url: Fraction(budget * page_units, sum(units.values()))
        for url, page_units in units.items()
    }
    remaining_budget = budget - sum(map(math.floor, quotas.values()))
    rounded_up_urls = sorted(quotas, key=lambda url: (-(quotas[url] % 1), url))[
        :remaining_budget
    ]
    return {
        url: math.floor(quota) + (url in rounded_up_urls)
        for url, quota in quotas.items()
    }


def redistribute_capped_shares(
    weights: dict[str, int], cap: Fraction
) -> dict[str, Fraction]:
    capped: set[str] = set()
    while True:
        uncapped = {url: weight for url, weight in weights.items() if url not in capped}
        shares = {
            url: (1 - len(capped) * cap) * weight / sum(uncapped.values())
            for url, weight in uncapped.items()
        }
        over_cap = {url for url, share in shares.items() if share > cap}
        if not over_cap:
            return shares | dict.fromkeys(capped, cap)
        capped |= over_cap


def test_micro_shares_match_largest_remainder_method(spark, either_plan):
    rng = random.Random(1)
    pages = [
        page(f"mixed-{n}", ["mixed"], rng.choice([None, -1, 0, 1, 1, 2, 3, 50, 977]))
        for n in range(300)
    ]
    pages += [page(f"tied-{n}", ["tied"]) for n in range(97)]
    # For these pages, both a single budget * units product and the total units exceed 64 bits.
    pages += [
        page(f"vast-{n}", ["vast"], 2**31 - 1 - n, pif=2.0**18) for n in range(5)
    ] + [page("tiny", ["vast"])]
    pages += [page(f"large-{n}", ["large"], 10 ** (2 * n) + 1) for n in range(5)]
    campaigns = [
        (f"ad-{tag}", tag, budget)
        for tag in ("mixed", "tied", "vast", "large")
        for budget in (1e-5, 9999.99)
    ]
    campaigns += [("free", "tied", 0.0), ("refund", "tied", -1.0)]

    expected = {}
    for list_pos, (_, tag, budget) in enumerate(campaigns[:-1], 1):
        units = {
            row["url"]: math.floor(by_hand.weight(row) * 10000 + 0.5)
            for row in pages
            if tag in row["tags"]
        }
        allocation = allocate_by_largest_remainder(
            math.floor(budget * 1e6 + 0.5),
            {url: page_units for url, page_units in units.items() if page_units > 0},
        )
        expected |= {(list_pos, url): micros for url, micros in allocation.items()}
    shares_df = compute_exact_micro_shares(
        make_df(spark, pages), make_campaigns_df(spark, *campaigns)
    )
    assert collect_by_key(shares_df.select("list_pos", "url", "micros"), 2) == expected


@pytest.mark.parametrize("cap", [Fraction(1, 20), Fraction(3, 10), Fraction(1)])
def test_capped_shares_match_iterative_redistribution(spark, cap):
    impressions = {
        "even": [4] * 50,
        "steep": [2**n for n in range(30)],
        "tied-at-the-top": [1000] * 19 + [1] * 40,
        "many-tied-at-the-top": [1000] * 25 + [1] * 5,
        "one-too-many": list(range(1, 22)),
        "just-enough": list(range(1, 21)),
        "too-few": [1, 9],
    }
    pages = [
        page(f"{tag}-{n}", [tag], pi)
        for tag, values in impressions.items()
        for n, pi in enumerate(values)
    ]
    expected = {}
    for tag in impressions:
        expected |= redistribute_capped_shares(
            {row["url"]: row["pi"] for row in pages if tag in row["tags"]}, cap
        )

    pages += [
        page("idle", ["even"], 0),
        page("negative", ["even"], -1),
        page("unknown", ["even"], None),
    ]
    campaigns_df = make_campaigns_df(
        spark, *[("ad", tag, 200.0) for tag in impressions], ("free", "even", 0.0)
    )
    actual = collect_by_key(
        compute_capped_shares(make_df(spark, pages), campaigns_df, float(cap)).select(
            "url", "share"
        )
    )
    assert actual == pytest.approx(
        {url: float(200 * share) for url, share in expected.items()}, rel=1e-12
    )


def test_rejects_cap_greater_than_one(spark):
    with pytest.raises(ValueError, match="fraction"):
        compute_capped_shares(make_df(spark, []), make_campaigns_df(spark), 5)


def test_pooled_budget_is_allocated_once_across_all_days(spark):
    pages = [
        page("a", ["t"], 1),
        page("a", ["t"], 2, NEXT_DAY),
        page("b", ["t"], 1),
        page("b", ["u"], 0, NEXT_DAY),
    ]
    pooled_df = compute_pooled_shares(
        make_df(spark, pages),
        make_campaigns_df(spark, ("ad", "t", 100.0), ("ad", "u", 100.0)),
    )
    assert collect_by_key(pooled_df.select("list_pos", "url", "share"), 2) == {
        (1, "a"): 75,
        (1, "b"): 25,
    }
