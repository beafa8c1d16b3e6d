"""Expressions for allocation weights, budget proration, micro-units and campaign revenue keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAMPAIGN_KEY_PREFIX = "cp_"
MICROS_PER_UNIT = 1_000_000
# Amounts that differ by at most one micro-unit are considered equal.
TOLERANCE = 0.000001


def weight() -> Column:
    """Return a page-day's effective impressions (impressions times their factor), or 0 if either is null."""
    return F.coalesce(F.col("pi") * F.col("pif"), F.lit(0.0))


def prorate_budget(part: Column | str, total: Column | str, budget: Column) -> Column:
    """Return ``part / total * budget``, or null if the total is 0."""
    return F.try_divide(part, total) * budget


def per_thousand(amount: Column | str, impressions: Column | str) -> Column:
    """Return the amount per thousand impressions, or null if there are no impressions."""
    return F.try_divide(amount, impressions) * 1000


def to_fixed_point(amount: Column, scale: int) -> Column:
    """Round ``amount * scale`` to the nearest 64-bit integer, with ties rounded toward positive infinity."""
    return F.floor(amount * float(scale) + 0.5)


def to_micros(amount: Column) -> Column:
    """Convert a monetary amount to integer micro-units."""
    return to_fixed_point(amount, MICROS_PER_UNIT)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform truncating integer division without casting to double."""
    return F.call_function("div", dividend, divisor)


def campaign_key(name: Column | str = "name") -> Column:
    """Return the revenue map key for a campaign."""
    return F.concat(F.lit(CAMPAIGN_KEY_PREFIX), name)


def is_campaign_key(key: Column) -> Column:
    """Check whether the key belongs to a current or former campaign rather than another revenue source."""
    return key.startswith(CAMPAIGN_KEY_PREFIX)


def campaign_entries(revenue_map: Column | str = "revs") -> Column:
    """Filter a revenue map to its campaign entries."""
    return F.map_filter(revenue_map, lambda key, _: is_campaign_key(key))


def other_entries(revenue_map: Column | str = "revs") -> Column:
    """Filter a revenue map to its non-campaign entries."""
    return F.map_filter(revenue_map, lambda key, _: ~is_campaign_key(key))
