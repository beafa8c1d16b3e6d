"""Helpers for revenue and counter maps. Null maps are treated as empty, and null-valued entries as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_null_entries(map_col: Column | str) -> Column:
    """Drop entries with null values. The result is never null."""
    return F.coalesce(
        F.map_filter(map_col, lambda _, value: value.isNotNull()), F.create_map()
    )


def sorted_entries(map_col: Column | str) -> Column:
    """Return the non-null entries as an array sorted by key, so that maps can be compared."""
    return F.sort_array(F.map_entries(non_null_entries(map_col)))


def apply_map_updates(map_col: Column | str, updates: Column) -> Column:
    """Upsert ``updates`` into the map. A null value deletes its key."""
    unchanged = F.map_filter(map_col, lambda key, _: ~F.map_contains_key(updates, key))
    return non_null_entries(
        F.map_concat(F.coalesce(unchanged, F.create_map()), updates)
    )


def sum_amounts(map_col: Column | str) -> Column:
    """Sum a map's double values, returning 0 for an empty map.

    Values are added in key order, so floating-point rounding doesn't depend on storage order.
    """
    entries = F.sort_array(F.map_entries(map_col))
    total = F.aggregate(
        entries,
        F.lit(0.0),
        lambda acc, entry: acc + F.coalesce(entry["value"], F.lit(0.0)),
    )
    return F.coalesce(total, F.lit(0.0))


def sum_counts(map_col: Column | str) -> Column:
    """Sum a map's integer values, returning 0 for an empty map."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        F.map_values(map_col), zero, lambda acc, value: acc + F.coalesce(value, zero)
    )
    return F.coalesce(total, zero)
