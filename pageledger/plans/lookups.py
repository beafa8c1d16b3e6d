"""Lookup joins that broadcast the lookup side if its measured size allows, and shuffle it otherwise.

The lookup side is materialized either way. A shuffle join then reads two plain exchanges, which
adaptive query execution requires to split a skewed key across tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pageledger.plans.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.pageledger.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
SHORT_LIST_SETTING = "spark.pageledger.maxShortListRows"
DEFAULT_SHORT_LIST = 1000
_WORD_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, size_in_bytes: int | None) -> bool:
    """Return whether the size is within the broadcast limit. A size of ``None`` means there are no rows."""
    return (size_in_bytes or 0) <= broadcast_limit(spark)


def is_short_list(df: DataFrame) -> bool:
    """Return whether the DataFrame has few enough rows for a map-side lookup from another table."""
    limit = int(df.sparkSession.conf.get(SHORT_LIST_SETTING, str(DEFAULT_SHORT_LIST)))
    return len(df.select(F.lit(True)).take(limit + 1)) <= limit


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(
        (_estimate_value_bytes(F.col(field.name), field.dataType) for field in schema),
        F.lit(2 * _WORD_BYTES).cast("bigint"),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        field_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return F.when(value.isNull(), _WORD_BYTES).otherwise(
            2 * _WORD_BYTES + field_bytes
        )
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, ArrayType | MapType):
        return _WORD_BYTES + 2 * F.zeroifnull(F.octet_length(F.to_json(value)))
    return _WORD_BYTES


@dataclass(frozen=True)
class Lookup:
    """A materialized DataFrame with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize the DataFrame and measure its size and row count."""
        materialized, metrics = materialize_with_metrics(
            df, size=F.sum(estimate_row_bytes(df.schema)), count=F.count("*")
        )
        return cls(
            materialized,
            fits_broadcast(df.sparkSession, metrics["size"]),
            metrics["count"],
        )

    def select(self, *columns: str) -> Lookup:
        """Select a subset of columns. The result can't be larger, so it isn't measured again."""
        return Lookup(self.rows.select(*columns), self.is_small, self.count)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint if its measured size is within the limit."""
    return Lookup.of(df).join_side


def with_lookup_matches(
    df: DataFrame,
    elements: Column,
    lookup: Lookup,
    *,
    element: str,
    row_key: Sequence[str],
    per: Sequence[str] = (),
    short: bool,
) -> DataFrame:
    """Add ``_matches``: for each value in ``elements``, the lookup rows whose ``element`` column equals it.

    Both sides must also match on the ``per`` columns, which are part of the unique ``row_key``. If the
    lookup can be broadcast and has few rows in each ``per`` group (``short``), it is probed map-side and
    ``df`` isn't shuffled. Otherwise the elements are exploded, joined and regrouped by ``row_key``.
    """
    match = F.struct(*[name for name in lookup.rows.columns if name not in per])
    if not (short and lookup.is_small):
        matches = df.select(*row_key, F.explode(elements).alias(element)).join(
            lookup.join_side, [*per, element]
        )
        matches_by_key = matches.groupBy(*row_key).agg(
            F.collect_list(match).alias("_matches")
        )
        return df.join(matches_by_key, list(row_key), "left").withColumn(
            "_matches", F.coalesce("_matches", F.array())
        )

    num_slots = max(lookup.count, 1)

    def hash_to_slot(value: Column) -> Column:
        return F.pmod(F.hash(*per, value), F.lit(num_slots))

    def find_matches(value: Column) -> Column:
        def has_key(entry: Column) -> Column:
            group_conditions = [entry[name] == F.col(name) for name in per]
            return reduce(
                operator.and_, group_conditions, entry["match"][element] == value
            )

        return F.filter(F.get("_slots", hash_to_slot(value)), has_key)["match"]

    # A scalar subquery makes the array a per-task constant; a join would copy it into every row.
    hash_table = _build_slot_array(
        lookup.rows,
        hash_to_slot(F.col(element)),
        F.struct(*per, match.alias("match")),
        num_slots,
    )
    matches = F.coalesce(F.flatten(F.transform(elements, find_matches)), F.array())
    return (
        df.withColumn("_slots", hash_table.scalar())
        .withColumn("_matches", matches)
        .drop("_slots")
    )


def _build_slot_array(
    df: DataFrame, slot: Column, entry: Column, num_slots: int
) -> DataFrame:
    """Build a single-row hash table: an array of entry lists, indexed by slot.

    A map would be simpler, but Spark scans maps linearly, which makes the lookup about eight times
    slower with 200 entries.
    """
    empty_slots = df.sparkSession.range(0, num_slots, numPartitions=1).toDF("slot")
    entries = df.select(slot.alias("slot"), entry.alias("entry")).unionByName(
        empty_slots, allowMissingColumns=True
    )
    # The input is known to be small, so aggregate it in a single task to avoid a shuffle.
    entries_by_slot = (
        entries.coalesce(1)
        .groupBy("slot")
        .agg(F.collect_list("entry").alias("entries"))
    )
    return entries_by_slot.agg(
        F.sort_array(F.collect_list(F.struct("slot", "entries")))["entries"]
    )
