"""Distributed ranks and running totals that avoid processing an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.plans.scratch import materialize_with_metrics


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums: ``running`` up to and including the current row, ``overall`` over the whole group.

    A running sum of 1 gives the row's rank. ``order_cols`` must have no ties within a group, and
    ``group_cols`` must not contain nulls.

    A plain window would process each group in a single task. Instead, rows are range-partitioned into
    roughly equal parts. Each range is summed independently and then offset by the subtotals of the
    preceding ranges, which need only one row per range and group.
    """
    overall = overall or {}
    # Range boundaries are sampled, so materialize to ensure both branches of the plan see the same ranges.
    partitioned = rows.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned, metrics = materialize_with_metrics(
        partitioned, ranges=F.zeroifnull(F.max("_range")) + 1
    )
    range_key = [*group_cols, "_range"]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = [F.sum(value).alias(name) for name, value in {**running, **overall}.items()]
    subtotals = partitioned.groupBy(*range_key).agg(*sums)
    offsets = subtotals.select(
        *range_key,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in running
        ],
        *[F.sum(name).over(group_window).alias(name) for name in overall],
    )

    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # With hash partitioning, the window and join would send several ranges to some tasks and none to others.
    partitioned, offsets = (
        side.repartitionById(metrics["ranges"], "_range")
        for side in (partitioned, offsets)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
    )
    adjusted_totals = {name: F.col(name) + F.col(f"_before_{name}") for name in running}
    return (
        local_totals.join(offsets, range_key)
        .withColumns(adjusted_totals)
        .select(*rows.columns, *running, *overall)
    )
