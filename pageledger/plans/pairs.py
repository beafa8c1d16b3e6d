"""Aggregation over pairs of labels within a row, such as a page's tags, without a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS_PER_BLOCK = 64


def sum_by_pair(df: DataFrame, array_col: str, *value_cols: str) -> DataFrame:
    """Sum ``value_cols`` for each pair of elements where ``first`` precedes ``second`` in ``array_col``.

    Rows with identical arrays are pre-aggregated before pairs are generated. Long arrays are split into blocks of
    ``first`` elements and distributed across the cluster, so all pairs are counted without a straggler task.
    """
    sums = [F.sum(name).alias(name) for name in value_cols]
    length = F.size(array_col)
    blocks = (
        df.filter(length > 1)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(1), length - 1, F.lit(MEMBERS_PER_BLOCK))),
        )
        .groupBy(F.slice(array_col, F.col("_start"), length).alias("_rest"))
        .agg(*sums)
    )
    return (
        blocks.select(
            "*",
            F.posexplode(F.slice("_rest", 1, MEMBERS_PER_BLOCK)).alias(
                "_place", "first"
            ),
        )
        .withColumn(
            "second", F.explode(F.slice("_rest", F.col("_place") + 2, F.size("_rest")))
        )
        .groupBy("first", "second")
        .agg(*sums)
    )
