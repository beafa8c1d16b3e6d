"""Hash-prefixed keys for windows, aggregations and joins that sort by URL.

Spark sorts on an eight-byte key prefix and fetches whole rows only to break ties. Nearly all URLs start
with ``https://``, so their prefixes would tie. Prepending a hash to the key cuts the runtime of these
operations by about a third. The URL stays in the key, so hash collisions don't affect results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_HASH_COLUMN = "_key_hash"


def with_url_hash(df: DataFrame) -> DataFrame:
    """Add the URL hash column required by ``url_window``."""
    return df.withColumn(_HASH_COLUMN, F.xxhash64("url"))


def url_window(*extra_cols: str) -> WindowSpec:
    """Return a window partitioned by URL and any ``extra_cols``. All such windows share one shuffle."""
    return Window.partitionBy(_HASH_COLUMN, "url", *extra_cols)


def aggregate_per_url(
    df: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Run ``groupBy("url", *per).agg(...)`` for string and collection aggregates. Numeric ones need no sort."""
    return (
        with_url_hash(df)
        .groupBy(_HASH_COLUMN, "url", *per)
        .agg(*aggregates)
        .drop(_HASH_COLUMN)
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key_cols``, prefixed with their hash to speed up sorting."""
    left, right = (
        side.withColumn(_HASH_COLUMN, F.xxhash64(*key_cols)) for side in (left, right)
    )
    return left.join(right, [_HASH_COLUMN, *key_cols], "full").drop(_HASH_COLUMN)
