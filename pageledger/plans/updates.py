"""Copy-on-write updates and upserts. Data files are immutable, so these compute a table's replacement rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.plans.days import DAYS_PER_TASK, collect_date_strings, gather_days
from pageledger.plans.lookups import Lookup, fits_broadcast, estimate_row_bytes
from pageledger.plans.sieve import split_by_sized_bloom_filter
from pageledger.plans.sizing import estimate_num_tasks
from pageledger.plans.url_keys import full_outer_join

Transform = Callable[[DataFrame], DataFrame]

# Approximate in-memory size of a page-day, including its collections and versions.
_PAGE_DAY_BYTES = 512
# The minimum support that Spark's freqItems accepts.
_MIN_FREQ_ITEMS_SUPPORT = 1e-4


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns to ``values`` in rows that match ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def upsert_columns(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert the columns of ``updates`` into ``target`` by key. Nulls also overwrite existing values."""
    if set(target.columns) <= set(updates.columns):
        unchanged = target.join(updates.select(*key_cols), list(key_cols), "left_anti")
        return unchanged.unionByName(updates, allowMissingColumns=True)
    update_cols = [name for name in updates.columns if name not in key_cols]
    update = F.col("_update")
    joined = full_outer_join(
        target,
        updates.select(*key_cols, F.struct(*update_cols).alias("_update")),
        key_cols,
    )
    joined = joined.withColumns(
        {name: F.lit(None) for name in update_cols if name not in target.columns}
    )
    return update_where(
        joined, update.isNotNull(), {name: update[name] for name in update_cols}
    ).drop("_update")


def join_change_log(
    target: DataFrame,
    change_log: DataFrame,
    key_cols: Sequence[str],
    *,
    fold: Transform,
    thin: Transform,
) -> DataFrame:
    """Full outer join ``target``, unique on ``key_cols``, with an aggregated change log, limiting dates per task.

    ``fold`` aggregates the log to one row per key, and ``thin`` prunes entries that don't affect that result.
    The log is read several times and must be deterministic.

    Spark would shuffle both sides of a full outer join. Instead, changes that are small enough are broadcast and
    their new keys appended afterwards, so a small batch doesn't shuffle a large date partition. A larger log is
    shuffled once, with only the target rows it may affect, into tasks sized to aggregate and join it in memory.
    """
    spark = change_log.sparkSession
    join_keys = list(key_cols)
    log_bytes, num_keys, num_days = change_log.agg(
        F.zeroifnull(F.sum(estimate_row_bytes(change_log.schema))),
        F.approx_count_distinct(F.xxhash64(*key_cols)),
        F.size(collect_date_strings()),
    ).first()
    if (
        fits_broadcast(spark, min(log_bytes, num_keys * _PAGE_DAY_BYTES))
        and (changes := Lookup.of(fold(change_log))).is_small
    ):
        # These are a subset of the changed keys, so they are also small enough to broadcast.
        matched_keys = F.broadcast(
            target.select(*key_cols).join(changes.join_side, join_keys, "left_semi")
        )
        inserts = gather_days(changes.rows.join(matched_keys, join_keys, "left_anti"))
        return target.join(changes.join_side, join_keys, "left").unionByName(
            inserts, allowMissingColumns=True
        )

    num_tasks = estimate_num_tasks(spark, log_bytes + num_keys * _PAGE_DAY_BYTES)
    candidates, unchanged = split_by_sized_bloom_filter(
        target, change_log, num_keys, key_cols
    )
    # Pruning sorts its input in each read task, so apply it only to hot keys that would cause skew.
    is_hot_key = _has_hot_key(change_log, key_cols, num_tasks)
    pruned_log = change_log.filter(~is_hot_key).unionByName(
        thin(change_log.filter(is_hot_key))
    )
    joined = candidates.repartition(num_tasks, *key_cols).join(
        fold(pruned_log.repartition(num_tasks, *key_cols)), join_keys, "full"
    )
    if num_days > DAYS_PER_TASK:
        joined = gather_days(joined)
    return joined.unionByName(unchanged, allowMissingColumns=True)


def _has_hot_key(df: DataFrame, key_cols: Sequence[str], num_tasks: int) -> Column:
    """Return a predicate for keys with over 10% of an average task's rows. May match a few false positives."""
    key_hash = F.xxhash64(*key_cols)
    support = max(0.1 / num_tasks, _MIN_FREQ_ITEMS_SUPPORT)
    return key_hash.isin(
        df.select(key_hash.alias("digest")).freqItems(["digest"], support).first()[0]
    )
