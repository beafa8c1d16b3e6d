"""Tests that applying a large write log shuffles only the affected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pageledger.jobs.ingest import apply_write_log
from pageledger.operators.column_writes import apply_versioned_writes
from pageledger.plans.days import DAYS_PER_TASK
from pageledger.plans.sizing import TASK_BYTES_SETTING
from pageledger.schemas import COLUMN_WRITE, PAGE_DAY
from tests.support.builders import (
    date_at,
    make_df,
    page,
    write_partitioned_table,
    read_stored_rows,
    write,
)
from tests.support.effort import broadcast_limit_conf, counting_shuffled_rows


@pytest.mark.parametrize("days", [2, DAYS_PER_TASK + 1])
def test_log_above_broadcast_limit_shuffles_only_affected_rows(
    spark, settings, tmp_path, days
):
    settings(broadcast_limit_conf(2000))
    rows = [page(f"u{n}", ["t"], date=date_at(n % days)) for n in range(1000)]
    table = write_partitioned_table(tmp_path / "table", rows)
    writes_df = make_df(
        spark,
        [write(n, f"u{n}", date=date_at(n % days), pi=7) for n in range(950, 1010)],
        COLUMN_WRITE,
    )
    with counting_shuffled_rows() as shuffle_counts:
        apply_write_log(
            spark, table, writes=writes_df, quarantine_folder=str(tmp_path / "aside")
        )
    inserted = [
        page(f"u{n}", pi=7, date=date_at(n % days), pif=None) for n in range(1000, 1010)
    ]
    expected = rows[:950] + [row | {"pi": 7} for row in rows[950:]] + inserted
    assert read_stored_rows(spark, table) == sorted(
        expected, key=lambda row: (row["date"], row["url"])
    )
    assert sum(shuffle_counts) < 500


def test_large_log_is_shuffled_once(spark, settings, tmp_path):
    settings(broadcast_limit_conf(320))
    table = write_partitioned_table(tmp_path / "table", [page("u0", ["t"])])
    writes_df = make_df(
        spark, [write(n, f"u{n}", pi=n) for n in range(3000)], COLUMN_WRITE
    )
    with counting_shuffled_rows() as shuffle_counts:
        apply_write_log(
            spark, table, writes=writes_df, quarantine_folder=str(tmp_path / "aside")
        )
    assert [
        (row["url"], row["pi"]) for row in read_stored_rows(spark, table)
    ] == sorted((f"u{n}", n) for n in range(3000))
    assert sum(shuffle_counts) < 4000


def test_partition_size_stays_bounded_as_log_grows(spark, settings):
    settings(broadcast_limit_conf(2000) | {TASK_BYTES_SETTING: "50000"})
    page_days_df = make_df(spark, [page("u0", ["t"])], PAGE_DAY)
    for num_writes in (1000, 4000):
        writes_df = make_df(
            spark, [write(n, f"u{n}", pi=n) for n in range(num_writes)], COLUMN_WRITE
        )
        partition_counts = (
            apply_versioned_writes(page_days_df, writes_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert sum(row["count"] for row in partition_counts) == num_writes
        assert max(row["count"] for row in partition_counts) < 150


def test_hot_key_is_compacted_before_shuffle_and_preserves_versions(
    spark, settings, tmp_path
):
    rows = [write(n, "front", n % 7, pi=n) for n in range(3000)]
    rows += [
        write(3000, "front", 1, tags=[]),
        write(3001, "front", 0, tags=["old"], pif=2.0, counts={"a": 1}),
    ]
    rows += [write(3002, "front", 9), write(3003, "blank", 1)] * 2
    rows += [write(4000 + n, f"u{n}", pi=n) for n in range(200)]
    writes_df = make_df(spark, rows, COLUMN_WRITE)
    pages = [page(url, ["t"]) for url in ("front", "u0", "other")]

    def merge_and_collect(table_name: str) -> list:
        table = write_partitioned_table(tmp_path / table_name, pages)
        apply_write_log(
            spark, table, writes=writes_df, quarantine_folder=str(tmp_path / "aside")
        )
        return spark.read.parquet(table).orderBy("url").collect()

    broadcast_result = merge_and_collect("broadcast")
    settings(broadcast_limit_conf(320))
    with counting_shuffled_rows() as shuffle_counts:
        assert merge_and_collect("shuffled") == broadcast_result
    assert sum(shuffle_counts) < 1500
    hot_row = broadcast_result[1]
    assert (hot_row.pi, hot_row.pif, hot_row.tags, hot_row.counts) == (
        2995,
        2.0,
        [],
        {"a": 1},
    )
    assert hot_row.last_written_at == write(3002, "front", 9)["written_at"]
