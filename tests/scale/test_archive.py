"""Archiving shuffles each page-day row only once."""

from __future__ import annotations

from pageledger.jobs.consolidation import archive_days
from pageledger.sources.day_table import DayTable
from tests.support.builders import (
    collect_by_key,
    date_at,
    page,
    write_partitioned_table,
    read_stored_rows,
)
from tests.support.effort import broadcast_limit_conf, counting_shuffled_rows


def test_extending_archived_week_shuffles_existing_and_new_rows_once(
    spark, settings, tmp_path
):
    settings(broadcast_limit_conf(2000))
    table = write_partitioned_table(
        tmp_path / "table",
        [page(f"u{n}", ["t"], n, date_at(d)) for n in range(300) for d in range(3)],
    )
    archive_path = str(tmp_path / "archive")
    archive_days(spark, table, archive_path, cut_off=date_at(1))
    with counting_shuffled_rows() as shuffle_counts:
        archive_days(spark, table, archive_path, cut_off=date_at(3))
    weekly_df = DayTable(spark, archive_path).read().select("url", "days", "pi")
    assert collect_by_key(weekly_df) == {f"u{n}": (3, 3 * n) for n in range(300)}
    assert read_stored_rows(spark, table) == []
    assert sum(shuffle_counts) < 1.1 * (300 + 600)
