"""Tests for archiving old page-days and merging URL variants."""

from __future__ import annotations

import pytest

from pageledger.jobs.consolidation import archive_days, merge_twins, read_redirects
from pageledger.sources.day_table import DayTable
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    collect_by_key,
    list_data_files,
    date_at,
    make_df,
    page,
    collect_rows,
    write_partitioned_table,
    read_stored_rows,
)
from tests.support.stops import stop_in_mid_write

MONDAY, NEXT_MONDAY = date_at(-3), date_at(4)
HISTORY = [
    page(
        "a",
        ["t", None],
        2,
        MONDAY,
        pif=0.5,
        revs={"x": 1.0},
        counts={"comments": 9, "likes": 1},
    ),
    page(
        "a",
        ["u", "t"],
        2**31 - 1,
        DAY,
        revs={"x": 2.0, "y": 4.0},
        counts={"comments": 3, "likes": None},
    ),
    page("a", None, None, NEXT_MONDAY),
    page("a", ["stays"], 1, date_at(5)),
]
EXPECTED_WEEKS = [
    (
        MONDAY,
        2,
        2**31 + 1,
        2.0**31,
        ["t", "u"],
        {"x": 3.0, "y": 4.0},
        {"comments": 3, "likes": 1},
    ),
    (NEXT_MONDAY, 1, 0, 0.0, [], {}, {}),
]


def read_archived_weeks(spark, archive: str) -> list[tuple]:
    archive_df = (
        DayTable(spark, archive)
        .read()
        .select("date", "days", "pi", "impressions", "tags", "revs", "counts")
    )
    return archive_df.orderBy("date").collect()


@pytest.mark.parametrize("stopped", ["archive", "table"])
def test_incremental_archive_counts_each_day_once_after_crash(spark, tmp_path, stopped):
    table = write_partitioned_table(tmp_path / "table", HISTORY)
    archive = str(tmp_path / "archive")
    retained_files = list_data_files(f"{table}/date={date_at(5)}")
    archive_days(spark, table, archive, cut_off=DAY)
    with stop_in_mid_write(str(tmp_path / stopped)):
        archive_days(spark, table, archive, cut_off=date_at(5))
    for _ in range(2):
        archive_days(spark, table, archive, cut_off=date_at(5))
    assert (read_archived_weeks(spark, archive), read_stored_rows(spark, table)) == (
        EXPECTED_WEEKS,
        HISTORY[3:],
    )
    assert retained_files <= list_data_files(table)


def test_archives_late_rows_and_retains_rows_updated_after_archiving(spark, tmp_path):
    table = write_partitioned_table(tmp_path / "table", HISTORY[1:3])
    archive = str(tmp_path / "archive")
    archive_days(spark, table, archive, cut_off=date_at(5))
    updated_row = HISTORY[1] | {"pi": 7}
    DayTable(spark, table).upsert(make_df(spark, [HISTORY[0], updated_row, HISTORY[2]]))
    archive_days(spark, table, archive, cut_off=date_at(5))
    assert (read_archived_weeks(spark, archive), read_stored_rows(spark, table)) == (
        EXPECTED_WEEKS,
        [updated_row],
    )


def test_merges_url_variants_into_url_with_most_impressions(
    spark, tmp_path, either_plan
):
    canonical_url, variant_urls = "https://a.example/Page?q", [
        " HTTP://A.Example/Page?q#top",
        "a.example/Page?q",
    ]
    unrelated_rows = [
        page("https://a.example/page?q", pi=None, rev=9.0),
        page("https://a.example/Page?q #"),
    ]
    rows = [
        page(canonical_url, ["t"], 3, revs={"x": 1.0}, counts={"likes": 2}),
        page(
            variant_urls[0],
            ["u", "t"],
            1,
            pif=5.0,
            revs={"x": 2.0, "y": 4.0, "z": None},
            counts={"likes": 7},
        ),
        page(variant_urls[1], None, None, NEXT_DAY),
    ]
    table = write_partitioned_table(tmp_path / "table", rows + unrelated_rows)
    redirects_dir = str(tmp_path / "redirects")
    merged_rows = [
        page(
            canonical_url,
            ["t", "u"],
            4,
            pif=2.0,
            pic=8.0,
            revs={"x": 3.0, "y": 4.0},
            rev=7.0,
            counts={"likes": 7},
        ),
        page(
            canonical_url,
            [],
            0,
            NEXT_DAY,
            pif=0.0,
            pic=0.0,
            revs={},
            rev=0.0,
            counts={},
        ),
    ]
    for _ in range(2):
        merge_twins(spark, table, redirect_folder=redirects_dir)
        assert read_stored_rows(spark, table) == collect_rows(
            make_df(spark, merged_rows + unrelated_rows), "date", "url"
        )
        assert collect_by_key(read_redirects(spark, redirects_dir)) == dict.fromkeys(
            variant_urls, canonical_url
        )


def test_redirects_update_when_canonical_url_changes(spark, tmp_path):
    table, redirects_dir = write_partitioned_table(
        tmp_path / "table", [page("a#1"), page("a#2")]
    ), str(tmp_path / "redirects")
    merge_twins(spark, table, redirect_folder=redirects_dir)
    write_partitioned_table(tmp_path / "table", [page("a", pi=9, date=NEXT_DAY)])
    merge_twins(spark, table, redirect_folder=redirects_dir)
    assert collect_by_key(read_redirects(spark, redirects_dir)) == {
        "a#1": "a",
        "a#2": "a",
    }


def test_impression_overflow_raises_before_any_write(spark, tmp_path):
    table = write_partitioned_table(
        tmp_path / "table", [page("a", pi=2**31 - 1), page("a#top")]
    )
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="make it bigint"):
        merge_twins(spark, table, redirect_folder=str(tmp_path / "redirects"))
    assert list_data_files(tmp_path) == files_before
