"""Test the copy, ingest, correction and repair jobs for page-day tables. The malformed lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from pageledger.jobs import ingest, repairs
from pageledger.jobs.copy import copy_table
from pageledger.schemas import (
    COLUMN_WRITE,
    PAGE_DAY,
    PAGE_DAY_WITH_MICROS,
    SHARE_RESPONSE,
    SchemaError,
    page_day_schema,
)
from pageledger.sources.campaigns import Campaign
from pageledger.sources.day_table import DayTable
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    answer,
    collect_by_key,
    list_data_files,
    make_df,
    page,
    make_response,
    collect_rows,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
    make_df_from_tuples,
    write,
)


def test_copy_preserves_values_and_extra_columns_across_formats(
    spark, odd_rows, tmp_path
):
    rows = [row | {"note": [index]} for index, row in enumerate(odd_rows["url_day"])]
    schema = StructType([*PAGE_DAY, *StructType.fromDDL("note array<int>")])
    orc_table = DayTable(spark, str(tmp_path / "orc"), "orc")
    round_trip_table = str(tmp_path / "back")
    copy_table(
        spark, write_parquet_file(tmp_path / "plain.parquet", rows, schema), orc_table
    )
    copy_table(spark, orc_table, round_trip_table)
    assert read_stored_rows(spark, round_trip_table) == sorted(
        rows, key=lambda row: (row["date"], row["url"])
    )


def test_copy_upserts_rows_including_nulls_and_preserves_unmatched_rows(
    spark, tmp_path
):
    source_rows = [page("a", pi=None), page("b")]
    target_rows = [page("a", ["t"], 9, rev=1.0), page("c"), page("a", date=NEXT_DAY)]
    target = write_partitioned_table(tmp_path / "target", target_rows)
    copy_table(spark, write_partitioned_table(tmp_path / "source", source_rows), target)
    assert read_stored_rows(spark, target) == source_rows + target_rows[1:]


def test_copy_clears_stale_values_in_target_only_columns(spark, tmp_path):
    target_rows = [page(url, revs={"x": 100.0}, rev_micros=10**8) for url in "ab"]
    target = write_partitioned_table(
        tmp_path / "target", target_rows, PAGE_DAY_WITH_MICROS
    )
    source_row = page("a", revs={"x": 1.0})
    copy_table(
        spark, write_partitioned_table(tmp_path / "source", [source_row]), target
    )
    assert read_stored_rows(spark, target) == [
        source_row | {"rev_micros": None},
        target_rows[1],
    ]


def test_copy_to_same_table_is_noop(spark, tmp_path):
    table = write_partitioned_table(tmp_path / "table", [page("a")])
    files_before = list_data_files(table)
    for target in (None, table, f"file:{table}/../table/"):
        copy_table(spark, table, target)
    assert list_data_files(table) == files_before


def test_copy_rejects_target_with_missing_column(spark, tmp_path):
    target = write_partitioned_table(
        tmp_path / "target", [page("a")], page_day_schema("pi")
    )
    with pytest.raises(SchemaError, match="tags .* is missing"):
        copy_table(
            spark, write_partitioned_table(tmp_path / "source", [page("b")]), target
        )
    assert read_stored_rows(spark, target) == [{"url": "a", "date": DAY, "pi": 1}]


def test_load_dump_is_idempotent(spark, tmp_path):
    lines = [
        '{"url":"a","date":"2015-10-08","pi":1}',
        '{"url":"a","date":"2015-10-08","pif":2}',
        "oops",
        None,
    ]
    dump_df = make_df_from_tuples(
        spark, enumerate(lines), "line_no bigint, line string"
    )
    table = str(tmp_path / "table")
    quarantine_dir = str(tmp_path / "aside")
    for _ in range(2):
        ingest.load_dump(spark, dump_df, table, quarantine_folder=quarantine_dir)
    assert collect_rows(DayTable(spark, table).read(needs=PAGE_DAY)) == [
        page("a", pi=None, pif=2.0)
    ]
    quarantined_df = spark.read.parquet(quarantine_dir).select(
        "line_no", "line", "status"
    )
    assert collect_by_key(quarantined_df) == {
        2: ("oops", "malformed"),
        3: (None, "malformed"),
    }


def test_write_log_applies_latest_write_per_cell_and_quarantines_null_keys(
    spark, tmp_path
):
    rows = [
        page("a", ["t"], 1, counts={"comments": 1}, rev=2.0),
        page("a", date=NEXT_DAY),
    ]
    writes = [
        write(5, "a", 1, pi=50, pif=0.5),
        write(2, "a", 2, pi=20),
        write(3, "a", 2, pi=30, tags=[]),
        write(4, "new"),
        write(6, None, pi=1),
        write(7, "a", date=None, pi=1),
    ]
    table = write_partitioned_table(tmp_path / "table", rows)
    quarantine_dir = str(tmp_path / "aside")
    next_day_files = list_data_files(f"{table}/date={NEXT_DAY}")
    ingest.apply_write_log(
        spark,
        table,
        writes=make_df(spark, writes * 2, COLUMN_WRITE),
        quarantine_folder=quarantine_dir,
    )
    corrected_row = rows[0] | {"pi": 30, "pif": 0.5, "tags": []}
    assert read_stored_rows(spark, table) == [
        corrected_row,
        page("new", pi=None, pif=None),
        rows[1],
    ]
    assert next_day_files <= list_data_files(table)
    assert sorted(
        row.write_id for row in spark.read.parquet(quarantine_dir).collect()
    ) == [6, 7]


@pytest.mark.parametrize("newer_first", [True, False])
@pytest.mark.parametrize("second_job", ["apply", "close"])
def test_latest_write_wins_regardless_of_log_order(
    spark, tmp_path, newer_first, second_job
):
    logs = [[write(1, "a", 1, pi=100, pif=0.5)], [write(2, "a", 2, pi=200)]]
    first_log_df, second_log_df = (
        make_df(spark, log, COLUMN_WRITE)
        for log in (logs[::-1] if newer_first else logs)
    )
    table = write_partitioned_table(tmp_path / "table", [page("a")])
    quarantine_dir = str(tmp_path / "aside")
    ingest.apply_write_log(
        spark, table, writes=first_log_df, quarantine_folder=quarantine_dir
    )
    if second_job == "apply":
        ingest.apply_write_log(
            spark, table, writes=second_log_df, quarantine_folder=quarantine_dir
        )
    else:
        ingest.close_day(
            spark,
            table,
            day=DAY,
            writes=second_log_df,
            responses=make_df(spark, [], SHARE_RESPONSE),
            campaigns=[],
        )
    assert [(row["pi"], row["pif"]) for row in read_stored_rows(spark, table)] == [
        (200, 0.5)
    ]


def test_close_day_stages_use_output_of_previous_stage(spark, tmp_path):
    rows = [page("a", ["t"], 1), page("a", date=NEXT_DAY)]
    table = write_partitioned_table(tmp_path / "table", rows)
    writes = [
        write(1, "new", pi=3, pif=1.0, tags=["t"], counts={"gp_shares": 1}),
        write(2, "a", date=NEXT_DAY, pi=9),
    ]
    ingest.close_day(
        spark,
        table,
        day=DAY,
        writes=make_df(spark, writes, COLUMN_WRITE),
        responses=make_df(spark, [make_response(1, "new", answer(8))], SHARE_RESPONSE),
        campaigns=[Campaign("ad", "t", 100), Campaign("shared", "gpenriched:v3", 1)],
    )
    assert read_stored_rows(spark, table) == [
        rows[0] | {"revs": {"cp_ad": 25.0}, "rev": 25.0},
        page(
            "new",
            ["t", "gpenriched:v3"],
            3,
            counts={"gp_shares": 8},
            revs={"cp_ad": 75, "cp_shared": 1},
            rev=76,
        ),
        rows[1],
    ]


def test_repair_updates_only_incorrect_revenue_sums(spark, tmp_path):
    revs = {"display": 2.0, "refund": -0.5, "absent": None}
    rev_by_url = {
        "close": 1.5000004,
        "micros": 1_500_000.0,
        "missing": None,
        "outdated": 1.0,
    }
    rows = [page(url, revs=revs, rev=rev) for url, rev in rev_by_url.items()] + [
        page("a", date=NEXT_DAY, rev=0.0)
    ]
    table = write_partitioned_table(tmp_path / "table", rows)
    next_day_files = list_data_files(f"{table}/date={NEXT_DAY}")
    report_df = repairs.repair_revenue_sums(spark, table)
    assert collect_by_key(report_df.select("url", "reason")) == {
        url: url for url in ("micros", "missing", "outdated")
    }
    assert read_stored_rows(spark, table) == [
        rows[0],
        *[row | {"rev": 1.5} for row in rows[1:4]],
        rows[4],
    ]
    assert next_day_files <= list_data_files(table)
    assert repairs.repair_revenue_sums(spark, table).isEmpty()


def test_refresh_updates_only_incorrect_effective_impressions(spark, tmp_path):
    rows = [
        page("a", pi=2, pic=2.0000004),
        page("b", pi=None, pic=3.0),
        page("c", pi=-1),
    ]
    table = write_partitioned_table(tmp_path / "table", rows)
    report_df = repairs.refresh_effective_impressions(spark, table)
    assert collect_by_key(report_df.select("url", "old_pic", "pic")) == {
        "b": (3, 0),
        "c": (None, -1),
    }
    assert read_stored_rows(spark, table) == [
        rows[0],
        rows[1] | {"pic": 0},
        rows[2] | {"pic": -1},
    ]
    assert repairs.refresh_effective_impressions(spark, table).isEmpty()


def test_purge_updates_only_rows_with_withdrawn_campaigns(spark, tmp_path, either_plan):
    retained_revs = {"cp_ad": 1.0, "cpm_house": 2.0}
    rows = [
        page("a", revs=retained_revs | {"cp_Ad": 4.0, "cp_": 8.0}),
        page("b", revs=retained_revs, rev=99.0),
        page("c"),
    ]
    table = write_partitioned_table(tmp_path / "table", rows)
    campaigns = [Campaign("ad", "t", 1)]
    report_df = repairs.purge_withdrawn_campaigns(spark, table, campaigns=campaigns)
    assert report_df.collect() == [("a", DAY, 2, 12.0, 2, 3.0)]
    assert read_stored_rows(spark, table) == [
        rows[0] | {"revs": retained_revs, "rev": 3.0},
        *rows[1:],
    ]
    assert repairs.purge_withdrawn_campaigns(
        spark, table, campaigns=campaigns
    ).isEmpty()
