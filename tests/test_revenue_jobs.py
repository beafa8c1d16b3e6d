"""Tests for the jobs that write revenue allocations and derived tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from pageledger.jobs.derived_tables import save_ledger, save_tag_index, save_tag_totals
from pageledger.jobs.revenue import (
    allocate_day,
    allocate_range,
    backfill,
    rebuild_range,
)
from pageledger.schemas import SchemaError
from pageledger.sources.campaigns import Campaign
from pageledger.sources.day_table import DayTable
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    collect_by_key,
    list_data_files,
    page,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
)
from tests.support.stops import stop_in_mid_write

CAMPAIGNS = [Campaign("ad", "t", 4000)]
ROWS = [
    page(
        "a",
        ["t", "t"],
        1,
        revs={"display": 0.5, "cp_ad": 9.0},
        rev=77.0,
        pic=5.0,
        counts={"comments": 1},
    ),
    page("b", ["t"], 3, revs={"cp_gone": 2.0}),
    page("c", None, 8, rev=1.0),
    page("a", ["t"], 5, NEXT_DAY, rev=3.0),
    page("a", ["t"], 5, THIRD_DAY, rev=4.0),
]
EXPECTED_REVENUES = [
    {"revs": {"display": 0.5, "cp_ad": 1000.0}, "rev": 1000.5},
    {"revs": {"cp_gone": 2.0, "cp_ad": 3000.0}, "rev": 3002.0},
    {"revs": {}, "rev": 0.0},
    {"revs": {"cp_ad": 4000.0}, "rev": 4000.0},
    {"revs": {"cp_ad": 4000.0}, "rev": 4000.0},
]
ALLOCATED_ROWS = [row | revenue for row, revenue in zip(ROWS, EXPECTED_REVENUES)]


@pytest.fixture
def table(tmp_path) -> str:
    return write_partitioned_table(tmp_path / "table", ROWS)


def test_allocate_day_updates_only_revenue_in_target_partition(spark, table):
    later_files = list_data_files(table) - list_data_files(f"{table}/date={DAY}")
    allocate_day(spark, table, day=DAY, campaigns=CAMPAIGNS)
    assert read_stored_rows(spark, table) == ALLOCATED_ROWS[:3] + ROWS[3:]
    assert later_files <= list_data_files(table)


def test_separate_output_table_gets_only_revenue_columns(spark, table, tmp_path):
    existing_rows = [
        page("a", ["old"], 50, revs={"old": 1.0}),
        page("only-here", rev=6.0),
    ]
    output_table = write_partitioned_table(tmp_path / "mirror", existing_rows)
    input_files = list_data_files(table)
    allocate_day(spark, table, output_table, day=DAY, campaigns=CAMPAIGNS)
    inserted_rows = [
        page(url, pi=None, pif=None, **revenue)
        for url, revenue in zip("bc", EXPECTED_REVENUES[1:])
    ]
    assert read_stored_rows(spark, output_table) == [
        existing_rows[0] | EXPECTED_REVENUES[0],
        *inserted_rows,
        existing_rows[1],
    ]
    assert list_data_files(table) == input_files


def test_allocate_range_writes_int64_micros_and_preserves_rev(spark, table):
    allocate_range(
        spark, table, f"{table}/", start=DAY, end=THIRD_DAY, campaigns=CAMPAIGNS
    )
    in_range_rows = [
        row | {"revs": revenue["revs"], "rev_micros": revenue["rev"] * 10**6}
        for row, revenue in zip(ROWS[:4], EXPECTED_REVENUES)
    ]
    assert read_stored_rows(spark, table) == [
        *in_range_rows,
        ROWS[4] | {"rev_micros": None},
    ]


def test_allocate_range_allows_missing_rev_and_reports_int32_overflow(spark, tmp_path):
    schema_ddl = "url string, date date, tags array<string>, revs map<string,double>, pif double, pi int"
    rows = [page("a", ["t"], 1), page("b", ["t"], 3)]
    options = {"start": DAY, "end": NEXT_DAY, "campaigns": CAMPAIGNS}
    table_without_rev = write_partitioned_table(
        tmp_path / "without", rows, StructType.fromDDL(schema_ddl)
    )
    allocate_range(spark, table_without_rev, **options)
    assert [
        row["rev_micros"] for row in read_stored_rows(spark, table_without_rev)
    ] == [10**9, 3 * 10**9]

    int32_table = DayTable(
        spark,
        write_partitioned_table(
            tmp_path / "narrow", rows, StructType.fromDDL(f"{schema_ddl}, rev int")
        ),
    )
    original_dtypes = int32_table.read().dtypes
    for _ in range(2):
        assert allocate_range(spark, int32_table, **options).collect() == [
            ("b", DAY, "rev", 3 * 10**9)
        ]
    assert (
        int32_table.read().dtypes,
        collect_by_key(int32_table.read().select("url", "rev")),
    ) == (original_dtypes, {"a": 10**9, "b": None})


def test_rebuild_range_clears_previous_allocations(spark, table):
    rebuild_range(
        spark, table, start=DAY, end=NEXT_DAY, campaigns=[Campaign("new", "t", 4)]
    )
    assert [(row["revs"], row["rev"]) for row in read_stored_rows(spark, table)] == [
        ({"display": 0.5, "cp_new": 1.0}, 1.5),
        ({"cp_new": 3.0}, 3.0),
        ({}, 0.0),
        (None, 3.0),
        (None, 4.0),
    ]


def test_resumed_backfill_skips_completed_days_and_retries_interrupted_day(
    spark, table, tmp_path
):
    def run_backfill() -> list:
        return backfill(
            spark,
            table,
            campaigns=CAMPAIGNS,
            progress_folder=str(tmp_path / "done"),
            days_per_step=1,
        )

    with stop_in_mid_write(table, after_writes=1):
        run_backfill()
    first_day_files = list_data_files(f"{table}/date={DAY}")
    assert run_backfill() == [NEXT_DAY, THIRD_DAY]
    assert read_stored_rows(spark, table) == ALLOCATED_ROWS
    assert list_data_files(f"{table}/date={DAY}") == first_day_files

    all_files = list_data_files(table)
    assert run_backfill() == []
    assert list_data_files(table) == all_files


def test_backfill_rejects_resume_with_different_campaigns(spark, table, tmp_path):
    checkpoint_dir = str(tmp_path / "done")
    assert backfill(
        spark,
        table,
        campaigns=CAMPAIGNS,
        progress_folder=checkpoint_dir,
        stop_before=NEXT_DAY,
    ) == [DAY]
    with pytest.raises(ValueError, match="another campaign list"):
        backfill(
            spark,
            table,
            campaigns=[Campaign("ad", "t", 4001)],
            progress_folder=checkpoint_dir,
        )
    assert read_stored_rows(spark, table) == ALLOCATED_ROWS[:3] + ROWS[3:]


def test_invalid_input_schema_is_rejected_before_writing(spark, tmp_path):
    schema = StructType.fromDDL("url string, date date, tags string, pi int")
    table = write_partitioned_table(
        tmp_path / "table", [{"url": "a", "date": DAY, "tags": "t", "pi": 1}], schema
    )
    output_dir = tmp_path / "output"
    with pytest.raises(
        SchemaError, match="tags is string, not array<string>; revs .* is missing"
    ):
        allocate_day(spark, table, str(output_dir), day=DAY, campaigns=CAMPAIGNS)
    with pytest.raises(SchemaError, match="pif .* is missing"):
        save_tag_totals(spark, table, str(output_dir), start=DAY)
    assert not output_dir.exists()


def test_allocate_day_rejects_in_place_update_of_unpartitioned_file(spark, tmp_path):
    with pytest.raises(ValueError, match="copy it to a new table first"):
        allocate_day(
            spark,
            write_parquet_file(tmp_path / "plain.parquet", ROWS),
            day=DAY,
            campaigns=CAMPAIGNS,
        )


def test_allocate_day_rejects_output_path_inside_input(spark, table):
    with pytest.raises(ValueError, match="inside the other"):
        allocate_day(spark, table, f"{table}/output", day=DAY, campaigns=CAMPAIGNS)


def test_save_tag_totals_overwrites_only_target_partition(spark, table, tmp_path):
    totals_table = str(tmp_path / "totals")
    save_tag_totals(spark, table, totals_table, start=DAY, end=THIRD_DAY)
    save_tag_totals(
        spark,
        write_partitioned_table(tmp_path / "corrected", [page("a", ["t", "u"], 2)]),
        totals_table,
        start=DAY,
    )
    actual = collect_by_key(
        DayTable(spark, totals_table).read().select("date", "tag", "pi"), 2
    )
    assert actual == {(DAY, "t"): 2, (DAY, "u"): 2, (NEXT_DAY, "t"): 5}


@pytest.mark.parametrize(
    ("job", "options"), [(save_ledger, {"campaigns": CAMPAIGNS}), (save_tag_index, {})]
)
def test_rerun_overwrites_entire_derived_table(spark, table, tmp_path, job, options):
    output_table = str(tmp_path / "output")
    job(spark, table, output_table, **options)
    job(
        spark,
        write_parquet_file(tmp_path / "smaller.parquet", [page("z", ["t"])]),
        output_table,
        **options,
    )
    assert [
        (row["url"], row["date"]) for row in read_stored_rows(spark, output_table)
    ] == [("z", DAY)]


def test_tag_index_files_are_sorted_by_tag(spark, odd_dir, tmp_path):
    save_tag_index(spark, f"{odd_dir}/url_day.parquet", str(tmp_path))
    tags_per_file = [
        pq.ParquetFile(file).read(["tag"])["tag"].to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert tags_per_file
    assert all(tags == sorted(tags) for tags in tags_per_file)


def test_derived_table_does_not_overwrite_page_day_table(spark, table, tmp_path):
    other_table = write_partitioned_table(tmp_path / "other", ROWS)
    with pytest.raises(ValueError, match="into its input"):
        save_tag_totals(spark, table, table, start=DAY)
    with pytest.raises(SchemaError):
        save_tag_totals(spark, table, other_table, start=DAY)
    assert (
        read_stored_rows(spark, table) == read_stored_rows(spark, other_table) == ROWS
    )
