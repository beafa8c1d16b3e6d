"""Tests for file-backed tables: upserts, schema evolution and recovery from interrupted rewrites."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pageledger.folders import Folder
from pageledger.jobs.ingest import load_dump
from pageledger.schemas import PAGE_DAY, SchemaError
from pageledger.sources.day_table import (
    ROWS_PER_ROW_GROUP,
    DayTable,
    UnfinishedWriteError,
)
from pageledger.sources.quarantine import Quarantine
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    collect_by_key,
    list_data_files,
    make_df,
    page,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
    make_df_from_tuples,
)
from tests.support.stops import SimulatedCrash, stop_in_mid_write

ROWS = [
    page("a", ["t"], 1, rev=1.0),
    page("b", [], 2, rev=2.0),
    page("a", None, 3, NEXT_DAY, rev=3.0),
]
# Staging directory that holds a committed task's output until the job commits.
KILLED_TASK_DIR = "_temporary/0/task_201510081200_0001_m_000000"


@pytest.fixture
def path(tmp_path) -> str:
    return write_partitioned_table(tmp_path / "table", ROWS)


def test_upsert_writes_only_given_columns_and_partitions(spark, path):
    untouched_files = list_data_files(f"{path}/date={NEXT_DAY}")
    updates = [("a", DAY, None), ("new", DAY, 5.0), ("a", THIRD_DAY, 6.0)]
    DayTable(spark, path).upsert(
        make_df_from_tuples(spark, updates, "url string, date date, rev double")
    )
    assert read_stored_rows(spark, path) == [
        ROWS[0] | {"rev": None},
        ROWS[1],
        page("new", pi=None, pif=None, rev=5.0),
        ROWS[2],
        page("a", pi=None, date=THIRD_DAY, pif=None, rev=6.0),
    ]
    assert list_data_files(f"{path}/date={NEXT_DAY}") == untouched_files
    assert not list_data_files(f"{path}/_pending")


def test_upsert_leaves_new_column_null_in_other_rows(spark, path):
    table = DayTable(spark, path)
    table.upsert(
        make_df_from_tuples(
            spark, [("a", DAY, 7)], "url string, date date, extra bigint"
        )
    )
    actual = collect_by_key(table.read().select("url", "date", "extra"), 2)
    assert actual == {("a", DAY): 7, ("b", DAY): None, ("a", NEXT_DAY): None}


def test_upsert_rejects_column_type_mismatch(spark, path):
    files_before = list_data_files(path)
    with pytest.raises(SchemaError, match="rev is double, not bigint"):
        DayTable(spark, path).upsert(
            make_df_from_tuples(
                spark, [("a", THIRD_DAY, 7)], "url string, date date, rev bigint"
            )
        )
    assert list_data_files(path) == files_before


def test_upsert_rejects_null_date(spark, path):
    with pytest.raises(ValueError, match="without a date"):
        DayTable(spark, path).upsert(make_df(spark, [page("a", date=None)]))


def test_read_lists_only_requested_partitions(spark, path):
    table = DayTable(spark, path)
    assert [
        file.split("/")[-2] for file in table.read([NEXT_DAY, THIRD_DAY]).inputFiles()
    ] == [f"date={NEXT_DAY}"]
    assert table.read([THIRD_DAY], PAGE_DAY).isEmpty()


def test_large_file_is_split_into_row_groups(spark, tmp_path):
    df = spark.range(0, 2 * ROWS_PER_ROW_GROUP + 1, numPartitions=1).withColumn(
        "date", F.lit(DAY)
    )
    DayTable(spark, str(tmp_path)).replace_days(df)
    [file] = list_data_files(tmp_path)
    assert pq.read_metadata(file).num_row_groups == 3


def test_interrupted_write_blocks_partition_reads_until_next_writer_recovers(
    spark, path
):
    table = DayTable(spark, path)
    with stop_in_mid_write(path):
        table.rewrite_days(table.read([DAY]).withColumn("pi", F.col("pi") + 10))
    for days in (None, [DAY]):
        with pytest.raises(UnfinishedWriteError):
            table.read(days)
    assert table.read([NEXT_DAY]).count() == 1
    table.open_for_writing()
    assert [row["pi"] for row in read_stored_rows(spark, path)] == [11, 12, 3]

    table.upsert(make_df(spark, [page("a", pi=99)]))
    table.open_for_writing()
    assert [row["pi"] for row in read_stored_rows(spark, path)] == [
        99,
        12,
        3,
    ], "the old rewrite must not be copied in again"


@pytest.fixture
def large_day(spark, tmp_path) -> DayTable:
    """Return a single-partition table of 1,000 rows whose session rewrites it into ten files."""
    table = DayTable(
        spark.newSession(),
        write_partitioned_table(
            tmp_path / "large", [page(f"u{n}") for n in range(1000)]
        ),
    )
    table.spark.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    return table


def test_rewrite_reencodes_only_one_file_per_partition(large_day):
    original_save = DayTable._save
    saved_row_counts = []

    def count_and_save(self, df, mode):
        saved_row_counts.append(df.count())
        original_save(self, df, mode)

    with mock.patch.object(DayTable, "_save", count_and_save):
        large_day.rewrite_days(large_day.read().withColumn("pi", F.col("pi") + 1))
    assert saved_row_counts == [1000, 100]
    assert large_day.read().agg(F.count_distinct("url"), F.sum("pi")).collect() == [
        (1000, 2000)
    ]


def test_crash_during_file_moves_does_not_lose_or_duplicate_rows(large_day):
    original_move = Folder.move_to
    allowed_moves = iter(range(4))

    def move_or_crash(self, target):
        if next(allowed_moves, None) is None:
            raise SimulatedCrash
        original_move(self, target)

    with mock.patch.object(Folder, "move_to", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        large_day.rewrite_days(large_day.read().withColumn("pi", F.col("pi") + 1))
    with pytest.raises(UnfinishedWriteError):
        large_day.read()
    assert large_day.open_for_writing().read().agg(
        F.count_distinct("url"), F.sum("pi")
    ).collect() == [(1000, 2000)]


def test_date_in_gregorian_cutover_gap_is_preserved_across_loads(spark, tmp_path):
    rows = [page(url, date=dt.date(1582, 10, 10)) for url in "ab"]
    table = str(tmp_path / "table")
    for row in rows:
        line = f'{{"url":"{row["url"]}","date":"1582-10-10","pi":1,"pif":1}}'
        dump_df = make_df_from_tuples(spark, [(1, line)], "line_no bigint, line string")
        load_dump(spark, dump_df, table, quarantine_folder=f"{table}-aside")
    assert read_stored_rows(spark, table) == rows


def test_failed_computation_leaves_table_unchanged(spark, path):
    table = DayTable(spark, path)
    files_before = list_data_files(path)
    failing_expr = F.when(F.col("pi") < 3, 0).otherwise(F.raise_error("no good"))
    with pytest.raises(PySparkException, match="no good"):
        table.rewrite_days(table.read().withColumn("pi", failing_expr))
    assert read_stored_rows(spark, path) == ROWS
    assert files_before <= list_data_files(path)


def test_append_ignores_staged_output_of_killed_job(spark, path):
    new_row = page("new", date=THIRD_DAY)
    write_partitioned_table(Path(path, KILLED_TASK_DIR), [new_row])
    DayTable(spark, path).append(make_df(spark, [new_row]))
    assert read_stored_rows(spark, path) == [*ROWS, new_row]


def test_replace_days_with_empty_input_clears_partition(spark, path):
    DayTable(spark, path).replace_days(make_df(spark, []), [DAY])
    assert read_stored_rows(spark, path) == ROWS[2:]


def test_empty_table_preserves_schema(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "new"))
    table.replace_days(make_df(spark, []))
    assert table.read(needs=PAGE_DAY).isEmpty()
    assert table.days() == []
    table.upsert(make_df(spark, ROWS))
    assert read_stored_rows(spark, table.folder.uri) == ROWS


def test_create_if_missing_recovers_from_interrupted_creation(spark, tmp_path):
    (tmp_path / "date=__HIVE_DEFAULT_PARTITION__" / KILLED_TASK_DIR).mkdir(parents=True)
    table = DayTable(spark, str(tmp_path))
    table.create_if_missing(PAGE_DAY)
    assert table.read(needs=PAGE_DAY).isEmpty()


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not partitioned by date"):
        DayTable(spark, str(tmp_path)).replace_days(make_df(spark, ROWS))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_quarantine_deduplicates_records(spark, tmp_path):
    quarantine_dir = str(tmp_path / "aside")
    quarantine = Quarantine(
        spark, quarantine_dir, beside=Folder(spark, str(tmp_path / "table"))
    )
    for records in ([], [(1, None), (1, None), (2, "x")], [(2, "x"), (2, "y")], []):
        quarantine.add(make_df_from_tuples(spark, records, "id int, text string"))
    quarantined_df = (
        spark.read.parquet(quarantine_dir).select("id", "text").orderBy("id", "text")
    )
    assert quarantined_df.collect() == [(1, None), (2, "x"), (2, "y")]


def test_quarantine_ignores_staged_output_of_killed_job(spark, path, tmp_path):
    quarantine_dir = tmp_path / "aside"
    write_parquet_file(quarantine_dir / KILLED_TASK_DIR / "left.parquet", ROWS)
    Quarantine(spark, str(quarantine_dir), beside=Folder(spark, path)).add(
        make_df(spark, ROWS)
    )
    assert spark.read.parquet(str(quarantine_dir)).count() == len(ROWS)


def test_quarantine_rejects_path_inside_table(spark, path):
    with pytest.raises(ValueError, match="apart"):
        Quarantine(spark, f"{path}/aside", beside=Folder(spark, path))
