"""Test each stream on three micro-batches with late and duplicate rows, a mid-write failure and a batch replay."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pageledger.schemas import COLUMN_WRITE, PAGE_DAY, SHARE_REQUEST, SHARE_RESPONSE
from pageledger.sources.campaigns import Campaign
from pageledger.sources.day_table import DayTable
from pageledger.streaming import page_days, service_health
from pageledger.streaming.batches import (
    for_each_batch,
    read_parquet_stream,
    replay_as_stream,
)
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    answer,
    timestamp_at,
    collect_by_key,
    list_data_files,
    date_at,
    make_df,
    page,
    make_request,
    make_response,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
    write,
)
from tests.support.stops import delete_last_commit, stop_in_mid_write

SECONDS_PER_MINUTE = 60
MIDNIGHT = 12 * 3600


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def run_roughly(spark, tmp_path, table):
    """Return a runner that streams into ``table``, interrupting the second batch mid-write and later replaying it."""
    checkpoint = str(tmp_path / "checkpoint")

    def run_with_failures(
        start_query: Callable[..., StreamingQuery],
        *inputs: tuple[StructType, list[list[dict]]],
        **options,
    ) -> None:
        source_dirs = [tmp_path / f"arrivals-{index}" for index in range(len(inputs))]

        def write_input_batch(batch_index: int) -> None:
            for source_dir, (schema, batches) in zip(source_dirs, inputs):
                file = write_parquet_file(
                    source_dir / f"{batch_index}.parquet", batches[batch_index], schema
                )
                os.utime(file, (1000 + batch_index, 1000 + batch_index))

        def process_available() -> None:
            stream_dfs = [
                read_parquet_stream(spark, str(source_dir), schema, 1)
                for source_dir, (schema, _) in zip(source_dirs, inputs)
            ]
            start_query(
                *stream_dfs, table, checkpoint=checkpoint, **options
            ).awaitTermination()

        write_input_batch(0)
        write_input_batch(1)
        with stop_in_mid_write(table, after_writes=1):
            process_available()
        process_available()
        delete_last_commit(checkpoint)
        write_input_batch(2)
        process_available()

    return run_with_failures


def test_tag_totals_count_each_row_exactly_once(spark, table, run_roughly):
    batches = [
        [page("a", ["t", "u"], 1), page("a", ["t"], 8, NEXT_DAY)],
        [page("b", ["t"], 2), page("c", None, 9)],
        [page("d", ["t"], 4)],
    ]
    run_roughly(page_days.keep_tag_totals, (PAGE_DAY, batches))
    assert collect_by_key(
        DayTable(spark, table).read().select("date", "tag", "total", "pages"), 2
    ) == {
        (DAY, "t"): (7, 3),
        (DAY, "u"): (1, 1),
        (DAY, "invalid"): (1, 1),
        (NEXT_DAY, "t"): (8, 1),
    }


def test_out_of_order_write_updates_only_older_cells(
    spark, table, run_roughly, tmp_path
):
    batches = [
        [write(5, "a", 10, pi=10), write(1, "a", 1, pif=1.0), write(6, "b")],
        [write(2, "a", 5, pi=5, pif=5.0, tags=["t"]), write(7, None, pi=1)],
        [
            write(4, "a", 10, pi=4, tags=[]),
            write(1, "a", 1, pif=1.0),
            write(7, None, pi=1),
        ],
    ]
    quarantine_dir = str(tmp_path / "aside")
    run_roughly(
        page_days.keep_applying_writes,
        (COLUMN_WRITE, batches),
        quarantine_folder=quarantine_dir,
    )
    result_df = DayTable(spark, table).read([DAY], needs=PAGE_DAY)
    assert collect_by_key(
        result_df.select("url", "pi", "pif", "tags", "counts", "last_written_at")
    ) == {
        "a": (10, 5.0, [], None, timestamp_at(10)),
        "b": (None, None, None, None, timestamp_at(0)),
    }
    assert [row.write_id for row in spark.read.parquet(quarantine_dir).collect()] == [7]


def test_correction_reallocates_revenue_for_all_pages_on_same_day(
    spark, table, run_roughly, tmp_path
):
    rows = [
        page("a", ["t"], revs={"display": 1.0, "cp_gone": 5.0}),
        page("b", ["t"]),
        page("a", ["t"], date=NEXT_DAY),
    ]
    write_partitioned_table(tmp_path / "table", rows)
    batches = [
        [write(1, "new", 1, pi=2, pif=1.0, tags=["t"])],
        [write(2, "b", 5, tags=[]), write(3, "new", 5, pi=3)],
        [write(4, "b", 2, tags=["t"])],
    ]
    run_roughly(
        page_days.keep_revenue_current,
        (COLUMN_WRITE, batches),
        campaigns=[Campaign("ad", "t", 100)],
    )
    assert [
        (row["url"], row["revs"], row["rev"]) for row in read_stored_rows(spark, table)
    ] == [
        ("a", {"display": 1.0, "cp_ad": 25.0}, 26.0),
        ("b", {}, 0.0),
        ("new", {"cp_ad": 75.0}, 75.0),
        ("a", {"cp_ad": 100.0}, 100.0),
    ]


def test_enrichment_applies_latest_count_to_latest_row(
    spark, table, run_roughly, tmp_path
):
    rows = [
        page("a"),
        page("b", ["t"]),
        page("c"),
        page("a", date=NEXT_DAY, counts={"comments": 2}),
    ]
    write_partitioned_table(tmp_path / "table", rows)
    batches = [
        [make_response(1, "a", answer(10), 10), make_response(2, "c", "[]")],
        [
            make_response(3, "a", answer(20), 20),
            make_response(4, "b", answer(7)),
            make_response(5, "unknown", answer(1)),
        ],
        [
            make_response(6, "a", answer(15), 15),
            make_response(7, "b", answer(8), 30, status=500),
        ],
    ]
    applied_table = DayTable(spark, str(tmp_path / "applied"))
    run_roughly(
        page_days.keep_enriching, (SHARE_RESPONSE, batches), applied_table=applied_table
    )
    assert read_stored_rows(spark, table) == [
        rows[0],
        rows[1] | {"tags": ["t", "gpenriched:v3"], "counts": {"gp_shares": 7}},
        rows[2],
        rows[3]
        | {"tags": ["gpenriched:v3"], "counts": {"comments": 2, "gp_shares": 20}},
    ]
    assert collect_by_key(
        page_days.read_applied_responses(applied_table.read()), 2
    ) == {("a", NEXT_DAY): 3, ("b", DAY): 4}


def test_call_timeouts_depend_only_on_event_time(spark, table, run_roughly):
    requests = [
        [make_request(1, "a"), make_request(2, "b", MIDNIGHT - 4)],
        [make_request(3, "c")],
        [make_request(4, "d"), make_request(5, "e")],
    ]
    responses = [
        [
            make_response(4, "d", None, 0.0019, status=None),
            make_response(9, "no call", "[]"),
        ],
        [make_response(1, "a", "[]", 10), make_response(3, "c", "[]", 10.001)],
        [
            make_response(2, "b", "[]", MIDNIGHT + 3, status=500),
            make_response(1, "a", "[]", 10),
        ],
    ]
    run_roughly(
        service_health.keep_call_verdicts,
        (SHARE_REQUEST, requests),
        (SHARE_RESPONSE, responses),
    )
    assert collect_by_key(
        DayTable(spark, table)
        .read()
        .select("request_id", "timed_out", "latency_ms", "http_status")
    ) == {
        1: (False, 10_000, 200),
        2: (False, 7_000, 500),
        3: (True, None, None),
        4: (False, 1, None),
        5: (True, None, None),
    }


def test_health_windows_span_midnight_and_deduplicate_responses(
    spark, table, run_roughly
):
    usable = make_response(1, "a", answer(1), MIDNIGHT)
    failed = make_response(2, "a", None, MIDNIGHT - 1, status=None)
    batches = [
        [usable],
        [failed, usable],
        [make_response(3, "a", "[]", MIDNIGHT - 16 * SECONDS_PER_MINUTE), failed],
    ]
    run_roughly(service_health.keep_health_windows, (SHARE_RESPONSE, batches))
    assert collect_by_key(DayTable(spark, table).read().drop("date")) == {
        timestamp_at(MIDNIGHT - 75 * SECONDS_PER_MINUTE): (1, 0, 0, True),
        timestamp_at(MIDNIGHT - 60 * SECONDS_PER_MINUTE): (2, 1, 0, True),
        timestamp_at(MIDNIGHT - 45 * SECONDS_PER_MINUTE): (3, 1, 1, True),
        timestamp_at(MIDNIGHT - 30 * SECONDS_PER_MINUTE): (3, 1, 1, True),
        timestamp_at(MIDNIGHT - 15 * SECONDS_PER_MINUTE): (2, 1, 1, False),
        timestamp_at(MIDNIGHT): (1, 0, 1, False),
    }


def test_late_request_merges_two_bursts_across_midnight(spark, table, run_roughly):
    start_seconds = MIDNIGHT - 10 * SECONDS_PER_MINUTE
    end_seconds = MIDNIGHT + 10 * SECONDS_PER_MINUTE
    batches = [
        [
            make_request(1, "a", start_seconds),
            make_request(2, "b", MIDNIGHT),
            make_request(3, "c", MIDNIGHT),
        ],
        [
            make_request(4, "a", end_seconds),
            make_request(5, "a", end_seconds),
            make_request(6, "b", end_seconds + 0.000001),
            make_request(7, "c", MIDNIGHT),
        ],
        [make_request(8, "a", MIDNIGHT)],
    ]
    run_roughly(service_health.keep_bursts, (SHARE_REQUEST, batches))
    assert collect_by_key(service_health.read_bursts(spark, table)) == {
        "a": (timestamp_at(start_seconds), timestamp_at(end_seconds), 4),
        "c": (timestamp_at(MIDNIGHT), timestamp_at(MIDNIGHT), 2),
    }


def append_and_read_stream(spark, source_dir, rows: list[dict], schema: StructType):
    """Write the rows to a new Parquet file in ``source_dir`` and read the directory as a stream."""
    write_parquet_file(source_dir / f"{uuid.uuid4()}.parquet", rows, schema)
    return read_parquet_stream(spark, str(source_dir), schema)


def test_bursts_accumulate_requests_across_checkpoints(spark, table, tmp_path):
    requests_by_source = {
        "history": [make_request(1, "a"), make_request(2, "a")],
        "live": [make_request(3, "a"), make_request(4, "b"), make_request(5, "b")],
    }
    for name, rows in requests_by_source.items():
        stream_df = append_and_read_stream(spark, tmp_path / name, rows, SHARE_REQUEST)
        service_health.keep_bursts(
            stream_df, table, checkpoint=str(tmp_path / f"{name}-checkpoint")
        ).awaitTermination()
    assert collect_by_key(
        service_health.read_bursts(spark, table).select("url", "requests")
    ) == {"a": 3, "b": 2}


def test_late_request_rewrites_only_affected_partition(spark, table, tmp_path):
    def process_requests(rows: list[dict]) -> set:
        stream_df = append_and_read_stream(
            spark, tmp_path / "arrivals", rows, SHARE_REQUEST
        )
        service_health.keep_bursts(
            stream_df, table, checkpoint=str(tmp_path / "checkpoint")
        ).awaitTermination()
        return list_data_files(table)

    files_before = process_requests(
        [make_request(n, "a", 2 * MIDNIGHT * n) for n in range(4)]
    )
    files_after = process_requests(
        [make_request(9, "a", 2 * MIDNIGHT + SECONDS_PER_MINUTE)]
    )
    assert {file.parent.name for file in files_before ^ files_after} == {
        f"date={NEXT_DAY}"
    }
    assert [
        burst.requests for burst in service_health.read_bursts(spark, table).collect()
    ] == [2]


def test_enrichment_reads_partitions_loaded_after_query_start(spark, table, tmp_path):
    write_partitioned_table(tmp_path / "table", [page("a")])
    responses_df = append_and_read_stream(
        spark, tmp_path / "arrivals", [make_response(1, "a", answer(1))], SHARE_RESPONSE
    )
    options = {
        "applied_table": str(tmp_path / "applied"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    query = page_days.keep_enriching(
        responses_df, table, every="100 milliseconds", **options
    )

    def process_responses(*rows: dict) -> None:
        Path(write_parquet_file(tmp_path / "landing", rows, SHARE_RESPONSE)).rename(
            tmp_path / "arrivals" / uuid.uuid4().hex
        )
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        write_partitioned_table(
            tmp_path / "table", [page("a", date=NEXT_DAY), page("new", date=NEXT_DAY)]
        )
        process_responses(
            make_response(2, "a", answer(2), 5), make_response(3, "new", answer(3))
        )
        DayTable(spark, table).upsert(make_df(spark, [page("late")]))
        process_responses(make_response(4, "late", answer(4)))
    finally:
        query.stop()
    counts = [
        (row["url"], row["date"], row["counts"]["gp_shares"])
        for row in read_stored_rows(spark, table)
    ]
    assert counts == [
        ("a", DAY, 1),
        ("late", DAY, 4),
        ("a", NEXT_DAY, 2),
        ("new", NEXT_DAY, 3),
    ]


def test_revenue_stream_resumes_initial_backfill_by_day(spark, table, tmp_path):
    write_partitioned_table(
        tmp_path / "table",
        [page("a", ["t"], date=date_at(n), revs={"cp_gone": 1.0}) for n in range(3)],
    )
    writes_df = append_and_read_stream(spark, tmp_path / "arrivals", [], COLUMN_WRITE)
    options = {
        "campaigns": [Campaign("ad", "t", 5)],
        "checkpoint": str(tmp_path / "checkpoint"),
        "days_per_step": 1,
    }
    with stop_in_mid_write(table, after_writes=1):
        page_days.keep_revenue_current(writes_df, table, **options)
    first_day_files = list_data_files(f"{table}/date={DAY}")
    page_days.keep_revenue_current(writes_df, table, **options).awaitTermination()
    assert [row["revs"] for row in read_stored_rows(spark, table)] == [{"cp_ad": 5}] * 3
    assert list_data_files(f"{table}/date={DAY}") == first_day_files


@pytest.mark.parametrize("partitions", [1, 7])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, partitions):
    batches = []
    stream_df = replay_as_stream(spark.range(0, 100, numPartitions=partitions))
    for_each_batch(
        stream_df,
        lambda batch: batches.append(batch.rows.collect()),
        str(tmp_path),
        None,
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_query_with_trigger_interval_stays_active(spark, table, tmp_path):
    source_dir = tmp_path / "arrivals"
    write_parquet_file(source_dir / "first.parquet", [page("a", ["t"], 3)])
    query = page_days.keep_tag_totals(
        read_parquet_stream(spark, str(source_dir), PAGE_DAY),
        table,
        checkpoint=str(tmp_path / "checkpoint"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_by_key(DayTable(spark, table).read().select("tag", "total")) == {
        "t": 3
    }
