"""Tests for request export, service calls and page enrichment. Keys and responses are fake; no requests are sent."""

from __future__ import annotations

import io
import json
import logging
import urllib.error
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from pageledger.jobs.enrichment import (
    EnrichmentReport,
    enrich_day,
    export_requests,
    look_up_and_enrich,
    look_up_day,
)
from pageledger.plans.lookups import Lookup
from pageledger.schemas import SHARE_REQUEST, SHARE_RESPONSE, SchemaError
from pageledger.sources.day_table import DayTable
from pageledger.sources.share_service import ShareService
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
    write_partitioned_table,
    read_stored_rows,
)
from tests.support.compare import physical_plan
from tests.support.stops import SimulatedCrash

ENDPOINT = "https://shares.invalid/rpc"
ACCESS_KEY = "made-up key"
ROWS = [
    page("a", ["t", "gpenriched:v2"], counts={"gp_shares": 1, "comments": 2}, rev=3.0),
    page("b", ["t", "t"], counts={"gp_shares": 4}),
    page("c"),
    page("a", date=NEXT_DAY),
]
ENRICHED_A = {
    "tags": ["t", "gpenriched:v2", "gpenriched:v3"],
    "counts": {"gp_shares": 12, "comments": 2},
}
ENRICHED_C = {"tags": ["gpenriched:v3"], "counts": {"gp_shares": 0}}


@pytest.fixture
def table(tmp_path) -> str:
    return write_partitioned_table(tmp_path / "table", ROWS)


@pytest.fixture
def responses(spark):
    bodies = {"a": answer(12.9), "b": "<html>", "c": answer(0), "unknown": answer(5)}
    return make_df(
        spark,
        [make_response(n, *call) for n, call in enumerate(bodies.items())],
        SHARE_RESPONSE,
    )


def test_enrich_day_updates_only_pages_with_usable_response(
    spark, table, responses, either_plan
):
    assert enrich_day(spark, table, day=DAY, responses=responses) == EnrichmentReport(
        selected=3, enriched=2
    )
    assert read_stored_rows(spark, table) == [
        ROWS[0] | ENRICHED_A,
        ROWS[1],
        ROWS[2] | ENRICHED_C,
        ROWS[3],
    ]


def test_separate_output_table_gets_only_counts_and_tags_of_enriched_pages(
    spark, table, responses, tmp_path
):
    existing_row = page("a", ["old"], 50, counts={"old": 1})
    output_table = write_partitioned_table(tmp_path / "mirror", [existing_row])
    enrich_day(spark, table, output_table, day=DAY, responses=responses)
    assert read_stored_rows(spark, output_table) == [
        existing_row | ENRICHED_A,
        page("c", pi=None, pif=None) | ENRICHED_C,
    ]
    assert read_stored_rows(spark, table) == ROWS


def test_limit_selects_same_pages_for_report_and_enrichment(spark, table, responses):
    assert enrich_day(
        spark, table, day=DAY, responses=responses, limit=2
    ) == EnrichmentReport(selected=2, enriched=1)
    assert read_stored_rows(spark, table) == [ROWS[0] | ENRICHED_A, *ROWS[1:]]


def test_in_place_enrichment_avoids_self_join(spark, table, responses, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with mock.patch.object(DayTable, "rewrite_days") as rewrite_days:
        enrich_day(spark, table, day=DAY, responses=responses)
    plan = physical_plan(rewrite_days.call_args.args[0])
    assert plan.count("FileScan") == 1
    assert "FullOuter" not in plan and "hashpartitioning" not in plan


def test_limit_filters_responses_before_parsing(spark, table, responses):
    with mock.patch.object(Lookup, "of", wraps=Lookup.of) as lookup_spy:
        enrich_day(spark, table, day=DAY, responses=responses, limit=1)
    above_join, below_join = physical_plan(lookup_spy.call_args.args[0]).split(
        "LeftSemi"
    )
    assert "parseJson" in above_join and "parseJson" not in below_join


def test_enrich_day_preserves_int32_counters_and_reports_overflow(spark, tmp_path):
    schema = StructType.fromDDL(
        "url string, date date, tags array<string>, counts map<string,int>"
    )
    table = write_partitioned_table(
        tmp_path / "narrow",
        [page(url, counts={"gp_shares": 1}) for url in "ab"],
        schema,
    )
    response_rows = [
        make_response(1, "a", answer(2**31 - 0.5)),
        make_response(2, "b", answer(5)),
        make_response(3, "b", answer(2**31)),
    ]
    responses = make_df(spark, response_rows, SHARE_RESPONSE)
    quarantine_dir = str(tmp_path / "aside")
    report = enrich_day(
        spark, table, day=DAY, responses=responses, quarantine_folder=quarantine_dir
    )
    assert collect_by_key(DayTable(spark, table).read(needs=schema).drop("date")) == {
        "a": (["gpenriched:v3"], {"gp_shares": 2**31 - 1}),
        "b": (None, {"gp_shares": 1}),
    }
    assert report == EnrichmentReport(selected=2, enriched=1)
    assert (
        report.unfit.collect()
        == [("b", DAY, "counts", 2**31)]
        == [spark.read.parquet(quarantine_dir).first()[:4]]
    )


@pytest.mark.parametrize(
    "wrong",
    [{"day": "yesterday"}, {"responses": None}, {"limit": 0}, {"output_table": " "}],
)
def test_enrich_day_rejects_invalid_arguments(spark, table, responses, wrong):
    files_before = list_data_files(table)
    with pytest.raises(ValueError):
        enrich_day(spark, table, **{"day": DAY, "responses": responses, **wrong})
    assert list_data_files(table) == files_before


def test_export_overwrites_only_target_partition(spark, table, tmp_path):
    export_dir = tmp_path / "requests"
    for source, day in [
        (table, DAY),
        (table, NEXT_DAY),
        (write_partitioned_table(tmp_path / "later", [page("z")]), DAY),
    ]:
        export_requests(spark, source, str(export_dir), day=day)
    records = [
        (file.parent.name, json.loads(json.loads(line)["body"])[0]["params"]["id"])
        for file in export_dir.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(records) == [(f"date={DAY}", "z"), (f"date={NEXT_DAY}", "a")]


def test_export_does_not_overwrite_parquet_table(spark, table, tmp_path):
    other_table = write_partitioned_table(tmp_path / "other", ROWS)
    with pytest.raises(ValueError, match="another format"):
        export_requests(spark, table, other_table, day=DAY)
    assert read_stored_rows(spark, other_table) == ROWS


def make_failing_service(*failing_urls: str) -> ShareService:
    success_body = answer(7)

    def transport(address: str, body: str, timeout: float) -> tuple[int, str]:
        if json.loads(body)[0]["params"]["id"] in failing_urls:
            raise TimeoutError(address)
        return 200, success_body

    return ShareService(ENDPOINT, ACCESS_KEY, transport=transport)


def test_second_lookup_retries_only_failed_calls(spark, table, tmp_path, caplog):
    caplog.set_level(logging.INFO, "pageledger")
    call_table = str(tmp_path / "calls")
    assert (
        look_up_day(
            spark,
            table,
            call_table,
            day=DAY,
            service=make_failing_service("b"),
            tasks=2,
            limit=2,
        )
        == 2
    )
    assert (
        look_up_day(
            spark, table, call_table, day=DAY, service=make_failing_service(), tasks=2
        )
        == 2
    )

    calls = collect_rows(
        DayTable(spark, call_table).read(needs=SHARE_REQUEST), "url", "request_id"
    )
    assert [(call["url"], call["http_status"]) for call in calls] == [
        ("a", 200),
        ("b", None),
        ("b", 200),
        ("c", 200),
    ]
    assert len({call["request_id"] for call in calls}) == 4
    assert "made-up" not in f"{calls} {caplog.text}"
    assert enrich_day(spark, table, day=DAY, responses=call_table) == EnrichmentReport(
        selected=3, enriched=3
    )


def test_interrupted_run_keeps_responses_and_resumes_with_remaining_pages(
    spark, tmp_path
):
    table = write_partitioned_table(
        tmp_path / "table", [page(f"u{n}") for n in range(30)]
    )
    call_table = str(tmp_path / "calls")
    options = {
        "day": DAY,
        "service": make_failing_service(),
        "call_table": call_table,
        "tasks": 2,
        "pages_per_step": 10,
    }
    original_append = DayTable.append

    def append_and_crash(self, df):
        original_append(self, df)
        raise SimulatedCrash

    with mock.patch.object(DayTable, "append", append_and_crash), pytest.raises(
        SimulatedCrash
    ):
        look_up_and_enrich(spark, table, **options)
    assert 0 < len(read_stored_rows(spark, call_table)) < 30
    assert look_up_and_enrich(spark, table, **options) == EnrichmentReport(
        selected=30, enriched=30
    )
    calls = read_stored_rows(spark, call_table)
    assert len(calls) == len({call["request_id"] for call in calls}) == 30
    assert [row["counts"] for row in read_stored_rows(spark, table)] == [
        {"gp_shares": 7}
    ] * 30


def test_schema_is_validated_before_calling_service(spark, tmp_path):
    table = write_partitioned_table(
        tmp_path / "table",
        ROWS,
        StructType.fromDDL("url string, date date, tags array<string>"),
    )
    with pytest.raises(SchemaError, match="counts is missing"):
        look_up_and_enrich(
            spark,
            table,
            day=DAY,
            service=make_failing_service(),
            call_table=str(tmp_path / "calls"),
        )
    assert not (tmp_path / "calls").exists()


def test_task_retry_does_not_duplicate_call_records(spark, table, tmp_path):
    call_table = str(tmp_path / "calls")
    failure_marker = str(tmp_path / "lost")
    success_body = answer(7)

    def transport(address: str, body: str, timeout: float) -> tuple[int, str]:
        if '"c"' in body and TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise RuntimeError("the executor is gone")
        return 200, success_body

    look_up_day(
        spark,
        table,
        call_table,
        day=DAY,
        service=ShareService(ENDPOINT, ACCESS_KEY, transport=transport),
        tasks=1,
    )
    assert Path(failure_marker).exists()
    assert [call["url"] for call in read_stored_rows(spark, call_table)] == [
        "a",
        "b",
        "c",
    ]


class FakeResponse(io.BytesIO):
    status = 200


def test_service_posts_body_with_access_key_and_default_timeout():
    with mock.patch(
        "urllib.request.urlopen", return_value=FakeResponse("[ż]".encode())
    ) as urlopen:
        response = ShareService(ENDPOINT, ACCESS_KEY).ask("[ó]")
    [request] = urlopen.call_args.args
    assert (request.get_method(), request.full_url, request.data) == (
        "POST",
        f"{ENDPOINT}?key=made-up+key",
        "[ó]".encode(),
    )
    assert urlopen.call_args.kwargs == {"timeout": 10}
    assert (response["http_status"], response["body"]) == (200, "[ż]")


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            urllib.error.HTTPError(ENDPOINT, 503, "busy", {}, io.BytesIO(b"later")),
            (503, "later"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_failed_call_returns_record_instead_of_raising(failure, expected):
    with mock.patch("urllib.request.urlopen", side_effect=failure):
        response = ShareService(ENDPOINT, ACCESS_KEY).ask("[]")
    assert (response["http_status"], response["body"]) == expected


def test_response_completed_after_timeout_is_discarded():
    with mock.patch("urllib.request.urlopen", return_value=FakeResponse(b"[]")):
        assert (
            ShareService(ENDPOINT, ACCESS_KEY, timeout_seconds=1e-9).ask("[]")[
                "http_status"
            ]
            is None
        )


def test_access_key_is_required_and_not_exposed():
    assert ACCESS_KEY not in repr(ShareService(ENDPOINT, ACCESS_KEY))
    with pytest.raises(ValueError, match="needs an access key"):
        ShareService(ENDPOINT, " ")
    with pytest.raises(ValueError, match="https"):
        ShareService("http://shares.invalid/rpc", ACCESS_KEY)
