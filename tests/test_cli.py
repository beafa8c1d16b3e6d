"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import contextlib
import shlex
from unittest import mock

import pytest

from pageledger import cli
from pageledger.sources.day_table import DayTable
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    collect_by_key,
    page,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
)
from tests.support.odd_tables import FRONT_PAGE


@pytest.fixture
def run(spark):
    def run_command(command: str) -> mock.Mock:
        with mock.patch.object(
            cli, "build_session", return_value=contextlib.nullcontext(spark)
        ) as build_session:
            cli.main(shlex.split(command))
        return build_session

    return run_command


def test_copy_then_allocate_with_inline_campaigns(spark, run, tmp_path):
    source_path = write_parquet_file(
        tmp_path / "plain.parquet", [page("a", ["t"], 1), page("b", ["t", "u v"], 3)]
    )
    run(f"copy {source_path} {tmp_path}/table")
    run(
        f"allocate-day {tmp_path}/table --day {DAY} --campaign one t 100 --campaign two 'u v' 0.5"
    )
    assert [row["rev"] for row in read_stored_rows(spark, f"{tmp_path}/table")] == [
        25,
        75.5,
    ]


def test_stream_processes_available_data_and_terminates(spark, run, tmp_path):
    write_parquet_file(tmp_path / "arrivals" / "first.parquet", [page("a", ["t"], 2)])
    run(
        f"--format orc stream-tag-totals {tmp_path}/arrivals {tmp_path}/totals --checkpoint {tmp_path}/checkpoint"
    )
    assert collect_by_key(
        DayTable(spark, f"{tmp_path}/totals", "orc").read().select("tag", "total")
    ) == {"t": 2}


@pytest.mark.parametrize(
    "line",
    [
        "allocate-range {table} {out} {range} {list}",
        "rebuild-range {table} {range} {list}",
        "backfill {table} {list} --progress-folder {aside} --days-per-step 2 --stop-before 2016-01-01",
        "export-requests {table} {out} {day}",
        "enrich {table} {day} --responses {responses} --limit 5",
        "load-dump {data}/url_day_dump.parquet {out} --quarantine-folder {aside}",
        "apply-writes {table} --writes {writes} --quarantine-folder {aside}",
        "close-day {table} {day} --writes {writes} --responses {responses} {list}",
        "tag-totals {table} {out} {range}",
        "upsert-tag-totals {table} {out} {range}",
        "archive {table} {out} --cut-off 2016-01-01",
        "merge-twins {table} --redirect-folder {aside}; redirects {aside}",
        "tag-index {table} {out}",
        "ledger {table} {out} {list}",
        "reach-summaries {table} {out} {list}; reach {out} {range}",
        "repair-sums {table}",
        "refresh-impressions {table}",
        "purge-campaigns {table} {list}",
        "stream-writes {writes}* {out} --quarantine-folder {aside} {checkpoint}",
        "stream-revenue {writes}* {table} {list} {checkpoint}",
        "stream-enrichment {responses}* {table} --applied-table {aside} {checkpoint}",
        "stream-timeouts {requests}* {responses}* {out} {checkpoint}",
        "stream-health {responses}* {out} {checkpoint}",
        "stream-bursts {requests}* {out} {checkpoint}",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_runs_job_and_writes_date_partitions(run, odd_dir, tmp_path, line):
    rows = [
        page(FRONT_PAGE, ["channel:android"], revs={"cp_gone": 1.0}),
        page(f"{FRONT_PAGE}#top"),
    ]
    substitutions = {
        "table": write_partitioned_table(tmp_path / "table", rows),
        "out": tmp_path / "out",
        "aside": tmp_path / "aside",
        "data": odd_dir,
        "writes": f"{odd_dir}/url_day_writes.parquet",
        "requests": f"{odd_dir}/share_requests.parquet",
        "responses": f"{odd_dir}/share_responses.parquet",
        "list": f"--campaigns {odd_dir}/campaigns.parquet",
        "day": f"--day {DAY}",
        "range": f"--start {DAY} --end {NEXT_DAY}",
        "checkpoint": f"--checkpoint {tmp_path}/checkpoint",
    }
    for command in line.format(**substitutions).split(";"):
        run(command)
    output_dir = tmp_path / ("out" if "{out}" in line else "table")
    assert list(output_dir.glob("date=2015-*/part-*"))


def test_query_accepts_options_and_writes_or_prints_results(
    spark, run, odd_dir, tmp_path, capsys
):
    build_session = run(
        f"--conf a.b=c=d query trial_pages {odd_dir} --day {DAY} --limit 3 --output {tmp_path}/out"
    )
    assert build_session.call_args.args[1] == {"a.b": "c=d"}
    assert [row.date for row in spark.read.parquet(f"{tmp_path}/out").collect()] == [
        DAY
    ] * 3
    run(f"query campaign_list_check {odd_dir}")
    assert "no_budget" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("allocate-day table --campaigns list", "required: --day"),
        ("allocate-day table --day 2015-10-08", "--campaigns --campaign is required"),
        ("allocate-day table --day 2015-13-01 --campaigns list", "argument --day"),
        ("allocate-day table --day 2015-10-08 --campaign ad t much", "'much'"),
        (
            "allocate-range table --start 2015-10-08 --end 2015-10-08 --campaigns list",
            "holds no day",
        ),
        (
            "look-up table calls --day 2015-10-08 --endpoint https://shares.invalid",
            "required: --key-file",
        ),
        (
            "look-up table calls --day 2015-10-08 --endpoint https://shares.invalid --key-file no-such",
            "No such file",
        ),
        (
            "look-up-and-enrich table --day 2015-10-08 --call-table calls",
            "required: --endpoint, --key-file",
        ),
        ("copy no-such-table", "there is no table at"),
        ("--conf oops copy table", "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("command", ["", "query", *cli.JOBS, *cli.STREAMS])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])
    assert capsys.readouterr().out.startswith(f"usage: pageledger {command}")
