"""Run a batch job, a stream or a predefined query on Spark.

A table is a directory of files. Jobs that only read or upsert it also accept "store:CONNECTOR?option=value&...",
a table in a keyed store accessed through its Spark connector.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import time
import urllib.parse
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pageledger import schemas
from pageledger.functions.dates import as_date
from pageledger.jobs import (
    consolidation,
    copy,
    derived_tables,
    enrichment,
    ingest,
    repairs,
    revenue,
)
from pageledger.queries.catalog import all_queries
from pageledger.session import build_session
from pageledger.sources.campaigns import Campaign
from pageledger.sources.day_table import DayTable, UnfinishedWriteError
from pageledger.sources.share_service import ShareService
from pageledger.sources.store_table import StoreTable
from pageledger.sources.table import Table
from pageledger.streaming import page_days, service_health
from pageledger.streaming.batches import read_parquet_stream

log = logging.getLogger(__name__)

JOBS = {
    "allocate-day": revenue.allocate_day,
    "allocate-range": revenue.allocate_range,
    "rebuild-range": revenue.rebuild_range,
    "backfill": revenue.backfill,
    "export-requests": enrichment.export_requests,
    "look-up": enrichment.look_up_day,
    "enrich": enrichment.enrich_day,
    "look-up-and-enrich": enrichment.look_up_and_enrich,
    "copy": copy.copy_table,
    "load-dump": ingest.load_dump,
    "apply-writes": ingest.apply_write_log,
    "close-day": ingest.close_day,
    "tag-totals": derived_tables.save_tag_totals,
    "upsert-tag-totals": derived_tables.upsert_tag_totals,
    "tag-index": derived_tables.save_tag_index,
    "ledger": derived_tables.save_ledger,
    "reach-summaries": derived_tables.save_reach_summaries,
    "reach": derived_tables.read_reach,
    "repair-sums": repairs.repair_revenue_sums,
    "refresh-impressions": repairs.refresh_effective_impressions,
    "purge-campaigns": repairs.purge_withdrawn_campaigns,
    "archive": consolidation.archive_days,
    "merge-twins": consolidation.merge_twins,
    "redirects": consolidation.read_redirects,
}
STREAMS = {
    "stream-tag-totals": page_days.keep_tag_totals,
    "stream-writes": page_days.keep_applying_writes,
    "stream-revenue": page_days.keep_revenue_current,
    "stream-enrichment": page_days.keep_enriching,
    "stream-timeouts": service_health.keep_call_verdicts,
    "stream-health": service_health.keep_health_windows,
    "stream-bursts": service_health.keep_bursts,
}

# CLI arguments are derived from each function's signature. Maps parameter name to (type converter, help text).
_PARAMETERS: dict[str, tuple[Callable[[str], Any], str]] = {
    "table": (str, "the page-day table to change"),
    "input_table": (str, "the page-day table to read"),
    "output_table": (str, "the page-day table to write (default: the input)"),
    "source_table": (str, "the table to copy"),
    "target_table": (str, "the table to copy into (default: the source)"),
    "totals_table": (str, "the table of totals per tag and day"),
    "archive_table": (str, "the table of each page's weeks"),
    "index_table": (str, "the table of each tag's pages"),
    "ledger_table": (str, "the table of payments"),
    "summary_table": (str, "the table of reach summaries"),
    "call_table": (str, "the table in which calls and their answers land"),
    "applied_table": (str, "the log of which response went onto which page-day"),
    "verdict_table": (str, "the table of one verdict per request"),
    "window_table": (str, "the table of one-hour windows"),
    "burst_table": (str, "the table of bursts"),
    "page_days": (str, "Parquet files of page-days"),
    "writes": (str, "Parquet files of column writes"),
    "requests": (str, "Parquet files of requests to the share-count service"),
    "responses": (str, "Parquet files of the share-count service's answers"),
    "dump": (str, "Parquet files of numbered JSON lines"),
    "data_dir": (str, "the folder that holds the tables as <name>.parquet"),
    "request_folder": (str, "where the requests are written"),
    "quarantine_folder": (str, "where faulty records are set aside"),
    "redirect_folder": (str, "where each replaced url is recorded with its main url"),
    "progress_folder": (str, "where finished days are recorded"),
    "checkpoint": (str, "where the stream keeps its progress"),
    "every": (
        str,
        "keep running at this interval, such as '5 minutes' (default: catch up and stop)",
    ),
    "day": (as_date, "the day, as yyyy-MM-dd"),
    "start": (as_date, "the first day"),
    "end": (as_date, "the day after the last"),
    "stop_before": (as_date, "end the run before this day"),
    "cut_off": (as_date, "the first day that stays in the daily table"),
    "first_day": (as_date, "the first day to forecast"),
    "days_per_step": (int, "how many days are saved at a time"),
    "pages_per_step": (int, "about how many answers are landed at a time"),
    "limit": (int, "a trial on only this many pages"),
    "tasks": (int, "how many tasks call the service at a time"),
    "count": (int, "how many pages to list per campaign"),
    "cap": (float, "the largest fraction of a budget that one page may get"),
    "tag": (str, "the tag, as exact text"),
}
_STREAM_INPUTS = {
    "page_days": schemas.PAGE_DAY,
    "writes": schemas.COLUMN_WRITE,
    "requests": schemas.SHARE_REQUEST,
    "responses": schemas.SHARE_RESPONSE,
}
_STORE_PREFIX = "store:"


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and stream, and one under ``query`` per predefined query."""
    parser = argparse.ArgumentParser(prog="pageledger", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc"],
        help="the tables' file format",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {**JOBS, **STREAMS}.items():
        _add_command(subparsers.add_parser, name, function)
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query; it never changes the tables that it reads.",
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_command(query_subparsers.add_parser, name, function)
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"not NAME=VALUE: {text}")
    return name, value


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    function: Callable[..., Any],
) -> None:
    description = inspect.getdoc(function).replace("``", "")
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)
    signature = inspect.signature(function, eval_str=True)
    for parameter in signature.parameters.values():
        _add_argument(subparser, parameter)
    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--output",
            help="a new folder for the resulting rows (default: print the first ones)",
        )


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    required = parameter.default is parameter.empty
    if name == "campaigns":
        group = subparser.add_mutually_exclusive_group(required=required)
        group.add_argument("--campaigns", help="Parquet files of the campaign list")
        group.add_argument(
            "--campaign",
            action="append",
            nargs=3,
            metavar=("NAME", "TAG", "BUDGET"),
            help="one campaign of the list",
        )
    elif name == "service":
        subparser.add_argument(
            "--endpoint",
            required=True,
            help="the https address of the share-count service",
        )
        subparser.add_argument(
            "--key-file",
            required=True,
            type=Path,
            help="a file that holds the access key",
        )
    elif name != "spark":
        converter, help_text = _PARAMETERS[name]
        if parameter.kind is not parameter.KEYWORD_ONLY and (
            required or name.endswith("table")
        ):
            subparser.add_argument(
                name, nargs=None if required else "?", type=converter, help=help_text
            )
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                type=converter,
                help=help_text,
            )


def open_table(spark: SparkSession, text: str, file_format: str) -> Table:
    """Open the file-based or store-backed table specified by a CLI argument."""
    if not text.startswith(_STORE_PREFIX):
        return DayTable(spark, text, file_format)
    connector, _, options = text.removeprefix(_STORE_PREFIX).partition("?")
    return StoreTable(spark, connector, dict(urllib.parse.parse_qsl(options)))


def _resolve_argument(
    name: str, spark: SparkSession, options: argparse.Namespace
) -> Any:
    """Return the value to pass for a parameter, or None to use its default."""
    value = getattr(options, name, None)
    if name == "spark":
        return spark
    if name == "service":
        return ShareService(options.endpoint, options.key_file.read_text().strip())
    if name == "campaigns" and options.campaign:
        return [
            Campaign(campaign, tag, float(budget))
            for campaign, tag, budget in options.campaign
        ]
    if name.endswith("table") and value is not None:
        return open_table(spark, value, options.format)
    if name in _STREAM_INPUTS and options.function in STREAMS.values():
        return read_parquet_stream(spark, value, _STREAM_INPUTS[name])
    return value


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Execute a parsed command in the given Spark session."""
    start_time = time.monotonic()
    kwargs = {
        name: _resolve_argument(name, spark, options)
        for name in inspect.signature(options.function).parameters
    }
    result = options.function(
        **{name: value for name, value in kwargs.items() if value is not None}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and getattr(options, "output", None):
        result.write.format(options.format).save(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)
    log.info(
        "%s took %.1f seconds", options.function.__name__, time.monotonic() - start_time
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session. Exit with status 2 on invalid arguments or tables."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pageledger").setLevel(logging.INFO)
    with build_session(
        f"pageledger {options.function.__name__}", dict(options.conf or [])
    ) as spark:
        try:
            run(spark, options)
        except (ValueError, FileNotFoundError, UnfinishedWriteError) as error:
            parser.exit(2, f"{parser.prog}: {error}\n")
