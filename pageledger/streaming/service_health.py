"""Streaming queries that monitor the share-count service: timeouts, failure rates and retry bursts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pageledger.functions.dates import on_days
from pageledger.jobs.tables import DayTableOrPath, TableOrPath, as_table, open_day_table
from pageledger.operators import service_health
from pageledger.plans.days import distinct_days, gather_days
from pageledger.plans.lookups import Lookup
from pageledger.plans.scratch import materialize
from pageledger.schemas import SHARE_REQUEST, SHARE_RESPONSE, require_columns
from pageledger.streaming.batches import (
    MicroBatch,
    for_each_batch,
    start_upsert_stream,
    stream_name,
)

_PARTITION_COLUMNS = ("stream", "batch", "date")


def keep_call_verdicts(
    requests: DataFrame,
    responses: DataFrame,
    verdict_table: TableOrPath,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per request recording whether it was answered within the timeout.

    A request is marked as timed out until an on-time response is ingested, however late that record arrives.
    """
    require_columns(requests, SHARE_REQUEST, "request stream")
    require_columns(responses, SHARE_RESPONSE, "response stream")
    verdicts_df = service_health.call_verdicts(requests, responses)
    return start_upsert_stream(
        verdicts_df, verdict_table, ["request_id", "date"], checkpoint, every
    )


def keep_health_windows(
    responses: DataFrame,
    window_table: TableOrPath,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain failure counts over one-hour sliding windows, counting each response once."""
    windows_df = service_health.health_windows(
        require_columns(responses, SHARE_RESPONSE, "response stream")
    )
    return start_upsert_stream(
        windows_df, window_table, ["window_start", "date"], checkpoint, every
    )


def keep_bursts(
    requests: DataFrame,
    burst_table: DayTableOrPath,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each URL's requests into bursts. A late request may extend a burst or merge two.

    Bursts are partitioned by the date of their last request. Each batch merges only the bursts adjacent to its
    requests and rewrites only the affected partitions. Single requests are also stored, since more may follow;
    ``read_bursts`` filters them out. Counts are additive, so rows record the stream and batch that wrote them and
    replayed batches are skipped. A stream with a new checkpoint adds its requests to the existing counts.
    """
    require_columns(requests, SHARE_REQUEST, "request stream")
    target = open_day_table(requests.sparkSession, burst_table)
    stream_id = stream_name(requests.sparkSession, checkpoint)

    def add_batch_metadata(bursts_df: DataFrame, batch_id: int) -> DataFrame:
        values = (
            F.lit(stream_id),
            F.lit(batch_id).cast("bigint"),
            F.col("last_sent_at").cast("date"),
        )
        return bursts_df.withColumns(dict(zip(_PARTITION_COLUMNS, values)))

    def merge_batch(batch: MicroBatch) -> None:
        stored_df = target.read(
            [
                day
                for day in target.days()
                if day >= min(batch.days) - dt.timedelta(days=1)
            ],
            schema,
        )
        if not stored_df.filter(
            (F.col("stream") == stream_id) & (F.col("batch") == batch.number)
        ).isEmpty():
            return
        partial_bursts = Lookup.of(service_health.build_partial_bursts(batch.rows))
        adjacent_bursts = Lookup.of(
            service_health.find_adjacent_bursts(stored_df, partial_bursts.join_side)
        )
        merged_df = service_health.merge_bursts(
            adjacent_bursts.rows.drop(*_PARTITION_COLUMNS).unionByName(
                partial_bursts.rows
            )
        )
        merged_df = materialize(add_batch_metadata(merged_df, batch.number))
        affected_days = distinct_days(merged_df.unionByName(adjacent_bursts.rows))
        unchanged_df = stored_df.filter(on_days(affected_days)).join(
            adjacent_bursts.join_side, ["url", "first_sent_at"], "left_anti"
        )
        target.rewrite_days(
            gather_days(unchanged_df.unionByName(merged_df)), affected_days
        )

    schema = add_batch_metadata(service_health.build_partial_bursts(requests), 0).schema
    target.create_if_missing(schema)
    return for_each_batch(
        requests.withColumn("date", F.col("sent_at").cast("date")),
        merge_batch,
        checkpoint,
        every,
    )


def read_bursts(spark: SparkSession, burst_table: DayTableOrPath) -> DataFrame:
    """Read the bursts with at least two requests from a table maintained by ``keep_bursts``."""
    return (
        as_table(spark, burst_table)
        .read()
        .filter(F.col("requests") > 1)
        .drop(*_PARTITION_COLUMNS)
    )
