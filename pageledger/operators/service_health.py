"""Health metrics for the share-count service: timeouts, failure rates and retry bursts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.dates import seconds_between
from pageledger.operators.share_counts import is_http_error, is_usable, parse_responses

RESPONSE_TIMEOUT = dt.timedelta(seconds=10)
HEALTH_WINDOW = dt.timedelta(hours=1)
HEALTH_SLIDE = dt.timedelta(minutes=15)
BURST_GAP = dt.timedelta(minutes=10)


def _format_interval(duration: dt.timedelta) -> str:
    return f"{duration // dt.timedelta(microseconds=1)} microseconds"


def call_verdicts(
    requests: DataFrame, responses: DataFrame, limit: dt.timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Return one row per request with its send ``date``, a timeout flag and, unless it timed out, latency and status.

    Supports streaming: it uses an aggregation instead of an outer join, so no watermark is required.
    """
    request_cols = ["url", "sent_at"]
    response_cols = ["received_at", "http_status"]
    events = requests.select("request_id", *request_cols).unionByName(
        responses.select("request_id", *response_cols), allowMissingColumns=True
    )
    calls = events.groupBy("request_id").agg(
        *[F.max(name).alias(name) for name in request_cols + response_cols]
    )
    latency_seconds = seconds_between(F.col("sent_at"), F.col("received_at"))
    within_timeout = F.coalesce(
        latency_seconds.between(0, limit.total_seconds()), F.lit(False)
    )
    return calls.filter(F.col("sent_at").isNotNull()).select(
        "request_id",
        "url",
        "sent_at",
        (~within_timeout).alias("timed_out"),
        F.when(within_timeout, F.floor(latency_seconds * 1000).cast("bigint")).alias(
            "latency_ms"
        ),
        F.when(within_timeout, F.col("http_status")).alias("http_status"),
        F.col("sent_at").cast("date").alias("date"),
    )


def health_windows(responses: DataFrame) -> DataFrame:
    """Count deduplicated responses per sliding window and set ``alert`` if fewer than half are usable.

    Supports streaming. ``date`` is the window's start date.
    """
    flags = [is_http_error().alias("http_error"), is_usable().alias("usable")]
    windows = (
        parse_responses(responses)
        .select("request_id", "received_at", *flags)
        .dropDuplicates(["request_id"])
        .groupBy(
            F.window(
                "received_at",
                _format_interval(HEALTH_WINDOW),
                _format_interval(HEALTH_SLIDE),
            )
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if("http_error").alias("http_errors"),
            F.count_if("usable").alias("usable"),
        )
    )
    start = F.col("window.start")
    alert = 2 * F.col("usable") < F.col("responses")
    counts = ["responses", "http_errors", "usable"]
    return windows.select(
        start.alias("window_start"),
        *counts,
        alert.alias("alert"),
        start.cast("date").alias("date"),
    )


def build_partial_bursts(
    requests: DataFrame, gap: dt.timedelta = BURST_GAP
) -> DataFrame:
    """Pre-aggregate each url's requests into tumbling windows of length ``gap``.

    Requests in one window always belong to the same burst. Rows per url and day stay bounded at any request volume.
    """
    return (
        requests.groupBy("url", F.window("sent_at", _format_interval(gap)))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("requests"),
        )
        .drop("window")
    )


def find_adjacent_bursts(
    bursts: DataFrame, partial_bursts: DataFrame, gap: dt.timedelta = BURST_GAP
) -> DataFrame:
    """Return the bursts that overlap or are within ``gap`` of a partial burst for the same url."""
    partial_bursts = partial_bursts.select(
        "url", F.col("first_sent_at") - F.lit(gap), F.col("last_sent_at") + F.lit(gap)
    )
    within_gap = (F.col("first_sent_at") <= F.col("until")) & (
        F.col("last_sent_at") >= F.col("since")
    )
    same_url = F.col("url") == F.col("asked")
    return bursts.join(
        partial_bursts.toDF("asked", "since", "until"),
        same_url & within_gap,
        "left_semi",
    )


def merge_bursts(bursts: DataFrame, gap: dt.timedelta = BURST_GAP) -> DataFrame:
    """Sessionize by url, merging partial or existing bursts that overlap or are at most ``gap`` apart."""
    time_window = Window.partitionBy("url").orderBy("first_sent_at", "last_sent_at")
    previous_end = F.max("last_sent_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.when(
        F.col("first_sent_at") <= previous_end + F.lit(gap), 0
    ).otherwise(1)
    return (
        bursts.withColumn("opens_burst", is_new_burst)
        .withColumn("burst", F.sum("opens_burst").over(time_window))
        .groupBy("url", "burst")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("requests").alias("requests"),
        )
        .drop("burst")
    )
