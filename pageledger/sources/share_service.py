"""HTTP client for the share-count service, and a stub that replays recorded responses."""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes the URL, request body and timeout in seconds; returns the HTTP status and response body.
Transport = Callable[[str, str, float], tuple[int, str]]

_RESPONSE_DDL = (
    "sent_at timestamp_ntz, received_at timestamp_ntz, http_status int, body string"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_READ_SIZE = 65536


def post_json(address: str, body: str, timeout: float) -> tuple[int, str]:
    """Send one HTTP POST. The timeout also acts as an overall deadline for slowly streamed responses."""
    deadline = time.monotonic() + timeout
    request = urllib.request.Request(
        address, body.encode(), {"Content-Type": "application/json; charset=utf-8"}
    )
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        response_body = bytearray()
        while chunk := response.read1(_READ_SIZE):
            if time.monotonic() > deadline:
                raise TimeoutError
            response_body += chunk
        return response.status, response_body.decode(errors="replace")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class ShareService:
    """Client for the share-count service. The access key appears only in the request URL."""

    endpoint: str
    access_key: str = field(repr=False)
    timeout_seconds: float = 10.0
    calls_per_task: int = 8
    transport: Transport = post_json

    def __post_init__(self) -> None:
        if not isinstance(self.access_key, str) or not self.access_key.strip():
            raise ValueError("the share-count service needs an access key")
        if urllib.parse.urlsplit(self.endpoint).scheme != "https":
            raise ValueError("the access key is only sent to an https endpoint")
        if self.timeout_seconds <= 0 or self.calls_per_task < 1:
            raise ValueError(
                "the timeout and the number of calls per task must be positive"
            )

    def ask(self, body: str) -> dict[str, object]:
        """Send one request. Timeouts and connection errors return a null status instead of raising."""
        separator = "&" if "?" in self.endpoint else "?"
        url = f"{self.endpoint}{separator}{urllib.parse.urlencode({'key': self.access_key})}"
        sent_at = _utc_now()
        try:
            status, response_body = self.transport(url, body, self.timeout_seconds)
        except (OSError, http.client.HTTPException):
            # Discard the error message: it may contain the URL and leak the access key.
            status, response_body = None, None
        return {
            "sent_at": sent_at,
            "received_at": _utc_now(),
            "http_status": status,
            "body": response_body,
        }

    def answer(self, requests_df: DataFrame, num_tasks: int) -> DataFrame:
        """Send each ``body`` using ``num_tasks`` tasks, replacing it with the timestamps, status and response body."""
        return _send_requests(
            requests_df, num_tasks, self.calls_per_task, self.ask, ["body"]
        )


@dataclass(frozen=True)
class RecordedService:
    """A service stub for dry runs: the client runs as usual, but its transport replays recorded responses.

    ``replies`` has at most one row per ``url``, with ``delay_ms``, ``http_status`` and ``body``. A request times out
    if it has no recording, or if the delay is null or exceeds the timeout. There is no network I/O or actual delay.
    """

    client: ShareService
    replies: DataFrame

    def answer(self, requests_df: DataFrame, num_tasks: int) -> DataFrame:
        """Like ``ShareService.answer``. Responses are looked up by the URL in the request body, as the service does."""
        client = self.client

        def replay_request(body: str, recording: dict | None) -> dict[str, object]:
            def transport(address: str, body: str, timeout: float) -> tuple[int, str]:
                if (
                    recording is None
                    or recording["delay_ms"] is None
                    or recording["delay_ms"] > timeout * 1000
                ):
                    raise TimeoutError
                return recording["http_status"], recording["body"]

            return replace(client, transport=transport).ask(body)

        replies_df = self.replies.select(
            "url", F.struct("delay_ms", "http_status", "body")
        ).toDF("asked", "reply")
        keyed_requests_df = requests_df.withColumn(
            "asked", F.get_json_object("body", "$[0].params.id")
        )
        joined_df = keyed_requests_df.join(replies_df, "asked", "left").drop("asked")
        return _send_requests(
            joined_df,
            num_tasks,
            client.calls_per_task,
            replay_request,
            ["body", "reply"],
        )


Service = ShareService | RecordedService


def _send_requests(
    df: DataFrame,
    num_tasks: int,
    num_threads: int,
    send: Callable[..., dict],
    arg_cols: list[str],
) -> DataFrame:
    """Call ``send`` with each row's ``arg_cols`` values and replace those columns with the response fields."""

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                results = pool.map(
                    send, *[batch[name].to_pylist() for name in arg_cols]
                )
                results, passthrough = pa.RecordBatch.from_pylist(
                    list(results), _RESPONSE_ARROW_SCHEMA
                ), batch.drop_columns(arg_cols)
                yield pa.record_batch(
                    passthrough.columns + results.columns,
                    passthrough.column_names + results.column_names,
                )

    output_schema = f"{df.drop(*arg_cols).schema.toDDL()}, {_RESPONSE_DDL}"
    return df.repartition(num_tasks, "body").mapInArrow(send_batches, output_schema)
