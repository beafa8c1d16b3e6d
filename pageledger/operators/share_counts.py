"""Share counts: build service requests, parse the responses and enrich page-days with the counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions import json_values
from pageledger.functions.maps import apply_map_updates
from pageledger.functions.money import weight
from pageledger.functions.tags import add_tag, has_tag
from pageledger.plans.lookups import Lookup
from pageledger.plans.updates import update_where
from pageledger.plans.url_keys import url_window, with_url_hash

# The counter key for the share count, and the tag that marks a page as enriched.
SHARES_KEY = "gp_shares"
ENRICHED_TAG = "gpenriched:v3"
# JSON path to the count in the response body.
COUNT_PATH = "$[0].result.metadata.globalCounts.count"


def build_request_body() -> Column:
    """Build the JSON-RPC share-count request for a row's ``url``. All other values are fixed by the service."""

    def build_struct(**fields: Column | str | bool) -> Column:
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    params = build_struct(
        nolog=True, id=F.col("url"), source="widget", userId="@viewer", groupId="@self"
    )
    request = build_struct(
        method="pos.plusones.get",
        id="p",
        params=params,
        jsonrpc="2.0",
        key="p",
        apiVersion="v1",
    )
    return F.to_json(F.array(request))


def is_http_error() -> Column:
    """Return true if the connection failed or the HTTP status is not 2xx."""
    return ~F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with the parsed ``outcome``, ``shares`` and ``whole_shares``. Supports streaming.

    ``outcome`` is ``http_error``, ``malformed`` (invalid JSON), ``missing`` (no JSON number at
    ``COUNT_PATH``) or ``ok``. Only ``ok`` rows have counts; ``whole_shares`` is truncated to an integer.
    """
    body = F.when(~is_http_error(), F.col("body"))
    parsed = json_values.with_parsed_json(responses, body, "_document")
    raw_count = json_values.value_at("_document", COUNT_PATH)
    count = F.when(json_values.is_number(raw_count), raw_count)
    outcome = (
        F.when(is_http_error(), "http_error")
        .when(F.col("_document").isNull(), "malformed")
        .when(count.isNull(), "missing")
        .otherwise("ok")
    )
    output_cols = {
        "outcome": outcome,
        "shares": count.try_cast("double"),
        "whole_shares": count.try_cast("bigint"),
    }
    return parsed.withColumns(output_cols).drop("body", "_document")


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome and share count for each request with a response. Bodies are parsed before the shuffle."""
    return (
        parse_responses(responses)
        .select("request_id", "url", "outcome", "shares")
        .distinct()
    )


def is_usable() -> Column:
    """Return true if a parsed response has a count, regardless of its magnitude."""
    return F.col("outcome") == "ok"


def get_latest_counts(responses: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the latest usable response's ``received_at``, ``request_id`` and ``shares`` per url and ``group_cols``.

    ``shares`` is null if the count overflows 64 bits. Supports streaming.
    """
    record = F.struct(
        "received_at", "request_id", F.col("whole_shares").alias("shares")
    )
    latest = (
        parse_responses(responses)
        .filter(is_usable())
        .groupBy("url", *group_cols)
        .agg(F.max(record).alias("reading"))
    )
    return latest.select("*", "reading.*").drop("reading")


def build_counts_lookup(urls: Lookup, responses: DataFrame) -> Lookup:
    """Build a lookup of the latest ``shares`` for ``urls``, filtering before parsing and shuffling if it is small."""
    if urls.is_small:
        latest = get_latest_counts(responses.join(urls.join_side, "url", "left_semi"))
    else:
        # Use an inner join: the optimizer would push a semi join below the aggregate and shuffle the response bodies.
        latest = get_latest_counts(responses).join(urls.rows.distinct(), "url")
    return Lookup.of(latest.select("url", "shares"))


def apply_counts(
    page_days: DataFrame, counts: DataFrame, join_keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Upsert ``shares`` into the counters of matching page-days, add the marker tag and flag them as ``enriched``.

    The counter value type is preserved; a count that overflows it leaves the row unchanged.
    """
    shares = F.col("shares").try_cast(page_days.schema["counts"].dataType.valueType)
    joined = page_days.join(
        counts.select(*join_keys, shares.alias("_shares")), list(join_keys), "left"
    )
    shares_entry = F.create_map(F.lit(SHARES_KEY), F.col("_shares"))
    updates = {
        "counts": apply_map_updates("counts", shares_entry),
        "tags": add_tag(ENRICHED_TAG),
    }
    flagged = joined.withColumn("enriched", F.col("_shares").isNotNull())
    return update_where(flagged, F.col("enriched"), updates).drop("_shares")


def enrich(page_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each url's latest share count and the marker tag to its page-days; ``enriched`` flags the updated rows."""
    return apply_counts(
        page_days,
        build_counts_lookup(Lookup.of(page_days.select("url")), responses).join_side,
    )


def limit_page_days(page_days: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` page-days ordered by date and url, so trial runs are deterministic."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise ValueError(f"the row limit must be a positive integer, not {limit!r}")
    return page_days.orderBy("date", "url").limit(limit)


def counts_as_of(page_days: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each page-day to the latest count known by the end of its date, with that count's age in days.

    Responses are deduplicated to one per url and day, then unioned with the page-days. Each window
    partition therefore has at most two rows per date, regardless of request volume.
    """
    daily_counts = get_latest_counts(
        responses, F.col("received_at").cast("date").alias("date")
    ).select("url", "date", F.struct("shares", "request_id", "date").alias("reading"))
    timeline = daily_counts.unionByName(
        page_days.select("url", "date"), allowMissingColumns=True
    )
    is_page_day = F.col("reading").isNull()
    as_of_window = (
        url_window()
        .orderBy("date", is_page_day)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_url_hash(timeline)
        .withColumn("known", F.last("reading", ignorenulls=True).over(as_of_window))
        .filter(is_page_day)
        .select(
            "url",
            "date",
            F.col("known.shares").alias(SHARES_KEY),
            "known.request_id",
            F.datediff("date", "known.date").alias("age_days"),
        )
    )


def lookup_backlog(
    page_days: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return traffic and request attempts for urls with no usable response and no marker on their latest page-day."""
    pages = page_days.groupBy("url").agg(
        F.max("date").alias("last_date"),
        F.sum(weight()).alias("impressions"),
        F.max_by(has_tag(ENRICHED_TAG), "date").alias("marked"),
    )
    attempts = requests.groupBy("url").agg(
        F.count("*").alias("attempts"), F.max("sent_at").alias("last_sent_at")
    )
    return (
        pages.filter(~F.col("marked"))
        .join(get_latest_counts(responses), "url", "left_anti")
        .join(attempts, "url", "left")
        .fillna(0, ["attempts"])
        .drop("marked")
    )
