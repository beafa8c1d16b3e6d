"""Streaming queries. Each replays stored tables as streams, runs to completion, and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.maps import sum_amounts, sum_counts
from pageledger.functions.money import campaign_entries, weight
from pageledger.functions.tags import tag_list
from pageledger.operators.share_counts import SHARES_KEY
from pageledger.plans.lookups import Lookup
from pageledger.plans.sieve import split_by_bloom_filter
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import Dataset, read_table
from pageledger.streaming import page_days, service_health
from pageledger.streaming.batches import replay_as_stream


def stream_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate effective impressions per tag and day from a stream of page-days."""
    data = Dataset(spark, data_dir)
    page_days_df = replay_as_stream(
        data.page_days().select("url", "date", "tags", "pi", "pif")
    )
    totals_path = data.new_path("tag_totals")
    checkpoint = data.new_path("stream")
    page_days.keep_tag_totals(
        page_days_df, totals_path, checkpoint=checkpoint
    ).awaitTermination()
    return read_table(spark, totals_path).select("date", "tag", "total", "pages")


STREAM_TAG_TOTALS_SQL = f"""
    WITH {sql.contributions_ctes()}
    SELECT date, tag, sum(weight) AS total, count(*) AS pages FROM contributions GROUP BY ALL"""


def stream_apply_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page-day table solely from the stream of column writes. Columns never written stay null."""
    data = Dataset(spark, data_dir)
    writes_df = replay_as_stream(data.writes())
    table_path = data.new_path("url_day")
    quarantine_dir = data.new_path("quarantine")
    checkpoint = data.new_path("stream")
    query = page_days.keep_applying_writes(
        writes_df, table_path, quarantine_folder=quarantine_dir, checkpoint=checkpoint
    )
    query.awaitTermination()
    summary_cols = [
        F.when(F.col("tags").isNotNull(), tag_list()).alias("tag_list"),
        F.when(F.col("counts").isNotNull(), sum_counts("counts")).alias("counts_sum"),
    ]
    return read_table(spark, table_path).select(
        "url", "date", "pi", "pif", *summary_cols, "last_written_at"
    )


STREAM_APPLY_WRITES_SQL = f"""
    WITH {sql.CORRECTED_CTES}
    SELECT url, date, pi, pif, CASE WHEN tags IS NOT NULL THEN {sql.TAG_LIST} END AS tag_list,
           CASE WHEN counts IS NOT NULL THEN {sql.COUNTS_SUM} END AS counts_sum, last_written_at
    FROM cells"""


def stream_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each page's campaign revenue from a stream of impression and tag corrections."""
    data = Dataset(spark, data_dir)
    writes_df = replay_as_stream(data.writes())
    table_path = data.working_copy()
    checkpoint = data.new_path("stream")
    page_days.keep_revenue_current(
        writes_df, table_path, campaigns=data.campaigns(), checkpoint=checkpoint
    ).awaitTermination()
    revenue_cols = [
        F.size(campaign_entries()).alias("n_shares"),
        sum_amounts(campaign_entries()).alias("revenue"),
    ]
    return read_table(spark, table_path).select(
        "url", "date", weight().alias("weight"), *revenue_cols
    )


STREAM_REVENUE_REFRESH_SQL = f"""
    WITH {sql.CORRECTED_CTES}, {sql.shares(source="corrected")}
    SELECT url, date, weight, n_shares::INT AS n_shares, revenue FROM earnings"""


def stream_share_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each page's latest row from streamed share-count responses and return it with the applied request ID."""
    data = Dataset(spark, data_dir)
    responses_df = replay_as_stream(data.responses())
    table_path = data.working_copy()
    applied_path = data.new_path("applied")
    checkpoint = data.new_path("stream")
    page_days.keep_enriching(
        responses_df, table_path, applied_table=applied_path, checkpoint=checkpoint
    ).awaitTermination()
    lookup = Lookup.of(
        page_days.read_applied_responses(read_table(spark, applied_path))
    )
    join_keys = ["url", "date"]
    saved_df = read_table(spark, table_path)
    enriched_df = (
        saved_df
        if lookup.is_small
        else split_by_bloom_filter(saved_df, lookup, join_keys)[0]
    ).join(lookup.join_side, join_keys)
    summary_cols = [F.size("counts").alias("n_counts"), tag_list().alias("tag_list")]
    return enriched_df.select(
        "url",
        "date",
        F.col("counts")[SHARES_KEY].alias(SHARES_KEY),
        "request_id",
        *summary_cols,
    )


_NEWEST_PAGE_DAYS = "(FROM url_day QUALIFY date = max(date) OVER (PARTITION BY url))"

STREAM_SHARE_ENRICHMENT_SQL = f"""
    WITH {sql.enriched("request_id IS NOT NULL", _NEWEST_PAGE_DAYS)}
    SELECT url, date, counts['gp_shares'] AS gp_shares, request_id, list_count(map_values(counts))::INT AS n_counts,
           {sql.TAG_LIST} AS tag_list
    FROM enriched"""


def stream_lookup_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and response streams to flag calls with no response within ten seconds."""
    data = Dataset(spark, data_dir)
    requests_df = replay_as_stream(data.requests())
    responses_df = replay_as_stream(data.responses())
    results_path = data.new_path("verdicts")
    checkpoint = data.new_path("stream")
    service_health.keep_call_verdicts(
        requests_df, responses_df, results_path, checkpoint=checkpoint
    ).awaitTermination()
    return read_table(spark, results_path).drop("date")


STREAM_LOOKUP_TIMEOUTS_SQL = """
    SELECT asked.request_id, asked.url, sent_at, received_at IS NULL AS timed_out,
           (epoch_us(received_at) - epoch_us(sent_at)) // 1000 AS latency_ms, http_status
    FROM share_requests AS asked LEFT JOIN (SELECT DISTINCT * FROM share_responses) AS answer
    ON answer.request_id = asked.request_id AND received_at BETWEEN sent_at AND sent_at + INTERVAL 10 SECOND"""


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate share-count service failures over one-hour windows that slide every 15 minutes."""
    data = Dataset(spark, data_dir)
    health_path = data.new_path("health")
    checkpoint = data.new_path("stream")
    service_health.keep_health_windows(
        replay_as_stream(data.responses()), health_path, checkpoint=checkpoint
    ).awaitTermination()
    return read_table(spark, health_path).drop("date")


STREAM_LOOKUP_HEALTH_SQL = f"""
    WITH {sql.LATEST_RESPONSE_CTES}
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, count(*) AS responses,
           count(*) FILTER (NOT http_ok) AS http_errors, count(*) FILTER (outcome = 'ok') AS usable,
           count(*) FILTER (outcome = 'ok') < count(*) / 2 AS alert
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM outcomes) GROUP BY window_start"""


def stream_lookup_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each page's lookup requests to find retry bursts that consume the service quota."""
    data = Dataset(spark, data_dir)
    bursts_path = data.new_path("bursts")
    checkpoint = data.new_path("stream")
    service_health.keep_bursts(
        replay_as_stream(data.requests()), bursts_path, checkpoint=checkpoint
    ).awaitTermination()
    return service_health.read_bursts(spark, bursts_path)


STREAM_LOOKUP_RETRY_BURSTS_SQL = """
    WITH gaps AS (
        SELECT *, coalesce(sent_at > lag(sent_at) OVER in_order + INTERVAL 10 MINUTE, true) AS opens
        FROM share_requests WINDOW in_order AS (PARTITION BY url ORDER BY sent_at))
    SELECT url, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS requests
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY sent_at) AS burst FROM gaps)
    GROUP BY url, burst HAVING count(*) > 1"""
