"""Share count queries: requests, responses, and page enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, as_date, on_day
from pageledger.functions.maps import non_null_entries, sum_counts
from pageledger.functions.tags import tag_list, tag_set
from pageledger.jobs.enrichment import (
    enrich_day,
    export_requests,
    look_up_and_enrich,
    look_up_day,
    request_files,
)
from pageledger.operators import share_counts
from pageledger.operators.share_counts import SHARES_KEY
from pageledger.plans.scratch import materialize_with_metrics
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import ENRICHMENT_DAY, Dataset, read_table
from pageledger.sources.share_service import RecordedService, ShareService

TRIAL_PAGES = 10


def request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the share-count request body for each distinct URL."""
    urls_df = Dataset(spark, data_dir).page_days().select("url").distinct()
    return urls_df.withColumn("body", share_counts.build_request_body())


_BODY = """to_json([{
    method: 'pos.plusones.get', id: 'p',
    params: {nolog: true, id: url, source: 'widget', userId: '@viewer', groupId: '@self'},
    jsonrpc: '2.0', key: 'p', apiVersion: 'v1'}])::VARCHAR"""

REQUEST_BODIES_SQL = f"SELECT DISTINCT url, {_BODY} AS body FROM url_day"


def share_request_export(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Export the requests for one day's pages to files and read them back."""
    data = Dataset(spark, data_dir)
    export_dir = data.new_path("requests")
    export_requests(spark, data.path(), export_dir, day=day)
    return request_files(spark, export_dir).read([as_date(day)]).select("url", "body")


SHARE_REQUEST_EXPORT_SQL = (
    f"SELECT url, {_BODY} AS body FROM url_day WHERE {sql.ON_ENRICHMENT_DAY}"
)


def _recorded_service(data: Dataset) -> RecordedService:
    # No requests are sent, so the endpoint and API key are placeholders.
    return RecordedService(
        ShareService("https://shares.invalid/rpc", "rehearsal"), data.replies(run=1)
    )


def share_lookup_live(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Look up one day's pages against recorded service responses and return the parsed call log."""
    data = Dataset(spark, data_dir)
    calls_path = data.new_path("calls")
    num_tasks = spark.sparkContext.defaultParallelism
    look_up_day(
        spark,
        data.path(),
        calls_path,
        day=day,
        service=_recorded_service(data),
        tasks=num_tasks,
    )
    parsed_df = share_counts.parse_responses(read_table(spark, calls_path))
    return parsed_df.select("url", "date", "http_status", "outcome", "shares")


# The calls from one lookup run, named share_responses because the shared CTEs read from that table.
_CALLS = f"""
    share_responses AS (
        SELECT 0 AS request_id, url, date AS received_at, http_status, body
        FROM url_day LEFT JOIN (FROM share_service WHERE run_no = 1 AND delay_ms <= 10000) USING (url)
        WHERE {sql.ON_ENRICHMENT_DAY})"""

SHARE_LOOKUP_LIVE_SQL = f"""
    WITH {_CALLS}, {sql.LATEST_RESPONSE_CTES}
    SELECT url, received_at AS date, http_status, outcome,
           CASE WHEN outcome = 'ok' THEN try_cast(number AS DOUBLE) END AS shares
    FROM outcomes JOIN share_responses USING (url, received_at)"""


def share_lookup_enrich_job(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Look up and enrich one day's pages in a single run using recorded responses, and return the saved rows."""
    data = Dataset(spark, data_dir)
    table_path = data.working_copy()
    calls_path = data.new_path("calls")
    tasks = spark.sparkContext.defaultParallelism
    look_up_and_enrich(
        spark,
        table_path,
        day=day,
        service=_recorded_service(data),
        call_table=calls_path,
        tasks=tasks,
    )
    latest_counts_df = share_counts.get_latest_counts(
        read_table(spark, calls_path)
    ).select("url", "shares")
    saved_df = read_table(spark, table_path, day).join(latest_counts_df, "url", "left")
    count_cols = [
        F.col("counts")[SHARES_KEY].alias(SHARES_KEY),
        sum_counts("counts").alias("counts_sum"),
    ]
    return saved_df.select(
        "url",
        F.col("shares").isNotNull().alias("enriched"),
        *count_cols,
        tag_list().alias("tag_list"),
    )


SHARE_LOOKUP_ENRICH_JOB_SQL = f"""
    WITH {_CALLS}, {sql.enriched(sql.ON_ENRICHMENT_DAY)}
    SELECT url, request_id IS NOT NULL AS enriched, counts['gp_shares'] AS gp_shares, {sql.COUNTS_SUM} AS counts_sum,
           {sql.TAG_LIST} AS tag_list
    FROM enriched"""


def share_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share count or failure reason for each stored response."""
    return share_counts.response_outcomes(Dataset(spark, data_dir).responses())


SHARE_RESPONSE_OUTCOMES_SQL = f"""
    WITH {sql.LATEST_RESPONSE_CTES}
    SELECT request_id, url, outcome, CASE WHEN outcome = 'ok' THEN try_cast(number AS DOUBLE) END AS shares
    FROM outcomes"""


def trial_pages(
    spark: SparkSession,
    data_dir: str,
    day: Day = ENRICHMENT_DAY,
    limit: int = TRIAL_PAGES,
) -> DataFrame:
    """Return the pages that an enrichment run with a row limit would select."""
    pages_df = Dataset(spark, data_dir).page_days().filter(on_day(day))
    return share_counts.limit_page_days(pages_df, limit).select("url", "date")


_TRIAL = f"(SELECT * FROM url_day WHERE {sql.ON_ENRICHMENT_DAY} ORDER BY url LIMIT {TRIAL_PAGES})"

TRIAL_PAGES_SQL = f"SELECT url, date FROM {_TRIAL}"


def trial_page_count(
    spark: SparkSession,
    data_dir: str,
    day: Day = ENRICHMENT_DAY,
    limit: int = TRIAL_PAGES,
) -> DataFrame:
    """Count the pages that an enrichment run with a row limit would select."""
    return trial_pages(spark, data_dir, day, limit).agg(F.count("*").alias("n"))


TRIAL_PAGE_COUNT_SQL = f"SELECT count(*) AS n FROM {_TRIAL}"


def share_enrichment_trial(
    spark: SparkSession,
    data_dir: str,
    day: Day = ENRICHMENT_DAY,
    limit: int = TRIAL_PAGES,
) -> DataFrame:
    """Preview enrichment on the first ``limit`` pages of a day, as a dry run before the full job."""
    data = Dataset(spark, data_dir)
    pages_df = (
        data.page_days().filter(on_day(day)).select("url", "date", "counts", "tags")
    )
    selected_df, metrics = materialize_with_metrics(
        share_counts.limit_page_days(pages_df, limit), pages=F.count("*")
    )
    shares_col = F.col("counts")[SHARES_KEY]
    return share_counts.enrich(
        selected_df.withColumn("old_shares", shares_col), data.responses()
    ).select(
        "url",
        "enriched",
        "old_shares",
        shares_col.alias("new_shares"),
        tag_list().alias("tag_list"),
        F.lit(metrics["pages"]).cast("bigint").alias("selected"),
    )


SHARE_ENRICHMENT_TRIAL_SQL = f"""
    WITH {sql.enriched(source=_TRIAL)}
    SELECT url, request_id IS NOT NULL AS enriched, old_shares, counts['gp_shares'] AS new_shares,
           {sql.TAG_LIST} AS tag_list, count(*) OVER () AS selected
    FROM enriched JOIN (SELECT url, counts['gp_shares'] AS old_shares FROM {_TRIAL}) USING (url)"""


def _enrich_day_pages(data: Dataset, day: Day) -> DataFrame:
    return share_counts.enrich(
        data.page_days().filter(on_day(day)), data.responses()
    ).filter("enriched")


def enriched_counts(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Return the counters that enrichment would write for pages with a valid response."""
    return _enrich_day_pages(Dataset(spark, data_dir), day).select(
        "url", "date", F.explode("counts")
    )


ENRICHED_COUNTS_SQL = f"""
    WITH {sql.enriched(sql.ON_ENRICHMENT_DAY)}
    SELECT * FROM (
        SELECT url, date, unnest(map_keys(counts)) AS key, unnest(map_values(counts)) AS value
        FROM enriched WHERE request_id IS NOT NULL)
    WHERE value IS NOT NULL"""


def enriched_tags(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Return the tags that enrichment would write for pages with a valid response."""
    return _enrich_day_pages(Dataset(spark, data_dir), day).select(
        "url", "date", F.explode("tags").alias("tag")
    )


ENRICHED_TAGS_SQL = f"""
    WITH {sql.enriched(sql.ON_ENRICHMENT_DAY)}
    SELECT url, date, unnest({sql.TAG_SET}) AS tag FROM enriched WHERE request_id IS NOT NULL"""


def _run_enrichment_day(data: Dataset, day: Day) -> str:
    table_path = data.working_copy()
    enrich_day(data.spark, table_path, day=day, responses=data.responses())
    return table_path


def share_enrichment_job(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Enrich one day in place, and return all of its saved counters with each page's tags."""
    saved_df = read_table(
        spark, _run_enrichment_day(Dataset(spark, data_dir), day), day
    )
    exploded_counts = F.explode_outer(non_null_entries("counts")).alias(
        "count_key", "count_value"
    )
    return saved_df.select("url", "date", exploded_counts, tag_list().alias("tag_list"))


SHARE_ENRICHMENT_JOB_SQL = f"""
    WITH {sql.enriched(sql.ON_ENRICHMENT_DAY)},
    counters AS (
        SELECT url, unnest(map_keys(counts)) AS count_key, unnest(map_values(counts)) AS count_value FROM enriched)
    SELECT url, date, count_key, count_value, {sql.TAG_LIST} AS tag_list
    FROM enriched LEFT JOIN (FROM counters WHERE count_value IS NOT NULL) USING (url)"""


def tags_after_enrichment(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Enrich one day in place and return the tags for all dates. Only that day gets the enrichment marker tag."""
    saved_df = read_table(spark, _run_enrichment_day(Dataset(spark, data_dir), day))
    return saved_df.select("url", "date", F.explode(tag_set()).alias("tag"))


TAGS_AFTER_ENRICHMENT_SQL = f"""
    WITH {sql.enriched(sql.ON_ENRICHMENT_DAY)}
    SELECT url, date, unnest({sql.TAG_SET}) AS tag FROM enriched
    UNION ALL SELECT url, date, unnest({sql.TAG_SET}) FROM url_day WHERE NOT {sql.ON_ENRICHMENT_DAY}"""


def share_enrichment_into_mirror(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Upsert one day's enriched pages into a populated mirror table and return the full table."""
    data = Dataset(spark, data_dir)
    mirror_path = data.working_copy("url_day_mirror")
    enrich_day(spark, data.path(), mirror_path, day=day, responses=data.responses())
    count_cols = [
        F.col("counts")[SHARES_KEY].alias(SHARES_KEY),
        sum_counts("counts").alias("counts_sum"),
    ]
    return read_table(spark, mirror_path).select(
        "url", "date", "pi", "rev", *count_cols, tag_list().alias("tag_list")
    )


SHARE_ENRICHMENT_INTO_MIRROR_SQL = f"""
    WITH {sql.enriched(f"{sql.ON_ENRICHMENT_DAY} AND request_id IS NOT NULL")},
    saved AS (
        SELECT url, date, mirror.pi, mirror.rev, coalesce(enriched.counts, mirror.counts) AS counts,
               coalesce(enriched.tags, mirror.tags) AS tags
        FROM url_day_mirror AS mirror FULL JOIN enriched USING (url, date))
    SELECT url, date, pi, rev, counts['gp_shares'] AS gp_shares, {sql.COUNTS_SUM} AS counts_sum,
           {sql.TAG_LIST} AS tag_list
    FROM saved"""


def share_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that still need a lookup, with their previous attempts and impressions."""
    data = Dataset(spark, data_dir)
    return share_counts.lookup_backlog(
        data.page_days(), data.requests(), data.responses()
    )


SHARE_LOOKUP_BACKLOG_SQL = f"""
    WITH {sql.LATEST_RESPONSE_CTES},
    latest AS (
        SELECT url, tags, date AS last_date, sum({sql.WEIGHT}) OVER (PARTITION BY url) AS impressions FROM url_day
        QUALIFY date = max(date) OVER (PARTITION BY url))
    SELECT url, last_date, impressions, count(sent_at) AS attempts, max(sent_at) AS last_sent_at
    FROM latest ANTI JOIN winners USING (url) LEFT JOIN share_requests USING (url)
    WHERE NOT list_contains({sql.TAG_SET}, 'gpenriched:v3') GROUP BY ALL"""


def share_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page-day with its latest share count as of the end of that day."""
    data = Dataset(spark, data_dir)
    return share_counts.counts_as_of(data.page_days(), data.responses())


SHARE_COUNTS_AS_OF_SQL = f"""
    WITH {sql.LATEST_RESPONSE_CTES}
    SELECT page.url, date, looked_up AS gp_shares, request_id, (date - received_at::DATE)::INT AS age_days
    FROM url_day AS page LEFT JOIN usable ON usable.url = page.url AND received_at::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY page.url, date ORDER BY received_at DESC, request_id DESC) = 1"""
