"""Page-day queries: filters and projections, data quality checks and page history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageledger.functions.dates import Day, in_range, on_day
from pageledger.functions.money import weight
from pageledger.functions.tags import has_tag, is_untagged
from pageledger.operators import page_history, quality
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import RANGE_END, RANGE_START, REVENUE_DAY, Dataset


def page_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impressions and impression factor for each page-day."""
    return Dataset(spark, data_dir).page_days().select("url", "date", "pi", "pif")


PAGE_IMPRESSIONS_SQL = "SELECT url, date, pi, pif FROM url_day"


def page_impressions_of_day(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Return the input impressions and impression factors for a single-day revenue run."""
    return page_impressions(spark, data_dir).filter(on_day(day))


PAGE_IMPRESSIONS_OF_DAY_SQL = f"{PAGE_IMPRESSIONS_SQL} WHERE {sql.ON_REVENUE_DAY}"


def page_impressions_in_range(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Return the input impressions and impression factors for a revenue run over ``start <= date < end``."""
    return page_impressions(spark, data_dir).filter(in_range(start, end))


PAGE_IMPRESSIONS_IN_RANGE_SQL = f"{PAGE_IMPRESSIONS_SQL} WHERE {sql.IN_RANGE}"


def effective_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each page-day's allocation weight instead of reading the stored column."""
    return (
        Dataset(spark, data_dir)
        .page_days()
        .select("url", "date", weight().alias("pic"))
    )


EFFECTIVE_IMPRESSIONS_SQL = f"SELECT url, date, {sql.WEIGHT} AS pic FROM url_day"


def page_days_with_tag(
    spark: SparkSession, data_dir: str, tag: str = "channel:android"
) -> DataFrame:
    """Return the page-days eligible for a campaign targeting ``tag``."""
    return (
        Dataset(spark, data_dir).page_days().filter(has_tag(tag)).select("url", "date")
    )


PAGE_DAYS_WITH_TAG_SQL = (
    "SELECT url, date FROM url_day WHERE list_contains(tags, 'channel:android')"
)


def page_days_without_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untagged page-days, which are not eligible for any campaign."""
    return (
        Dataset(spark, data_dir).page_days().filter(is_untagged()).select("url", "date")
    )


PAGE_DAYS_WITHOUT_TAGS_SQL = (
    f"SELECT url, date FROM url_day WHERE len({sql.TAG_SET}) = 0"
)


def page_day_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations that would distort a revenue run, per date. Raise on an invalid schema."""
    return quality.count_daily_violations(Dataset(spark, data_dir).page_days())


PAGE_DAY_QUALITY_REPORT_SQL = f"""
    SELECT date, count(*) AS pages,
           count(*) FILTER (pi IS NULL OR pif IS NULL) AS no_weight,
           count(*) FILTER (pi < 0 OR pif < 0) AS negative,
           count(*) FILTER (pi * pif = 0) AS zero_weight,
           count(*) FILTER (len({sql.TAG_SET}) = 0) AS untagged,
           count(*) FILTER (list_count(tags) > len({sql.TAG_SET})) AS repeated_tag,
           count(*) FILTER (list_has_any(tags, ['invalid', 'processed'])) AS reserved_tag,
           count(*) FILTER (len(list_filter(tags, lambda t: t = '' OR t LIKE ' %' OR t LIKE '% ')) > 0) AS untidy_tag,
           count(*) FILTER (url LIKE '% %' OR NOT regexp_matches(url, '^https?://')) AS bad_url
    FROM url_day GROUP BY date"""


def url_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pages whose traffic and revenue are split across variants of the same normalized URL."""
    return quality.find_duplicate_urls(Dataset(spark, data_dir).page_days())


URL_TWINS_SQL = f"""
    WITH pages AS (SELECT url, sum({sql.WEIGHT}) AS impressions FROM url_day GROUP BY url)
    SELECT url, first(url) OVER (same ORDER BY impressions DESC, url) AS main_url, count(*) OVER same AS spellings,
           impressions, sum(impressions) OVER same AS all_impressions
    FROM pages
    WINDOW same AS (PARTITION BY regexp_replace(lower(trim(split_part(url, '#', 1), ' ')), '^https?://', ''))
    QUALIFY spellings > 1"""


def untagged_page_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages excluded from all campaigns due to missing tags, with their unmonetized impressions."""
    return page_history.untagged_backlog(Dataset(spark, data_dir).page_days())


UNTAGGED_PAGE_BACKLOG_SQL = f"""
    SELECT url, count(*) AS untagged_days, min(date) AS first_date, max(date) AS last_date,
           sum({sql.WEIGHT}) AS impressions, bool_or(date = latest) AS still_untagged
    FROM (SELECT *, max(date) OVER (PARTITION BY url) AS latest FROM url_day)
    WHERE len({sql.TAG_SET}) = 0 GROUP BY url"""


def page_tag_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date intervals in which each page had each tag, to determine campaign eligibility over time."""
    return page_history.tag_intervals(Dataset(spark, data_dir).page_days())


PAGE_TAG_SPELLS_SQL = f"""
    WITH numbered AS (
        SELECT url, date, tags, row_number() OVER life AS place, lead(date) OVER life AS next_date
        FROM url_day WINDOW life AS (PARTITION BY url ORDER BY date)),
    runs AS (
        SELECT *, place - row_number() OVER (PARTITION BY url, tag ORDER BY date) AS run
        FROM (SELECT *, unnest({sql.TAG_SET}) AS tag FROM numbered))
    SELECT url, tag, min(date) AS first_date, max(date) AS last_date, count(*) AS page_days,
           last(next_date ORDER BY date) AS ended_on
    FROM runs GROUP BY url, tag, run"""


def page_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a page's impressions for review, since they divert budget from other pages."""
    return page_history.traffic_spikes(Dataset(spark, data_dir).page_days())


PAGE_TRAFFIC_SPIKES_SQL = """
    SELECT today.url, today.date, today.pi, count(*) AS history_days, median(past.pi::DOUBLE) AS baseline
    FROM url_day today
    JOIN url_day past ON past.url = today.url AND today.date - past.date BETWEEN 1 AND 7 AND past.pi >= 0
    WHERE today.pi >= 100 GROUP BY ALL HAVING history_days >= 3 AND today.pi >= 5 * baseline"""


def share_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page's cumulative share and comment counts into increments between observations."""
    return page_history.counter_increments(Dataset(spark, data_dir).page_days())


SHARE_COUNT_GROWTH_SQL = """
    WITH readings AS (
        SELECT url, date, unnest(map_keys(counts)) AS count_key, unnest(map_values(counts)) AS count_value
        FROM url_day),
    compared AS (
        SELECT *, lag(date) OVER series AS date_before, lag(count_value) OVER series AS value_before,
               max(count_value) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
        FROM readings WHERE count_value IS NOT NULL WINDOW series AS (PARTITION BY url, count_key ORDER BY date))
    SELECT url, date, count_key, count_value,
           CASE WHEN highest IS NOT NULL THEN greatest(count_value - highest, 0) END AS gain,
           (date - date_before)::INT AS days_since, coalesce(count_value < value_before, false) AS dropped
    FROM compared"""
