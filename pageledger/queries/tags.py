"""Tag queries: impression totals, trends, and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, in_range, on_day
from pageledger.functions.tags import is_untagged
from pageledger.jobs.derived_tables import (
    save_tag_index,
    save_tag_totals,
    upsert_tag_totals,
)
from pageledger.operators import impressions, tag_graph
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import (
    RANGE_END,
    RANGE_START,
    REVENUE_DAY,
    Dataset,
    read_table,
)


def tag_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page-day's contribution to its tags' totals. Untagged page-days add 1 to ``invalid``."""
    return impressions.tag_contributions(
        Dataset(spark, data_dir).page_days(), "url", "date"
    )


TAG_CONTRIBUTIONS_SQL = (
    f"WITH {sql.contributions_ctes()} SELECT url, date, tag, weight FROM contributions"
)


def tag_totals_of_day(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Sum effective impressions per tag for one day."""
    return impressions.tag_totals(
        Dataset(spark, data_dir).page_days().filter(on_day(day))
    ).drop("page_days")


TAG_TOTALS_OF_DAY_SQL = f"""
    WITH {sql.contributions_ctes(sql.ON_REVENUE_DAY)}
    SELECT date, tag, sum(weight) AS total FROM contributions GROUP BY ALL"""


def tag_totals_in_range(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Sum effective impressions per tag and day for ``start <= date < end``."""
    return impressions.tag_totals(
        Dataset(spark, data_dir).page_days().filter(in_range(start, end))
    ).drop("page_days")


TAG_TOTALS_IN_RANGE_SQL = f"""
    WITH {sql.contributions_ctes(sql.IN_RANGE)}
    SELECT date, tag, sum(weight) AS total FROM contributions GROUP BY ALL"""


def tag_totals_job(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Write daily tag totals for a date range to a table and read it back."""
    data = Dataset(spark, data_dir)
    totals_path = data.new_path("tag_totals")
    save_tag_totals(spark, data.path(), totals_path, start=start, end=end)
    return read_table(spark, totals_path).select("tag", "date", "pi")


TAG_TOTALS_JOB_SQL = f"SELECT tag, date, total AS pi FROM ({TAG_TOTALS_IN_RANGE_SQL})"


def tag_totals_into_store(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Upsert tag totals from the full mirror, then from a date range of the main table, and return the merged table."""
    data = Dataset(spark, data_dir)
    totals_path = data.new_path("tag_totals")
    upsert_tag_totals(spark, data.path("url_day_mirror"), totals_path)
    upsert_tag_totals(spark, data.path(), totals_path, start=start, end=end)
    return read_table(spark, totals_path).select("tag", "date", "pi")


TAG_TOTALS_INTO_STORE_SQL = f"""
    WITH newer AS ({TAG_TOTALS_JOB_SQL}),
    older AS (
        WITH {sql.contributions_ctes(source="url_day_mirror")}
        SELECT tag, date, sum(weight) AS pi FROM contributions GROUP BY ALL)
    FROM newer UNION ALL FROM older ANTI JOIN newer USING (tag, date)"""


def tag_totals_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return effective impressions and row counts per tag across all dates."""
    return impressions.tag_totals(Dataset(spark, data_dir).page_days(), per=())


TAG_TOTALS_ALL_DATES_SQL = f"""
    WITH {sql.contributions_ctes()}
    SELECT tag, sum(weight) AS total, count(*) AS page_days FROM contributions GROUP BY tag"""


def tag_totals_with_processed(
    spark: SparkSession, data_dir: str, day: Day = REVENUE_DAY
) -> DataFrame:
    """Return one day's tag totals, counting tagged rows under ``processed`` and untagged rows under ``invalid``."""
    page_days_df = Dataset(spark, data_dir).page_days().filter(on_day(day))
    return impressions.tag_totals(page_days_df, per=(), count_processed=True).drop(
        "page_days"
    )


TAG_TOTALS_WITH_PROCESSED_SQL = f"""
    WITH {sql.contributions_ctes(sql.ON_REVENUE_DAY)}
    SELECT tag, sum(weight) AS total
    FROM (SELECT tag, weight FROM contributions
          UNION ALL SELECT 'processed', 1 FROM chosen WHERE len({sql.TAG_SET}) > 0)
    GROUP BY tag"""


def untagged_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count untagged rows per date, excluding pages with a literal ``invalid`` tag."""
    return (
        Dataset(spark, data_dir)
        .page_days()
        .groupBy("date")
        .agg(F.count_if(is_untagged()).alias("n"))
    )


UNTAGGED_PAGES_PER_DAY_SQL = f"SELECT date, count(*) FILTER (len({sql.TAG_SET}) = 0) AS n FROM url_day GROUP BY date"


def tagged_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagged rows per date, without adding the weight of pages with a literal ``processed`` tag."""
    return (
        Dataset(spark, data_dir)
        .page_days()
        .groupBy("date")
        .agg(F.count_if(~is_untagged()).alias("n"))
    )


TAGGED_PAGES_PER_DAY_SQL = f"SELECT date, count(*) FILTER (len({sql.TAG_SET}) > 0) AS n FROM url_day GROUP BY date"


def tag_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily tag-to-page index, with each page's fraction of the tag's impressions."""
    data = Dataset(spark, data_dir)
    index_path = data.new_path("tag_index")
    save_tag_index(spark, data.path(), index_path)
    return read_table(spark, index_path).select(
        "tag", "date", "url", "weight", "fraction"
    )


TAG_PAGE_INDEX_SQL = f"""
    WITH {sql.contributions_ctes()}
    SELECT tag, date, url, weight, weight / nullif(sum(weight) OVER (PARTITION BY tag, date), 0) AS fraction
    FROM contributions"""


def tag_rolling_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily effective impressions per tag, with a rolling seven-day total and week-over-week ratio."""
    return impressions.rolling_impressions(Dataset(spark, data_dir).page_days())


TAG_ROLLING_IMPRESSIONS_SQL = f"""
    WITH {sql.tagged_ctes()},
    daily AS (SELECT tag, date, sum(weight) AS impressions FROM tagged GROUP BY ALL),
    weeks AS (
        SELECT today.*, sum(past.impressions) FILTER (today.date - past.date <= 6) AS last_7_days,
               coalesce(sum(past.impressions) FILTER (today.date - past.date > 6), 0) AS prior_7_days
        FROM daily today JOIN daily past ON past.tag = today.tag AND today.date - past.date BETWEEN 0 AND 13
        GROUP BY ALL)
    SELECT *, last_7_days / nullif(prior_7_days, 0) AS trend FROM weeks"""


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur on at least three pages, to help broaden campaign targeting."""
    return tag_graph.cooccurring_tags(Dataset(spark, data_dir).page_days())


TAG_COOCCURRENCE_SQL = f"""
    WITH {sql.TAG_PAIR_CTES}
    SELECT *, pages_both * (SELECT count(DISTINCT url) FROM url_day) / (pages_a * pages_b) AS lift
    FROM together WHERE pages_both >= 3"""


def tag_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into sellable packages: connected components of tags whose page sets are similar."""
    return tag_graph.cluster_tags(Dataset(spark, data_dir).page_days())


TAG_PACKAGES_SQL = f"""
    WITH RECURSIVE {sql.TAG_PAIR_CTES},
    tied AS (
        SELECT unnest([tag_a, tag_b]) AS member, unnest([tag_b, tag_a]) AS neighbour FROM together
        WHERE pages_both >= 2 AND 4 * pages_both >= pages_a + pages_b - pages_both),
    reach AS (
        SELECT tag, tag AS member FROM sizes
        UNION SELECT tag, neighbour FROM reach JOIN tied USING (member))
    SELECT tag, pages, min(member) AS package, count(*) AS package_size
    FROM sizes JOIN reach USING (tag) GROUP BY ALL"""


def channel_from_story_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing page channels from the nearest pages linked by story tags."""
    return tag_graph.find_nearest_channels(Dataset(spark, data_dir).page_days())


CHANNEL_FROM_STORY_LINKS_SQL = f"""
    WITH RECURSIVE {sql.tagged_ctes()},
    stories AS (SELECT DISTINCT url, tag FROM tagged WHERE starts_with(tag, 'story:')),
    nearest (url, hops, channel) USING KEY (url) AS (
        SELECT url, 0, min(tag) FROM tagged WHERE starts_with(tag, 'channel:') GROUP BY url
        UNION ALL
        SELECT url, min(hops) + 1, min(channel)
        FROM (SELECT tag, min(hops) AS hops, min(channel) AS channel FROM nearest JOIN stories USING (url) GROUP BY tag)
        JOIN stories USING (tag)
        WHERE url NOT IN (SELECT url FROM recurring.nearest) GROUP BY url)
    SELECT url, hops, channel FROM (SELECT DISTINCT url FROM url_day) LEFT JOIN nearest USING (url)
    WHERE hops IS DISTINCT FROM 0"""


def campaign_tag_affinity(
    spark: SparkSession, data_dir: str, tag: str = "channel:android"
) -> DataFrame:
    """Score all tags by personalized PageRank from a campaign's tag over shared pages, to find more inventory."""
    return tag_graph.compute_tag_affinity(Dataset(spark, data_dir).page_days(), tag)


def _affinity_iteration_cte(step: int) -> str:
    return f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT tag, count(*) AS pages,
               0.85::DOUBLE * sum(passed) + 0.15::DOUBLE * (tag = 'channel:android')::INT AS score
        FROM (SELECT tag, avg(score / pages) OVER (PARTITION BY url) AS passed
              FROM links JOIN scores_{step} USING (tag))
        GROUP BY tag)"""


CAMPAIGN_TAG_AFFINITY_SQL = f"""
    WITH {sql.TAG_PAIR_CTES},
    scores_0 AS (SELECT *, (tag = 'channel:android')::DOUBLE AS score FROM sizes),
    {",".join(_affinity_iteration_cte(step) for step in range(10))}
    SELECT * FROM scores_10"""
