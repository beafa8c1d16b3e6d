"""Approximate and model-based queries: reach, quantiles, heavy hitters, forecasts and missing-value imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageledger.functions.dates import Day
from pageledger.jobs.derived_tables import save_reach_summaries
from pageledger.models.channels import predict_channels
from pageledger.models.share_estimates import estimate_share_counts
from pageledger.models.topics import suggest_topics
from pageledger.models.traffic import fit_decay, forecast_channels
from pageledger.operators import sketches
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import Dataset, read_table

FORECAST_START = "2015-10-19"


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages per tag and week."""
    return sketches.weekly_tag_reach(Dataset(spark, data_dir).page_days())


def approx_campaign_reach_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per campaign and day, then use them to estimate distinct pages over a rolling 7-day window."""
    dataset = Dataset(spark, data_dir)
    summaries_path = dataset.new_path("reach")
    save_reach_summaries(
        spark, dataset.path(), summaries_path, campaigns=dataset.campaigns()
    )
    return sketches.estimate_rolling_reach(read_table(spark, summaries_path))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of campaign revenue per page."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_revenue_quantiles(dataset.page_days(), dataset.campaigns())


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags with at least 0.5% of the impressions summed over all tags, regardless of tag cardinality."""
    return sketches.find_heavy_hitter_tags(Dataset(spark, data_dir).page_days())


APPROX_HEAVY_TAGS_SQL = f"""
    SELECT tag, sum(pi)::BIGINT AS impressions FROM (SELECT pi, unnest({sql.TAG_SET}) AS tag FROM url_day WHERE pi > 0)
    GROUP BY tag QUALIFY 200 * sum(pi) >= sum(sum(pi)) OVER ()"""


def channel_impression_forecast(
    spark: SparkSession, data_dir: str, first_day: Day = FORECAST_START
) -> DataFrame:
    """Forecast a week of daily effective impressions per channel for campaign pricing, alongside actuals."""
    return forecast_channels(Dataset(spark, data_dir).page_days(), first_day)


CHANNEL_IMPRESSION_FORECAST_SQL = f"""
    WITH {sql.tagged_ctes()},
    channels AS (SELECT DISTINCT tag FROM tagged WHERE starts_with(tag, 'channel:') AND date < DATE '{FORECAST_START}'),
    calendar AS (SELECT tag, DATE '{FORECAST_START}' + unnest(range(-35, 7))::INT AS date FROM channels),
    series AS (
        SELECT tag AS channel, date, date < DATE '{FORECAST_START}' AS past, coalesce(sum(weight), 0) AS actual
        FROM calendar LEFT JOIN tagged USING (tag, date) GROUP BY ALL)
    SELECT channel, date, actual, sum(actual) FILTER (past) OVER (PARTITION BY channel) / 35 AS baseline,
           greatest(median(actual) FILTER (past) OVER (PARTITION BY channel, isodow(date) > 5), 0) AS forecast
    FROM series QUALIFY NOT past"""


def traffic_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit impression decay against page age for each tag to estimate how long its inventory lasts."""
    return fit_decay(Dataset(spark, data_dir).page_days())


TRAFFIC_DECAY_FIT_SQL = f"""
    WITH aged AS (SELECT pi, tags, date - min(date) OVER (PARTITION BY url) AS age FROM url_day),
    points AS (SELECT unnest({sql.TAG_SET}) AS tag, ln(1 + age) AS x, ln(pi) AS y FROM aged WHERE pi > 0)
    SELECT tag, count(*) AS points, exp(regr_intercept(y, x)) AS first_day, pow(8, regr_slope(y, x)) AS week_retention
    FROM points GROUP BY tag HAVING count(*) >= 30 AND count(DISTINCT x) >= 2"""


def channel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on URLs and predict channels for pages that miss campaigns because they have none."""
    return predict_channels(Dataset(spark, data_dir).page_days())


def share_count_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate share counts from traffic and tags for pages whose lookups failed or never ran."""
    dataset = Dataset(spark, data_dir)
    return estimate_share_counts(dataset.page_days(), dataset.responses())


def page_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most likely missing topic tags for each page, so it can qualify for more campaigns."""
    return suggest_topics(Dataset(spark, data_dir).page_days())
