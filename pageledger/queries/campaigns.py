"""Campaign queries: config validation, spend reports, alternative allocation rules and unsold inventory."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from pageledger.functions.dates import Day, in_range
from pageledger.operators import campaign_reports, inventory, split_rules
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import RANGE_END, RANGE_START, Dataset


def campaign_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the campaign list, flagging duplicate names, invalid budgets and tags that match no pages."""
    dataset = Dataset(spark, data_dir)
    return inventory.validate_campaigns(dataset.page_days(), dataset.campaigns())


CAMPAIGN_LIST_CHECK_SQL = f"""
    WITH {sql.tagged_ctes()},
    reach AS (
        SELECT list_pos, name, tag, budget, count(url) AS page_days, coalesce(sum(weight), 0) AS impressions
        FROM campaigns LEFT JOIN tagged USING (tag) GROUP BY ALL)
    SELECT *, CASE
        WHEN EXISTS (FROM campaigns c WHERE c.name = reach.name AND c.tag = reach.tag AND c.list_pos > reach.list_pos)
            THEN 'overridden'
        WHEN EXISTS (FROM campaigns c WHERE c.name = reach.name AND c.tag <> reach.tag) THEN 'name_reused'
        WHEN budget <= 0 THEN 'no_budget' WHEN page_days = 0 THEN 'no_pages'
        WHEN impressions = 0 THEN 'no_impressions' ELSE 'ok' END AS finding
    FROM reach"""


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spend against budget per campaign and day, with a status explaining any shortfall."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.reconcile_budgets(dataset.page_days(), dataset.campaigns())


BUDGET_RECONCILIATION_SQL = f"""
    WITH {sql.shares()},
    paid AS (SELECT date, list_pos, count(*) AS paid_pages, sum(share) AS spent FROM shares GROUP BY ALL),
    due AS (SELECT *, unnest((SELECT list(DISTINCT date) FROM url_day)) AS date FROM campaigns)
    SELECT date, list_pos, name, budget, coalesce(pages, 0) AS pages, coalesce(paid_pages, 0) AS paid_pages,
           coalesce(spent, 0) AS spent,
           CASE WHEN total IS NULL THEN 'no_pages' WHEN total = 0 THEN 'zero_total'
                WHEN paid.paid_pages = totals.pages THEN 'spent' ELSE 'overridden' END AS status
    FROM due LEFT JOIN totals USING (date, tag) LEFT JOIN paid USING (date, list_pos)"""


def stored_payment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored payments with the current campaign list's allocation to find dates that need rebuilding."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.payment_drift(dataset.page_days(), dataset.campaigns())


STORED_PAYMENT_DRIFT_SQL = f"""
    WITH {sql.revenue_ctes()},
    compared AS (
        FROM (FROM earlier WHERE starts_with(rev_key, 'cp_') AND amount IS NOT NULL)
        FULL JOIN (SELECT url, date, 'cp_' || name AS rev_key, share FROM shares) USING (url, date, rev_key))
    SELECT date, count(share) FILTER (amount IS NULL) AS missing, count(amount) FILTER (share IS NULL) AS unearned,
           count(*) FILTER (abs(amount - share) > 0.000001) AS outdated,
           coalesce(sum(amount), 0) AS stored_amount, coalesce(sum(share), 0) AS due_amount
    FROM (SELECT DISTINCT date FROM url_day) LEFT JOIN compared USING (date) GROUP BY date"""


def campaign_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page payments that differ between the current and revised campaign lists."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.restate(
        dataset.page_days(), dataset.campaigns(), dataset.campaigns("campaigns_revised")
    )


CAMPAIGN_RESTATEMENT_SQL = f"""
    WITH listed AS (WITH {sql.shares()} SELECT url, date, name, share AS old_share FROM shares),
    revised AS (WITH {sql.shares(campaigns="campaigns_revised")} SELECT url, date, name, share AS new_share FROM shares)
    SELECT *, CASE WHEN old_share IS NULL THEN 'added' WHEN new_share IS NULL THEN 'removed' ELSE 'changed' END AS kind
    FROM listed FULL JOIN revised USING (url, date, name)
    WHERE coalesce(abs(old_share - new_share) > 0.000001, true)"""


def campaign_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active days, pages, impressions, spend and CPM for each campaign."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.delivery_report(dataset.page_days(), dataset.campaigns())


CAMPAIGN_DELIVERY_REPORT_SQL = f"""
    WITH {sql.shares()}
    SELECT name, count(DISTINCT date) AS active_days, count(DISTINCT url) AS pages,
           coalesce(sum(weight), 0) AS impressions, coalesce(sum(share), 0) AS spend,
           sum(share) / nullif(sum(weight), 0) * 1000 AS cpm
    FROM (SELECT DISTINCT name FROM campaigns) LEFT JOIN shares USING (name) GROUP BY name"""


def top_pages_per_campaign(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` pages by revenue for each campaign."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.top_pages(dataset.page_days(), dataset.campaigns(), count)


TOP_PAGES_PER_CAMPAIGN_SQL = f"""
    WITH {sql.shares()},
    paid AS (
        SELECT name, url, sum({sql.MICROS})::BIGINT AS revenue_micros, count(*) AS paid_days FROM shares GROUP BY ALL)
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY revenue_micros DESC, url)::INT AS place,
           url, revenue_micros, paid_days
    FROM paid QUALIFY place <= 10"""


def tag_revenue_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign revenue per thousand effective impressions (RPM) for each tag's pages."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.revenue_by_tag(dataset.page_days(), dataset.campaigns())


TAG_REVENUE_YIELD_SQL = f"""
    WITH {sql.shares()}
    SELECT tag, count(*) AS page_days, sum(tagged.weight) AS impressions, sum(revenue) AS revenue,
           sum(revenue) / nullif(sum(tagged.weight), 0) * 1000 AS rpm
    FROM tagged JOIN earnings USING (url, date) GROUP BY tag"""


def site_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page counts, impressions and campaign revenue by section, by site and overall."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.revenue_by_site(dataset.page_days(), dataset.campaigns())


SITE_REVENUE_ROLLUP_SQL = f"""
    WITH {sql.shares()},
    cut AS (
        SELECT *, CASE WHEN regexp_matches(url, '^https?://')
                       THEN string_split(split_part(split_part(url, '?', 1), '#', 1), '/') END AS parts
        FROM earnings),
    placed AS (
        SELECT *, coalesce(lower(parts[3]), '') AS host, CASE WHEN len(parts) > 4 THEN parts[4] ELSE '' END AS section
        FROM cut)
    SELECT ['section', 'host', 'all'][grouping(host) + grouping(section) + 1] AS grain, host, section,
           count(DISTINCT url) AS pages, coalesce(sum(weight), 0) AS impressions, coalesce(sum(revenue), 0) AS revenue
    FROM placed GROUP BY ROLLUP (host, section) HAVING count(*) > 0"""


def revenue_by_source_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly revenue by source, separating newly allocated campaign shares from carried-over amounts."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.weekly_revenue_by_source(
        dataset.page_days(), dataset.campaigns()
    )


REVENUE_BY_SOURCE_WEEKLY_SQL = f"""
    WITH {sql.revenue_ctes()}
    SELECT date_trunc('week', date)::DATE AS week_start, rev_key, count(*) AS page_days,
           coalesce(sum(amount) FILTER (fresh), 0) AS allocated, coalesce(sum(amount) FILTER (NOT fresh), 0) AS carried
    FROM entries GROUP BY ALL"""


def page_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by lifetime campaign revenue to measure revenue concentration."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.revenue_concentration(
        dataset.page_days(), dataset.campaigns()
    )


PAGE_REVENUE_PARETO_SQL = f"""
    WITH {sql.shares()},
    paid AS (
        SELECT url, coalesce(sum({sql.MICROS}), 0)::BIGINT AS revenue_micros
        FROM (SELECT DISTINCT url FROM url_day) LEFT JOIN shares USING (url) GROUP BY url)
    SELECT *, row_number() OVER best AS place,
           sum(revenue_micros) OVER best / nullif(sum(revenue_micros) OVER (), 0) AS running_fraction
    FROM paid WINDOW best AS (ORDER BY revenue_micros DESC, url)"""


def revenue_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of page payments, weighted by amount (monetary unit sampling)."""
    dataset = Dataset(spark, data_dir)
    return campaign_reports.audit_sample(dataset.page_days(), dataset.campaigns())


REVENUE_AUDIT_SAMPLE_SQL = f"""
    WITH {sql.shares()},
    running AS (
        SELECT *, (sum(micros) OVER (PARTITION BY name ORDER BY date, url))::BIGINT AS running_micros
        FROM (SELECT name, date, url, {sql.MICROS} AS micros FROM shares) WHERE micros > 0)
    SELECT *, running_micros // 50000000 - (running_micros - micros) // 50000000 AS hits FROM running WHERE hits > 0"""


def pooled_range_allocation(
    spark: SparkSession, data_dir: str, start: Day = RANGE_START, end: Day = RANGE_END
) -> DataFrame:
    """Allocate each campaign's budget once across a date range instead of once per day."""
    dataset = Dataset(spark, data_dir)
    return split_rules.compute_pooled_shares(
        dataset.page_days().filter(in_range(start, end)), dataset.campaigns()
    )


POOLED_RANGE_ALLOCATION_SQL = f"""
    WITH {sql.tagged_ctes(sql.IN_RANGE)},
    pooled AS (
        SELECT list_pos, url, name, budget, sum(weight) AS impressions
        FROM tagged JOIN campaigns USING (tag) GROUP BY ALL)
    SELECT list_pos, url, name, impressions,
           impressions / nullif(sum(impressions) OVER (PARTITION BY list_pos), 0) * budget AS share
    FROM pooled QUALIFY share IS NOT NULL"""


def exact_micro_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate budgets for billing in integer micro-units that sum exactly to each budget."""
    dataset = Dataset(spark, data_dir)
    return split_rules.compute_exact_micro_shares(
        dataset.page_days(), dataset.campaigns()
    )


EXACT_MICRO_ALLOCATION_SQL = f"""
    WITH {sql.tagged_ctes()},
    entrants AS (
        SELECT list_pos, date, url, floor(budget * 1000000 + 0.5)::HUGEINT AS pot,
               floor(weight * 10000 + 0.5)::HUGEINT AS units
        FROM tagged JOIN campaigns USING (tag) WHERE budget >= 0 AND units > 0),
    claims AS (
        SELECT *, pot * units // sum(units) OVER same AS whole, pot * units % sum(units) OVER same AS remainder
        FROM entrants WINDOW same AS (PARTITION BY list_pos, date)),
    ranked AS (
        SELECT *, row_number() OVER (same ORDER BY remainder DESC, url) <= pot - sum(whole) OVER same AS gains
        FROM claims WINDOW same AS (PARTITION BY list_pos, date))
    SELECT list_pos, date, url, (whole + gains::INT)::BIGINT AS micros FROM ranked"""


def capped_budget_allocation(
    spark: SparkSession, data_dir: str, cap: float = 0.05
) -> DataFrame:
    """Allocate budgets by impressions, limiting each page's fraction to ``cap`` and redistributing the excess."""
    dataset = Dataset(spark, data_dir)
    return split_rules.compute_capped_shares(
        dataset.page_days(), dataset.campaigns(), cap
    )


# A page is capped if its share would exceed the cap after all higher-weight pages have been capped.
CAPPED_BUDGET_ALLOCATION_SQL = f"""
    WITH {sql.tagged_ctes()},
    judged AS (
        SELECT *, count(*) OVER same <= 20
                  OR weight * (21 - row_number() OVER (same ORDER BY weight DESC, url))
                     > sum(weight) OVER (same ORDER BY weight, url DESC) AS capped
        FROM tagged JOIN campaigns USING (tag) WHERE budget > 0 AND weight > 0
        WINDOW same AS (PARTITION BY list_pos, date))
    SELECT list_pos, date, url, weight,
           CASE WHEN capped THEN budget / 20
                ELSE budget * (20 - count(*) FILTER (capped) OVER same) / 20
                     * weight / sum(weight) FILTER (NOT capped) OVER same END AS share
    FROM judged WINDOW same AS (PARTITION BY list_pos, date)"""


def unsold_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unsold impressions per tag and day to identify available inventory."""
    dataset = Dataset(spark, data_dir)
    return inventory.unsold_impressions(dataset.page_days(), dataset.campaigns())


UNSOLD_INVENTORY_SQL = f"""
    WITH {sql.tagged_ctes()},
    sales AS (SELECT DISTINCT url, date, true AS sold FROM tagged JOIN campaigns USING (tag) WHERE budget > 0)
    SELECT date, tag, count(*) FILTER (sold IS NULL) AS unsold_pages,
           sum(weight) FILTER (sold IS NULL) AS unsold_impressions, sum(weight) AS all_impressions
    FROM tagged LEFT JOIN sales USING (url, date) GROUP BY ALL HAVING unsold_pages > 0"""


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in page-days and impressions between pairs of campaigns."""
    dataset = Dataset(spark, data_dir)
    return inventory.overlapping_campaigns(dataset.page_days(), dataset.campaigns())


CAMPAIGN_OVERLAP_SQL = f"""
    WITH {sql.tagged_ctes()},
    covers AS (
        SELECT *, count(*) OVER (PARTITION BY name) AS covered
        FROM (SELECT DISTINCT name, url, date, weight FROM tagged JOIN campaigns USING (tag)))
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared_page_days, sum(a.weight) AS shared_impressions,
           count(*) / (a.covered + b.covered - count(*)) AS jaccard
    FROM covers a JOIN covers b ON a.url = b.url AND a.date = b.date AND a.name < b.name
    GROUP BY a.name, b.name, a.covered, b.covered"""


def campaign_tag_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled tags that exclude pages from a campaign, and report the missed impressions."""
    dataset = Dataset(spark, data_dir)
    return inventory.near_miss_tags(dataset.page_days(), dataset.campaigns())


_PLAIN = (
    f"translate(trim(tag, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

# DuckDB's levenshtein counts bytes, so test edit distance <= 1 by matching all but one character of the longer string.
CAMPAIGN_TAG_NEAR_MISSES_SQL = f"""
    WITH {sql.tagged_ctes()},
    wanted AS (SELECT DISTINCT tag AS campaign_tag, {_PLAIN} AS a FROM campaigns),
    found AS (SELECT DISTINCT tag AS page_tag, {_PLAIN} AS b FROM tagged),
    near AS (
        SELECT campaign_tag, page_tag, greatest(length(a), length(b)) AS n
        FROM wanted JOIN found ON length(b) BETWEEN length(a) - 1 AND length(a) + 1
        WHERE a = b OR list_bool_or(list_transform(range(greatest(length(a), length(b))), lambda i:
            left(a, i) = left(b, i) AND right(a, n - i - 1) = right(b, n - i - 1))))
    SELECT campaign_tag, page_tag, count(*) AS missed_page_days, sum(tagged.weight) AS missed_impressions
    FROM near JOIN tagged ON tag = page_tag JOIN chosen USING (url, date)
    WHERE NOT list_contains({sql.TAG_SET}, campaign_tag) GROUP BY ALL"""
