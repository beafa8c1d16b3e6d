"""Common table expressions (CTEs) shared by the SQL queries, in the DuckDB dialect."""

from __future__ import annotations

from pageledger.queries.dataset import (
    ENRICHMENT_DAY,
    RANGE_END,
    RANGE_START,
    REVENUE_DAY,
)

WEIGHT = "coalesce(pi * pif, 0)"
TAG_SET = "list_distinct(coalesce(tags, []))"
TAG_LIST = f"coalesce(array_to_string(list_sort({TAG_SET}), '|'), '')"
REVS_SUM = "coalesce(list_sum(map_values(revs)), 0)"
COUNTS_SUM = "coalesce(list_sum(map_values(counts)), 0)::BIGINT"
MICROS = "floor(share * 1000000 + 0.5)::BIGINT"

ON_REVENUE_DAY = f"date = DATE '{REVENUE_DAY}'"
ON_ENRICHMENT_DAY = f"date = DATE '{ENRICHMENT_DAY}'"
IN_RANGE = f"date >= DATE '{RANGE_START}' AND date < DATE '{RANGE_END}'"


def tagged_ctes(where: str = "true", source: str = "url_day") -> str:
    """Build the ``chosen`` (filtered page-days with weights) and ``tagged`` (exploded by distinct tag) CTEs."""
    return f"""
    chosen AS (SELECT *, {WEIGHT} AS weight FROM {source} WHERE {where}),
    tagged AS (SELECT url, date, weight, unnest({TAG_SET}) AS tag FROM chosen)"""


def contributions_ctes(where: str = "true", source: str = "url_day") -> str:
    """Build the ``contributions`` CTE: tagged rows plus an ``invalid`` row of weight 1 per untagged page-day."""
    return f"""{tagged_ctes(where, source)},
    contributions AS (
        SELECT * FROM tagged
        UNION ALL SELECT url, date, 1, 'invalid' FROM chosen WHERE len({TAG_SET}) = 0)"""


def shares(
    where: str = "true", source: str = "url_day", campaigns: str = "campaigns"
) -> str:
    """Build the CTEs that allocate campaign budgets to page-days.

    ``totals`` sums weights per date and tag, ``matches`` has one row per page-day and campaign name,
    ``shares`` keeps the non-null allocations, and ``earnings`` sums them per page-day.
    """
    return f"""{tagged_ctes(where, source)},
    totals AS (SELECT date, tag, sum(weight) AS total, count(*) AS pages FROM tagged GROUP BY ALL),
    matches AS (
        SELECT url, date, name, list_pos, tag, weight, total, weight / nullif(total, 0) * budget AS share
        FROM tagged JOIN totals USING (date, tag) JOIN {campaigns} USING (tag)
        QUALIFY row_number() OVER (PARTITION BY url, date, name ORDER BY list_pos DESC) = 1),
    shares AS (SELECT * FROM matches WHERE share IS NOT NULL),
    earnings AS (
        SELECT url, date, chosen.weight, count(share) AS n_shares, coalesce(sum(share), 0) AS revenue
        FROM chosen LEFT JOIN shares USING (url, date) GROUP BY ALL)"""


def revenue_ctes(
    where: str = "true",
    source: str = "url_day",
    campaigns: str = "campaigns",
    keep: str = "true",
) -> str:
    """Build the revenue CTEs.

    ``entries`` holds the revenue map entries after allocation, and ``allocated`` sums them per page-day in key order.
    """
    return f"""{shares(where, source, campaigns)},
    earlier AS (SELECT url, date, unnest(map_keys(revs)) AS rev_key, unnest(map_values(revs)) AS amount FROM chosen),
    entries AS (
        SELECT url, date, 'cp_' || name AS rev_key, share AS amount, true AS fresh FROM shares
        UNION ALL
        SELECT *, false FROM earlier
        ANTI JOIN (SELECT url, date, 'cp_' || name AS rev_key FROM matches) USING (url, date, rev_key)
        WHERE amount IS NOT NULL AND {keep}),
    sums AS (
        SELECT url, date, count(*) AS n_revs, list_reduce(list(amount ORDER BY rev_key), lambda a, b: a + b) AS rev
        FROM entries GROUP BY url, date),
    allocated AS (
        SELECT url, date, coalesce(n_revs, 0) AS n_revs, coalesce(sums.rev, 0) AS rev
        FROM chosen LEFT JOIN sums USING (url, date))"""


# Deduplicate responses, classify their outcomes, and select the latest valid response per URL.
LATEST_RESPONSE_CTES = """
    documents AS (
        SELECT DISTINCT request_id, url, received_at, coalesce(http_status BETWEEN 200 AND 299, false) AS http_ok,
               CASE WHEN json_valid(body) THEN body END AS document
        FROM share_responses),
    found AS (SELECT *, json_extract(document, '$[0].result.metadata.globalCounts.count') AS number FROM documents),
    outcomes AS (
        SELECT *, CASE WHEN NOT http_ok THEN 'http_error' WHEN document IS NULL THEN 'malformed'
                       WHEN json_type(number) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'ok' ELSE 'missing' END AS outcome
        FROM found),
    usable AS (
        SELECT request_id, url, received_at, try_cast(trunc(try_cast(number AS DOUBLE)) AS BIGINT) AS looked_up
        FROM outcomes WHERE outcome = 'ok'),
    winners AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at DESC, request_id DESC) = 1)"""


def enriched(where: str = "true", source: str = "url_day") -> str:
    """Build the ``enriched`` CTE: page-days with their latest share count and the enrichment marker tag.

    Page-days without a valid response are unchanged and have a null ``request_id``.
    """
    return f"""{LATEST_RESPONSE_CTES},
    enriched AS (
        SELECT page.* REPLACE (
                   CASE WHEN request_id IS NULL THEN counts
                        ELSE map_concat(coalesce(counts, MAP {{}}), MAP {{'gp_shares': looked_up}}) END AS counts,
                   CASE WHEN request_id IS NULL THEN tags ELSE list_append({TAG_SET}, 'gpenriched:v3') END AS tags),
               request_id
        FROM {source} AS page LEFT JOIN (FROM winners WHERE looked_up IS NOT NULL) USING (url) WHERE {where})"""


def _last_non_null_sql(column: str) -> str:
    return f"last({column} ORDER BY written_at, write_id) FILTER ({column} IS NOT NULL) AS {column}"


# Take the latest non-null write per page-day and column, then merge those values into the page-days.
CORRECTED_CTES = f"""
    cells AS (
        SELECT url, date, {", ".join(_last_non_null_sql(column) for column in ("pi", "pif", "tags", "counts"))},
               max(written_at) AS last_written_at
        FROM url_day_writes WHERE url IS NOT NULL AND date IS NOT NULL GROUP BY url, date),
    corrected AS (
        SELECT url, date, revs, rev, coalesce(cells.pi, page.pi) AS pi, coalesce(cells.pif, page.pif) AS pif,
               coalesce(cells.tags, page.tags) AS tags, coalesce(cells.counts, page.counts) AS counts
        FROM url_day AS page FULL JOIN cells USING (url, date))"""

# Distinct (url, tag) pairs across all dates, page counts per tag, and co-occurrence counts per tag pair.
TAG_PAIR_CTES = f"""{tagged_ctes()},
    links AS (SELECT DISTINCT url, tag FROM tagged),
    sizes AS (SELECT tag, count(*) AS pages FROM links GROUP BY tag),
    together AS (
        SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pages_both, size_a.pages AS pages_a, size_b.pages AS pages_b
        FROM links a JOIN links b ON a.url = b.url AND a.tag < b.tag
        JOIN sizes size_a ON size_a.tag = a.tag JOIN sizes size_b ON size_b.tag = b.tag
        GROUP BY ALL)"""
