"""Page-day table maintenance queries: copy, load, correct, repair, archive and merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, as_date
from pageledger.functions.maps import non_null_entries, sum_amounts, sum_counts
from pageledger.functions.tags import tag_list, tag_set
from pageledger.jobs import consolidation, ingest, repairs
from pageledger.jobs.copy import copy_table
from pageledger.operators.column_writes import summarize_late_writes
from pageledger.operators.dump_lines import LOADED
from pageledger.operators.folding import as_weeks
from pageledger.operators.quality import diff_page_days
from pageledger.operators.share_counts import SHARES_KEY
from pageledger.queries import sql_parts as sql
from pageledger.queries.dataset import ENRICHMENT_DAY, RANGE_START, Dataset, read_table


def table_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the page-day table and return a projection of the copy that distinguishes null from empty collections."""
    copied_df = read_table(spark, Dataset(spark, data_dir).working_copy())
    return copied_df.select(
        *["url", "date", "pi", "pif", "pic", "rev"],
        *[
            F.when(F.col(name).isNotNull(), F.size(name)).alias(f"n_{name}")
            for name in ("tags", "revs", "counts")
        ],
        F.array_join("tags", "|").alias("tag_list"),
        F.when(F.col("revs").isNotNull(), sum_amounts("revs")).alias("revs_sum"),
        F.when(F.col("counts").isNotNull(), sum_counts("counts")).alias("counts_sum"),
    )


TABLE_COPY_JOB_SQL = f"""
    SELECT url, date, pi, pif, pic, rev,
           len(tags)::INT AS n_tags, cardinality(revs)::INT AS n_revs, cardinality(counts)::INT AS n_counts,
           CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, '|'), '') END AS tag_list,
           CASE WHEN revs IS NOT NULL THEN {sql.REVS_SUM} END AS revs_sum,
           CASE WHEN counts IS NOT NULL THEN {sql.COUNTS_SUM} END AS counts_sum
    FROM url_day"""


def table_copy_into_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the page-days into a non-empty mirror table and return the full mirror."""
    dataset = Dataset(spark, data_dir)
    mirror = dataset.working_copy("url_day_mirror")
    copy_table(spark, dataset.path(), mirror)
    sum_cols = [
        sum_amounts("revs").alias("revs_sum"),
        sum_counts("counts").alias("counts_sum"),
    ]
    mirror_df = read_table(spark, mirror)
    return mirror_df.select(
        "url",
        "date",
        "pi",
        "pif",
        "pic",
        "rev",
        tag_list().alias("tag_list"),
        *sum_cols,
    )


TABLE_COPY_INTO_MIRROR_SQL = f"""
    SELECT url, date, pi, pif, pic, rev, {sql.TAG_LIST} AS tag_list,
           {sql.REVS_SUM} AS revs_sum, {sql.COUNTS_SUM} AS counts_sum
    FROM (FROM url_day UNION ALL BY NAME FROM url_day_mirror ANTI JOIN url_day USING (url, date))"""


def mirror_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the page-day table and its mirror, listing the mismatched columns."""
    dataset = Dataset(spark, data_dir)
    return diff_page_days(dataset.page_days(), dataset.page_days("url_day_mirror"))


_COMPARED = ("tags", "revs", "rev", "pic", "pif", "pi", "counts")
_COMPARABLE = f"""* REPLACE (
    list_sort({sql.TAG_SET}) AS tags,
    list_sort(list_filter(coalesce(map_entries(revs), []), lambda e: e.value IS NOT NULL)) AS revs,
    list_sort(list_filter(coalesce(map_entries(counts), []), lambda e: e.value IS NOT NULL)) AS counts)"""
_UNEQUAL = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _COMPARED
)

MIRROR_DIFF_SQL = f"""
    SELECT url, date,
           CASE WHEN b.url IS NULL THEN 'missing' WHEN a.url IS NULL THEN 'extra' ELSE 'different' END AS status,
           CASE WHEN status = 'different' THEN concat_ws(',', {_UNEQUAL}) END AS differing
    FROM (SELECT {_COMPARABLE} FROM url_day) a FULL JOIN (SELECT {_COMPARABLE} FROM url_day_mirror) b USING (url, date)
    WHERE differing IS DISTINCT FROM ''"""


def dump_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON dump into a new table and return each line's status, with parsed values for loaded lines."""
    dataset = Dataset(spark, data_dir)
    table = dataset.new_path("loaded")
    quarantine = dataset.new_path("quarantine")
    lines_df = ingest.load_dump(
        spark, dataset.path("url_day_dump"), table, quarantine_folder=quarantine
    )
    value_cols = {name: F.col(name) for name in ("url", "date", "pi", "pif")}
    value_cols |= {"n_tags": F.size(tag_set()), "revs_sum": sum_amounts("revs")}
    is_loaded = F.col("status") == LOADED
    return lines_df.select(
        "line_no",
        "status",
        *[F.when(is_loaded, c).alias(name) for name, c in value_cols.items()],
    )


_INTEGERS = "'BIGINT', 'UBIGINT'"
_NUMBERS = f"'DOUBLE', {_INTEGERS}"


def _json_type_check_sql(name: str, kinds: str) -> str:
    return f"coalesce(json_type(document, '$.{name}'), 'NULL') IN ({kinds}, 'NULL')"


DUMP_LOAD_VALIDATED_SQL = f"""
    WITH documents AS (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS document FROM url_day_dump),
    keyed AS (
        SELECT *, CASE WHEN json_type(document, '$.url') = 'VARCHAR' THEN nullif(document ->> '$.url', '') END AS url,
               CASE WHEN regexp_full_match(document ->> '$.date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_cast(document ->> '$.date' AS DATE) END AS date
        FROM documents),
    checked AS (
        SELECT *, CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN url IS NULL OR date IS NULL THEN 'bad_key'
            WHEN NOT ({_json_type_check_sql("pi", _INTEGERS)}
                      AND ((document ->> '$.pi') IS NULL) = (try_cast(document ->> '$.pi' AS INT) IS NULL)
                      AND {" AND ".join(_json_type_check_sql(name, _NUMBERS) for name in ("rev", "pic", "pif"))}
                      AND {_json_type_check_sql("tags", "'ARRAY'")}
                      AND {" AND ".join(_json_type_check_sql(name, "'OBJECT'") for name in ("revs", "counts"))}
                      AND list_has_all(['VARCHAR'], json_type(document, '$.tags[*]'))
                      AND list_has_all([{_NUMBERS}], json_type(document, '$.revs.*'))
                      AND list_has_all([{_INTEGERS}], json_type(document, '$.counts.*'))) THEN 'bad_value' END AS fault
        FROM keyed),
    loaded AS (
        SELECT line_no, url, date, try_cast(document ->> '$.pi' AS INT) AS pi,
               try_cast(document ->> '$.pif' AS DOUBLE) AS pif,
               len(list_distinct(document ->> '$.tags[*]'))::INT AS n_tags,
               coalesce(list_sum(try_cast(document ->> '$.revs.*' AS DOUBLE[])), 0) AS revs_sum
        FROM checked WHERE fault IS NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY url, date))
    SELECT line_no, coalesce(fault, CASE WHEN loaded.url IS NULL THEN 'superseded' ELSE 'loaded' END) AS status,
           loaded.* EXCLUDE (line_no)
    FROM checked LEFT JOIN loaded USING (line_no)"""


def apply_column_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the column write log into the page-day table and return the full updated table."""
    dataset = Dataset(spark, data_dir)
    table = dataset.working_copy()
    ingest.apply_write_log(
        spark,
        table,
        writes=dataset.writes(),
        quarantine_folder=dataset.new_path("quarantine"),
    )
    summary_cols = [
        tag_list().alias("tag_list"),
        sum_counts("counts").alias("counts_sum"),
    ]
    return read_table(spark, table).select(
        "url", "date", "pi", "pif", "rev", *summary_cols
    )


APPLY_COLUMN_WRITES_SQL = f"""
    WITH {sql.CORRECTED_CTES}
    SELECT url, date, pi, pif, rev, {sql.TAG_LIST} AS tag_list, {sql.COUNTS_SUM} AS counts_sum FROM corrected"""


def write_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving writes per date, to help decide how long to wait before closing a day."""
    return summarize_late_writes(Dataset(spark, data_dir).writes())


WRITE_LATENESS_SQL = """
    SELECT date, count(DISTINCT write_id) AS writes,
           count(DISTINCT write_id) FILTER (written_at::DATE > date) AS late_writes,
           count(DISTINCT url) FILTER (written_at::DATE > date) AS late_pages,
           greatest(max(written_at)::DATE - date, 0)::INT AS settled_after_days
    FROM url_day_writes
    WHERE url IS NOT NULL AND date IS NOT NULL AND (pi IS NOT NULL OR pif IS NOT NULL OR tags IS NOT NULL)
    GROUP BY date"""


def daily_close_job(
    spark: SparkSession, data_dir: str, day: Day = ENRICHMENT_DAY
) -> DataFrame:
    """Run the daily close (column writes, enrichment and allocation) and return that day's saved rows."""
    dataset = Dataset(spark, data_dir)
    table = dataset.working_copy()
    ingest.close_day(
        spark,
        table,
        day=day,
        writes=dataset.writes(),
        responses=dataset.responses(),
        campaigns=dataset.campaigns(),
    )
    summary_cols = [
        F.size(tag_set()).alias("n_tags"),
        F.col("counts")[SHARES_KEY].alias(SHARES_KEY),
    ]
    return read_table(spark, table, day).select("url", "pi", *summary_cols, "rev")


DAILY_CLOSE_JOB_SQL = f"""
    WITH {sql.CORRECTED_CTES}, {sql.enriched(sql.ON_ENRICHMENT_DAY, "corrected")}, {sql.revenue_ctes(source="enriched")}
    SELECT url, pi, len({sql.TAG_SET})::INT AS n_tags, counts['gp_shares'] AS gp_shares, allocated.rev
    FROM enriched JOIN allocated USING (url, date)"""


def withdrawn_campaign_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge revenue entries for campaigns missing from the revised list and return the affected rows."""
    data = Dataset(spark, data_dir)
    return repairs.purge_withdrawn_campaigns(
        spark, data.working_copy(), campaigns=data.campaigns("campaigns_revised")
    )


WITHDRAWN_CAMPAIGN_PURGE_SQL = """
    WITH entries AS (
        SELECT url, date, unnest(map_keys(revs)) AS rev_key, unnest(map_values(revs)) AS amount FROM url_day),
    judged AS (
        SELECT *, starts_with(rev_key, 'cp_') AND rev_key[4:] NOT IN (SELECT name FROM campaigns_revised) AS gone
        FROM entries WHERE amount IS NOT NULL)
    SELECT url, date, (count(*) FILTER (gone))::INT AS removed_entries, sum(amount) FILTER (gone) AS removed_amount,
           (count(*) FILTER (NOT gone))::INT AS kept_entries, coalesce(sum(amount) FILTER (NOT gone), 0) AS rev
    FROM judged GROUP BY url, date HAVING bool_or(gone)"""


def revenue_sum_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the revenue sums that are missing, outdated or in micro-units, and return the repaired rows."""
    return repairs.repair_revenue_sums(spark, Dataset(spark, data_dir).working_copy())


REVENUE_SUM_REPAIR_SQL = f"""
    SELECT *, CASE WHEN old_rev IS NULL THEN 'missing' WHEN abs(old_rev - rev * 1000000) <= 0.5 THEN 'micros'
                   ELSE 'outdated' END AS reason
    FROM (SELECT url, date, rev AS old_rev, {sql.REVS_SUM} AS rev FROM url_day)
    WHERE old_rev IS NULL OR abs(old_rev - rev) > 0.000001"""


def effective_impressions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored effective impressions as impressions times factor and return the changed rows."""
    return repairs.refresh_effective_impressions(
        spark, Dataset(spark, data_dir).working_copy()
    )


EFFECTIVE_IMPRESSIONS_REFRESH_SQL = f"""
    SELECT * FROM (SELECT url, date, pic AS old_pic, {sql.WEIGHT} AS pic FROM url_day)
    WHERE old_pic IS NULL OR abs(old_pic - pic) > 0.000001"""


def page_day_archive_job(
    spark: SparkSession, data_dir: str, cut_off: Day = RANGE_START
) -> DataFrame:
    """Archive page-days before ``cut_off`` in two weekly runs and return the archive plus the remaining daily rows."""
    dataset = Dataset(spark, data_dir)
    table = dataset.working_copy()
    archive = dataset.new_path("archive")
    for day in (as_date(cut_off) - dt.timedelta(weeks=1), cut_off):
        consolidation.archive_days(spark, table, archive, cut_off=day)
    daily_df = as_weeks(read_table(spark, table)).withColumns(
        {"grain": F.lit("day"), "date": F.map_keys("folded")[0]}
    )
    return daily_df.unionByName(
        read_table(spark, archive).withColumn("grain", F.lit("week"))
    ).select(
        *["grain", "url", "date", "days", "pi", "impressions"],
        tag_list().alias("tag_list"),
        F.size("revs").alias("n_revs"),
        sum_amounts("revs").alias("revs_sum"),
        sum_counts("counts").alias("counts_sum"),
    )


def _map_totals_sql(source: str, key: str, map_col: str, agg_expr: str) -> str:
    """Build SQL that, per ``key``, counts distinct map keys (``n``) and sums their aggregated values (``total``)."""
    return f"""(
        SELECT {key}, count(*) AS n, sum(value) AS total FROM (
            SELECT {key}, {agg_expr} AS value
            FROM (SELECT *, unnest(map_keys({map_col})) AS name, unnest(map_values({map_col})) AS value FROM {source})
            WHERE value IS NOT NULL GROUP BY {key}, name)
        GROUP BY {key})"""


PAGE_DAY_ARCHIVE_JOB_SQL = f"""
    WITH filed AS (
        SELECT *, if(date < DATE '{RANGE_START}', 'week', 'day') AS grain,
               if(date < DATE '{RANGE_START}', date_trunc('week', date)::DATE, date) AS since
        FROM url_day),
    figures AS (
        SELECT grain, url, since, count(*)::INT AS days, coalesce(sum(pi), 0)::BIGINT AS views,
               sum({sql.WEIGHT}) AS impressions, flatten(list({sql.TAG_SET})) AS tags
        FROM filed GROUP BY grain, url, since)
    SELECT grain, url, since AS date, days, views AS pi, impressions, {sql.TAG_LIST} AS tag_list,
           coalesce(revs.n, 0)::INT AS n_revs, coalesce(revs.total, 0) AS revs_sum,
           coalesce(counts.total, 0)::BIGINT AS counts_sum
    FROM figures LEFT JOIN {_map_totals_sql("filed", "url, since", "revs", "sum(value)")} AS revs USING (url, since)
    LEFT JOIN {_map_totals_sql("filed", "url, since", "counts", "arg_max(value, date)")} AS counts USING (url, since)"""


def url_twin_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge variants of each URL in a table copy with impressions widened to bigint, and return the full table."""
    dataset = Dataset(spark, data_dir)
    table = dataset.new_table(
        dataset.page_days().withColumn("pi", F.col("pi").cast("bigint"))
    )
    consolidation.merge_twins(
        spark, table, redirect_folder=dataset.new_path("redirects")
    )
    size_cols = [
        F.size(tag_set()).alias("n_tags"),
        F.size(non_null_entries("revs")).alias("n_revs"),
    ]
    merged_df = read_table(spark, table)
    return merged_df.select(
        "url",
        "date",
        "pi",
        "pif",
        "rev",
        *size_cols,
        sum_counts("counts").alias("counts_sum"),
    )


URL_TWIN_MERGE_JOB_SQL = f"""
    WITH pages AS (
        SELECT url, coalesce(sum(pi), 0) AS views,
               regexp_replace(split_part(trim(url, ' '), '#', 1), '^[hH][tT][tT][pP][sS]?://', '') AS rest
        FROM url_day GROUP BY url),
    twins AS (
        SELECT url, first(url) OVER (same ORDER BY views DESC, url) AS main
        FROM (SELECT *, regexp_extract(rest, '^[^/?]*') AS host FROM pages)
        WINDOW same AS (
            PARTITION BY translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                         rest[length(host) + 1:])
        QUALIFY count(*) OVER same > 1),
    moved AS (FROM url_day JOIN twins USING (url)),
    figures AS (
        SELECT main, date, coalesce(sum(pi), 0)::BIGINT AS views, sum({sql.WEIGHT}) AS impressions,
               flatten(list({sql.TAG_SET})) AS tags
        FROM moved GROUP BY main, date)
    SELECT url, date, pi::BIGINT AS pi, pif, rev, len({sql.TAG_SET})::INT AS n_tags,
           coalesce(list_count(map_values(revs)), 0)::INT AS n_revs, {sql.COUNTS_SUM} AS counts_sum
    FROM url_day ANTI JOIN twins USING (url)
    UNION ALL
    SELECT main, date, views, coalesce(impressions / nullif(views, 0), 0), coalesce(revs.total, 0),
           len({sql.TAG_SET})::INT, coalesce(revs.n, 0)::INT, coalesce(counts.total, 0)::BIGINT
    FROM figures LEFT JOIN {_map_totals_sql("moved", "main, date", "revs", "sum(value)")} AS revs USING (main, date)
    LEFT JOIN {_map_totals_sql("moved", "main, date", "counts", "max(value)")} AS counts USING (main, date)"""
