"""Applying a large response batch and creating its target table both avoid a full-table shuffle."""

from __future__ import annotations

from pageledger.jobs.copy import copy_table
from pageledger.plans.days import file_per_day
from pageledger.plans.lookups import Lookup
from pageledger.plans.sieve import split_by_bloom_filter
from pageledger.schemas import SHARE_RESPONSE
from pageledger.sources.day_table import DayTable
from pageledger.streaming.batches import read_parquet_stream
from pageledger.streaming.page_days import keep_enriching
from tests.support.builders import (
    answer,
    collect_by_key,
    date_at,
    page,
    make_response,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
    make_df_from_tuples,
)
from tests.support.effort import broadcast_limit_conf, counting_shuffled_rows


def test_batch_above_broadcast_limit_shuffles_only_matching_pages(
    spark, settings, tmp_path
):
    settings(broadcast_limit_conf(2000))
    table = write_partitioned_table(
        tmp_path / "table",
        [page(f"u{n}", date=date_at(-d)) for n in range(100) for d in range(n % 9, 9)],
    )
    write_parquet_file(
        tmp_path / "in" / "all.parquet",
        [make_response(n, f"u{n}", answer(n)) for n in range(50)],
        SHARE_RESPONSE,
    )
    responses_df = read_parquet_stream(spark, str(tmp_path / "in"), SHARE_RESPONSE)
    options = {
        "applied_table": str(tmp_path / "applied"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    with counting_shuffled_rows() as shuffle_counts:
        keep_enriching(responses_df, table, **options).awaitTermination()
    rows = read_stored_rows(spark, table)
    assert len(rows) == sum(9 - n % 9 for n in range(100))
    enriched = {
        (row["url"], row["date"]): row["counts"] for row in rows if row["counts"]
    }
    assert enriched == {
        (f"u{n}", date_at(-(n % 9))): {"gp_shares": n} for n in range(50)
    }
    assert max(shuffle_counts) <= len(
        rows
    ), "only the search for the newest dates may move a key per row"


def test_copies_unpartitioned_files_to_table_without_shuffle(spark, tmp_path):
    rows = [page(f"u{n}", date=date_at(n % 20)) for n in range(60)] + [
        page("undated", date=None)
    ]
    with counting_shuffled_rows() as shuffle_counts:
        copy_table(
            spark,
            write_parquet_file(tmp_path / "plain.parquet", rows),
            str(tmp_path / "table"),
        )
    copied_df = DayTable(spark, str(tmp_path / "table")).read()
    assert collect_by_key(copied_df.select("url", "date")) == {
        row["url"]: row["date"] for row in rows
    }
    assert shuffle_counts == [0]


def test_overfilled_bloom_filter_has_no_false_negatives_or_duplicated_rows(
    spark, settings
):
    settings(broadcast_limit_conf(100))
    urls = [None, "u0", *[f"u{n}" for n in range(300)]]
    lookup = Lookup.of(
        make_df_from_tuples(spark, [(f"u{n}",) for n in range(60)], "url string")
    )
    split_dfs = split_by_bloom_filter(
        make_df_from_tuples(spark, [(url,) for url in urls], "url string"),
        lookup,
        ["url"],
    )
    candidates, unmatched = ([row.url for row in df.collect()] for df in split_dfs)
    assert sorted(candidates + unmatched, key=str) == sorted(urls, key=str)
    assert unmatched and set(unmatched).isdisjoint(f"u{n}" for n in range(60))


def test_concurrent_writers_setting_is_scoped_to_write_and_respects_session_override(
    spark,
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with file_per_day(session):
        with file_per_day(session):
            pass
        assert int(session.conf.get(conf_key)) > 0
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "0")
    with file_per_day(session):
        assert session.conf.get(conf_key) == "0"
    assert session.conf.get(conf_key, None) == "0"
