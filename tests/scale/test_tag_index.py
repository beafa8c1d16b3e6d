"""Building the tag index avoids shuffling every entry, even with many rare tags."""

from __future__ import annotations

import pyarrow.parquet as pq

from pageledger.jobs.derived_tables import save_tag_index
from pageledger.sources.day_table import DayTable
from tests.support.builders import (
    collect_by_key,
    list_data_files,
    page,
    write_parquet_file,
)
from tests.support.effort import broadcast_limit_conf, counting_shuffled_rows


def test_totals_above_broadcast_limit_shuffle_each_page_once_for_all_common_tags(
    spark, settings, tmp_path
):
    settings(broadcast_limit_conf(2000))
    rows = [
        page(f"u{n}", [*"abcd", f"story:{n // 2}"], 1 + 2 * (n % 2)) for n in range(500)
    ]
    index_path = str(tmp_path / "index")
    with counting_shuffled_rows() as shuffle_counts:
        save_tag_index(
            spark, write_parquet_file(tmp_path / "pages.parquet", rows), index_path
        )
    expected = {
        (tag, row["url"]): row["pi"] / (1000 if tag in "abcd" else 4)
        for row in rows
        for tag in row["tags"]
    }
    assert (
        collect_by_key(
            DayTable(spark, index_path).read().select("tag", "url", "fraction"), 2
        )
        == expected
    )
    assert sum(shuffle_counts) < len(expected)
    for file in list_data_files(index_path):
        tags = pq.read_table(file)["tag"].to_pylist()
        assert tags == sorted(tags)
