"""A large correction batch recomputes revenue for all pages on the affected days without shuffling them all."""

from __future__ import annotations

import pytest

from pageledger.schemas import COLUMN_WRITE
from pageledger.sources.campaigns import Campaign
from pageledger.streaming.batches import read_parquet_stream
from pageledger.streaming.page_days import keep_revenue_current
from tests.support.builders import (
    page,
    write_parquet_file,
    write_partitioned_table,
    read_stored_rows,
    write,
)
from tests.support.effort import broadcast_limit_conf, counting_shuffled_rows


def test_batch_above_broadcast_limit_shuffles_only_corrected_pages(
    spark, settings, tmp_path
):
    settings(broadcast_limit_conf(2000))
    table = write_partitioned_table(
        tmp_path / "table", [page(f"u{n}", ["t"]) for n in range(1000)]
    )
    corrections = [
        write(n, f"u{n}", pi=3, pif=1.0, tags=["t"]) for n in range(950, 1010)
    ]
    write_parquet_file(tmp_path / "in" / "all.parquet", corrections, COLUMN_WRITE)
    writes_df = read_parquet_stream(spark, str(tmp_path / "in"), COLUMN_WRITE)
    options = {
        "campaigns": [Campaign("ad", "t", 950 + 60 * 3)],
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    with counting_shuffled_rows() as shuffle_counts:
        keep_revenue_current(writes_df, table, **options).awaitTermination()
    expected = sorted(
        (f"u{n}", pytest.approx(1 if n < 950 else 3)) for n in range(1010)
    )
    assert [
        (row["url"], row["rev"]) for row in read_stored_rows(spark, table)
    ] == expected
    assert sum(shuffle_counts) < 500
