"""When computing tag intervals, the number of pages per task stays bounded as the table grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pageledger.operators.page_history import tag_intervals
from pageledger.plans.sizing import TASK_BYTES_SETTING
from tests.support.builders import collect_by_key, date_at, make_df, page


@pytest.mark.parametrize("pages", [500, 2000])
def test_pages_per_task_are_bounded(spark, settings, pages):
    settings({TASK_BYTES_SETTING: "100000", "spark.sql.shuffle.partitions": "2"})
    intervals_df = tag_intervals(
        make_df(
            spark,
            [
                page(f"u{n}", ["t"], date=date_at(d))
                for n in range(pages)
                for d in range(2)
            ],
        )
    )
    pages_per_task = collect_by_key(
        intervals_df.filter(F.col("page_days") == 2)
        .groupBy(F.spark_partition_id())
        .count()
    ).values()
    assert sum(pages_per_task) == pages
    assert max(pages_per_task) < 150
