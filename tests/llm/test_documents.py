"""Tests for joining results back to their documents, with and without a broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pageledger.llm.documents import (
    MAX_BITMAP_BITS,
    document_key,
    join_by_key,
    split_by_bitmap_filter,
)
from pageledger.plans.lookups import Lookup
from tests.llm.support import documents, passed_through, with_conflicting_columns
from tests.support.settings import NO_BROADCAST_CONF

ROWS_WITH_RESULT = [(1, "a"), (1, "a"), (None, "no id"), (2, None), (-(2**63), "least")]
ROWS_WITHOUT_RESULT = [
    (1, "same id"),
    (None, "no id either"),
    (3, ""),
    *[(n, "a") for n in range(10, 60)],
]


def test_bitmap_filter_preserves_all_rows_with_few_false_positives(spark):
    hashes_df = spark.range(0, 20_000, 20).select(F.xxhash64("id"))
    split_dfs = split_by_bitmap_filter(
        spark.range(20_000), F.xxhash64("id"), hashes_df, bits=32_000
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(candidate_ids) >= set(range(0, 20_000, 20))
    assert len(candidate_ids) < 2000


@pytest.mark.parametrize(
    ("is_small", "count"), [(True, 4), (False, 4), (False, MAX_BITMAP_BITS + 1)]
)
def test_all_join_strategies_return_same_rows(spark, settings, is_small, count):
    settings(NO_BROADCAST_CONF)
    input_df = with_conflicting_columns(
        documents(spark, ROWS_WITH_RESULT + ROWS_WITHOUT_RESULT)
    )
    results_df = documents(spark, set(ROWS_WITH_RESULT)).select(
        document_key(), F.array(F.lit(7)).alias("spans")
    )
    lookup = Lookup(results_df, is_small, count)

    actual = join_by_key(input_df, lookup).collect()
    expected = [(*row, True) for row in ROWS_WITH_RESULT] + [
        (*row, False) for row in ROWS_WITHOUT_RESULT
    ]
    assert Counter((*row[:2], row.spans == [7]) for row in actual) == Counter(expected)
    assert all(passed_through(row, replaced={"spans"}) for row in actual)
    for join_type, expected_rows in {
        "inner": ROWS_WITH_RESULT,
        "left_semi": ROWS_WITH_RESULT,
        "left_anti": ROWS_WITHOUT_RESULT,
    }.items():
        assert Counter(
            row[:2]
            for row in join_by_key(input_df, lookup.select("doc"), join_type).collect()
        ) == Counter(expected_rows)
