"""Operators that shuffle return the same rows when shuffle output is repeatedly lost during execution."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from pageledger.llm import queries
from tests.support.losses import assert_recovers_from_shuffle_loss
from tests.support.settings import NO_BROADCAST_CONF


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    return queries.chat_round_trip(queries.read_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.simhash_classes,
        formatted_chats,
        queries.repeated_passages,
        queries.packed_pieces,
        queries.token_file_round_trip,
        queries.benchmark_overlap,
        queries.secret_findings,
    ],
)
def test_shuffle_loss_does_not_change_results(spark, data_root, settings, query):
    settings(NO_BROADCAST_CONF)
    assert_recovers_from_shuffle_loss(spark, query, str(data_root / "sf0.001"))
