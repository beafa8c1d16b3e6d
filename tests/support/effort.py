"""Helpers for counting shuffled rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from py4j.java_gateway import JavaObject
from pyspark.sql.classic.dataframe import DataFrame

from pageledger.plans.lookups import BROADCAST_LIMIT_SETTING
from pageledger.sources.day_table import DayTable


def broadcast_limit_conf(size_in_bytes: int) -> dict[str, str]:
    """Return Spark settings that cap broadcasts at ``size_in_bytes``."""
    return {
        BROADCAST_LIMIT_SETTING: str(size_in_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


def count_shuffled_rows(df: DataFrame) -> int:
    """Sum the records written by all shuffles in the plan. An action must already have run on ``df``."""

    def sum_shuffle_records(node: JavaObject) -> int:
        node_type = node.getClass().getSimpleName()
        metric = node.metrics().get("shuffleRecordsWritten")
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        children = [node.children().apply(i) for i in range(node.children().size())]
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def counting_shuffled_rows() -> Iterator[list[int]]:
    """Record ``count_shuffled_rows`` for each DataFrame checkpointed or saved to a table within the block."""
    counts = []
    original_save = DayTable._save
    original_checkpoint = DataFrame.checkpoint

    def count_and_save(self: DayTable, df: DataFrame, mode: str) -> None:
        df.collect()
        counts.append(count_shuffled_rows(df))
        original_save(self, df, mode)

    def checkpoint_and_count(self: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(self)
        counts.append(count_shuffled_rows(self))
        return checkpointed_df

    with mock.patch.object(DayTable, "_save", count_and_save):
        with mock.patch.object(DataFrame, "checkpoint", checkpoint_and_count):
            yield counts
