"""Checkpoint the intermediate results of a long job to shared storage and clean up their shuffle files."""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from pageledger.plans.scratch import materialize

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHANGING_SETTING = threading.Lock()


def settle(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint.

    A checkpointed DataFrame survives executor loss. It also joins through a plain exchange, which lets adaptive query
    execution split a skewed key on the other side. Aggregates are therefore checkpointed before they are joined back.
    """
    return materialize(_derive_with_shuffle_cleanup(frame, lambda df: df.select("*")))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame like ``settle`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        materialize(
            _derive_with_shuffle_cleanup(
                frame, lambda df: df.observe(observation, *exprs)
            )
        ),
        observation.get,
    )


def _derive_with_shuffle_cleanup(
    frame: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Derive a DataFrame whose shuffle files are deleted right after execution rather than on garbage collection.

    A DataFrame reads this session setting when it is created, so it is overridden only while ``transform`` runs.
    """
    conf = frame.sparkSession.conf
    with _CHANGING_SETTING:
        previous_value = conf.get(_CLEANUP_SETTING)
        conf.set(_CLEANUP_SETTING, "true")
        try:
            return transform(frame)
        finally:
            conf.set(_CLEANUP_SETTING, previous_value)
