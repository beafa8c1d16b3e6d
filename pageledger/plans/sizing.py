"""Estimate how many tasks a stage needs so that each can sort or aggregate its rows in memory.

Spark derives the task count from compressed shuffle bytes, capped at the session's shuffle partition count. That
gives too few tasks when rows compress very well or the row count grows after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TASK_BYTES_SETTING = "spark.pageledger.taskBytes"
DEFAULT_TASK_BYTES = 128 * 1024 * 1024


def estimate_num_tasks(spark: SparkSession, size_in_bytes: int) -> int:
    """Return the task count for the given total in-memory size, with at least one task per core."""
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return max(
        math.ceil(size_in_bytes / bytes_per_task), spark.sparkContext.defaultParallelism
    )
