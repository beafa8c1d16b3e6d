"""Tests for task retries during writes and for session cleanup after materialization steps."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pageledger.llm.steps import settle, materialize_with_metrics
from pageledger.llm.tasks import task_file


def test_task_retried_after_partial_write_leaves_one_complete_file(spark, tmp_path):
    output_uri = f"file:{tmp_path}"

    def write_partition(batches):
        with task_file(output_uri, ".bin") as (_, stream):
            stream.write(b"first half, ")
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the executor is gone")
            stream.write(b"second half")
        yield from batches

    spark.range(0, 2, numPartitions=2).mapInArrow(
        write_partition, "id bigint"
    ).collect()
    visible_files = {file.name: file.read_bytes() for file in tmp_path.glob("[!.]*")}
    assert visible_files == dict.fromkeys(
        ["part-000000.bin", "part-000001.bin"], b"first half, second half"
    )


@pytest.mark.parametrize(
    "step", [settle, lambda df: materialize_with_metrics(df, rows=F.count("*"))[0]]
)
def test_step_cleans_up_shuffle_files_and_restores_config(spark, step):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    materialized_df = step(spark.range(100).repartition(3))
    # Shuffle files are deleted asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert materialized_df.distinct().count() == 100
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
