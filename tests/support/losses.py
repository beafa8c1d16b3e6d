"""Fault injection that simulates losing shuffle output mid-run, as when an executor's host fails."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_same_table


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that shuffle loss does not change the result. A loss may come too late, so repeat until a stage retries."""
    expected = query(spark, data_dir).toArrow()
    for _ in range(10):
        with _inject_shuffle_loss(spark) as retried_stage_ids:
            assert_same_table(query(spark, data_dir).toArrow(), expected)
        if retried_stage_ids:
            return
    raise AssertionError("no stage ever missed its input")


@contextmanager
def _inject_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Notify the scheduler once per active job that this host's shuffle files are lost.

    Spark then recomputes the stages that produced them. After the block exits, the yielded set holds the IDs
    of the stages that were retried because their input was missing.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    retried_stage_ids = set()
    tracker = sc.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                affected_job_ids |= new_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        job_ids_future = pool.submit(simulate_worker_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    stage_ids = {
        stage_id
        for job in filter(None, map(tracker.getJobInfo, job_ids_future.result()))
        for stage_id in job.stageIds
    }
    retried_stage_ids.update(
        stage.stageId
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.currentAttemptId
    )
