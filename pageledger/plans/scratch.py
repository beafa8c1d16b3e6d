"""Checkpoints and scratch directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pageledger.folders import Folder, ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        temp_dir = ManagedFolder(
            Folder(spark, f"file:{tempfile.gettempdir()}"), "pageledger"
        )
        temp_dir.remove_on_exit()
        checkpoint_dir = temp_dir.uri
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a scratch directory under the checkpoint directory. The caller must remove it."""
    return ManagedFolder(Folder(spark, get_checkpoint_dir(spark)), label)


def create_app_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory, to be removed on application exit."""
    scratch_dir = create_scratch_dir(spark, label)
    scratch_dir.remove_on_exit()
    return scratch_dir.uri


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    return materialized, observation.get
