"""Helpers for file-based streaming sources and micro-batch processing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pageledger.folders import Folder
from pageledger.jobs.tables import TableOrPath, as_table
from pageledger.plans.days import Days, collect_date_strings, parse_date_strings
from pageledger.plans.scratch import create_scratch_dir, create_app_scratch_dir

_NAME_PREFIX = "stream-"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame in roughly ``num_batches`` micro-batches to backfill a new stream."""
    spark = df.sparkSession
    staging_dir = create_app_scratch_dir(spark, "arrivals")
    df.write.mode("append").option(
        "maxRecordsPerFile", math.ceil(df.count() / num_batches)
    ).parquet(staging_dir)
    num_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return read_parquet_stream(
        spark, staging_dir, df.schema, max(math.ceil(num_files / num_batches), 1)
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ID, rows and distinct dates (empty if there is no ``date`` column)."""

    number: int
    rows: DataFrame
    days: Days


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start the stream and call ``handler`` for each non-empty micro-batch.

    Each batch is staged in the shared directory and read back in the caller's session. This makes it
    reusable, gives the planner size statistics, and allows adaptive query execution, which is disabled
    in the stream's own session.
    """
    spark = stream_df.sparkSession
    dates_expr = collect_date_strings() if "date" in stream_df.columns else F.array()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = create_scratch_dir(spark, "batch")
        observation = Observation()
        try:
            batch_df.observe(
                observation, F.count("*").alias("rows"), dates_expr.alias("days")
            ).write.mode("append").parquet(staging_dir.uri)
            if observation.get["rows"]:
                handler(
                    MicroBatch(
                        batch_id,
                        spark.read.schema(batch_df.schema).parquet(staging_dir.uri),
                        parse_date_strings(observation.get["days"]),
                    )
                )
        finally:
            staging_dir.remove()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_upsert_stream(
    updates_df: DataFrame,
    table: TableOrPath,
    key_columns: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation and upsert each batch's updated rows, creating the table if needed."""
    target = as_table(updates_df.sparkSession, table).open_for_writing()
    target.create_if_missing(updates_df.schema)
    return for_each_batch(
        updates_df,
        lambda batch: target.upsert(batch.rows, key_columns, batch.days),
        checkpoint,
        every,
    )


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """Get or create a stream name tied to the checkpoint. Batch IDs restart at 0 per checkpoint, so are not unique alone."""
    checkpoint_dir = Folder(spark, checkpoint)
    if not checkpoint_dir.holds(f"{_NAME_PREFIX}*"):
        checkpoint_dir.mark(f"{_NAME_PREFIX}{uuid.uuid4().hex}")
    return next(
        name for name in checkpoint_dir.names() if name.startswith(_NAME_PREFIX)
    )
