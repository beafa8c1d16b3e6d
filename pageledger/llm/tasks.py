"""Helpers for the steps that run in Python on executors."""

from __future__ import annotations

import itertools
import urllib.parse
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pageledger.folders import Folder

Built = TypeVar("Built")

# Text processing needs 10-20x the input size in memory, so batches are split into slices of about this many bytes.
SLICE_BYTES = 4 << 20


def row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on the values of each row in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return batch_udf(apply, return_type)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a vectorized Arrow UDF that evaluates each row only once.

    ``func`` must be deterministic. The UDF is marked nondeterministic only to stop the optimizer from
    re-evaluating it in every filter on its result.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` of text each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


class WorkerSingleton(Generic[Built]):
    """An object initialized lazily once per Python worker from small broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance. It is released when the worker runs a stage that doesn't use it."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output folder, raising ``ValueError`` if it is not empty. Existing data is never overwritten."""
    folder = Folder(spark, path)
    if folder.names():
        raise ValueError(f"{folder.uri} is not empty")
    return folder


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(
        urllib.parse.quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


@contextmanager
def task_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open the current task's single output file and yield its name and stream.

    Data is written to a hidden temporary file that is renamed on success. Failed attempts are therefore invisible
    to readers, and retries are idempotent: they write the same rows under the same name.
    """
    file_system, folder = resolve_file_system(folder_uri)
    name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield name, stream
    file_system.move(temp_path, f"{folder}/{name}")
