"""Fault injection that simulates job and stream crashes at worst-case points."""

from __future__ import annotations

import itertools
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pageledger.plans.days import distinct_days
from pageledger.sources.day_table import DayTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stop_in_mid_write(table: str, after_writes: int = 0) -> Iterator[None]:
    """Simulate a crash during a table write, after old partitions are deleted but before new ones are committed."""
    original_save = DayTable._save
    write_counter = itertools.count()

    def save_or_crash(self: DayTable, df: DataFrame, mode: str) -> None:
        if not self.folder.uri.endswith(table) or next(write_counter) < after_writes:
            return original_save(self, df, mode)
        for day in distinct_days(df):
            shutil.rmtree(Path(table, f"date={day}"), ignore_errors=True)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(DayTable, "_save", save_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
