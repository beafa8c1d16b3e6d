"""Shared fixtures: a local Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pageledger.session import build_session
from tests.support import odd_tables
from tests.support.settings import LOCAL_CONF, NO_BROADCAST_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("pageledger-tests", LOCAL_CONF | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory of sample tables at several scales. If unset, only tests that need it are skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    return odd_tables.make_rows()


@pytest.fixture(scope="session")
def odd_dir(
    odd_rows: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return odd_tables.save(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_plan(
    request: pytest.FixtureRequest, settings: Callable[[dict[str, str]], None]
) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        settings(NO_BROADCAST_CONF)
