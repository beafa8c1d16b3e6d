"""Check each catalog query against its documented columns and reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import inspect
import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from pageledger.queries.catalog import all_queries
from tests.support import odd_tables
from tests.support.compare import assert_same_table, physical_plan, run_sql
from tests.support.settings import NO_BROADCAST_CONF

QUERIES = all_queries()
# Rerun the edge-case tables with the plans used for large inputs, in a time zone with daylight saving time.
SESSION_SETTINGS = {
    "odd-shuffled": {
        **NO_BROADCAST_CONF,
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
}
CASES = [
    (dataset, name)
    for dataset in ("sample", "odd", "odd-shuffled", "empty")
    for name in QUERIES
]

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"^\| `(\w+)` \| .* \| (.*) \|$", QUERY_DOCS_PATH.read_text(), re.MULTILINE
    )
)

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def get_query_sql(query: Callable[..., DataFrame]) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = odd_tables.save(tmp_path_factory.mktemp("empty"), {})
    sample_dirs = (
        {"sample": f"{os.environ['TEST_DATA_DIR']}/sf0.001"}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {**sample_dirs, "odd": odd_dir, "odd-shuffled": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(tables: str, name: str) -> tuple[pa.Table, str]:
        session = spark.newSession()
        for key, value in SESSION_SETTINGS.get(tables, {}).items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, folders[tables])
        return result_df.toArrow(), physical_plan(result_df)

    # Start PySpark's callback server up front, since its lazy initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    selected = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected, pool = [
        case for case in selected if case["tables"] in folders
    ], ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(request, runs, folders, tables, name):
    if tables == "sample":
        request.getfixturevalue("data_root")
    result, plan = runs.pop((tables, name)).result()
    assert ", ".join(result.column_names) == DOCUMENTED_COLUMNS[name]
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert result.num_rows > 0 or tables == "empty"
    if tables == "odd-shuffled" and name != "approx_heavy_tags":
        assert (
            "BroadcastExchange" not in plan
        ), "only a fixed number of hash buckets may be broadcast unmeasured"
    if reference_sql := get_query_sql(QUERIES[name]):
        assert_same_table(result, run_sql(folders[tables], reference_sql))


def test_every_sql_constant_has_matching_query():
    modules = {inspect.getmodule(query) for query in QUERIES.values()}
    sql_constants = {
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    }
    assert sql_constants == {
        f"{name.upper()}_SQL" for name, query in QUERIES.items() if get_query_sql(query)
    }
