"""Jobs and streams on a keyed store, played by a small connector that keeps every write in a folder."""

from __future__ import annotations

import pickle
import time
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

from pageledger.cli import open_table
from pageledger.jobs.copy import copy_table
from pageledger.jobs.derived_tables import upsert_tag_totals
from pageledger.jobs.repairs import repair_revenue_sums
from pageledger.jobs.revenue import allocate_day, allocate_range
from pageledger.operators.column_writes import VERSION_COLUMNS
from pageledger.operators.service_health import call_verdicts, health_windows
from pageledger.schemas import (
    COLUMN_WRITE,
    PAGE_DAY,
    SHARE_REQUEST,
    SHARE_RESPONSE,
    SchemaError,
)
from pageledger.sources.campaigns import Campaign
from pageledger.sources.store_table import StoreTable
from pageledger.streaming.batches import read_parquet_stream, replay_as_stream
from pageledger.streaming.page_days import (
    keep_applying_writes,
    keep_enriching,
    keep_revenue_current,
)
from pageledger.streaming.service_health import keep_call_verdicts, keep_health_windows
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    answer,
    collect_by_key,
    make_df,
    page,
    make_request,
    make_response,
    collect_rows,
    write_parquet_file,
    write,
)

CAMPAIGNS = [Campaign("ad", "t", 100)]


@pytest.fixture(scope="module")
def connector(spark) -> str:
    """The classes are local so that they travel to Spark's Python workers by value."""

    class Cells(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.folder = Path(options["folder"])
            self.key = options.get("key", "url")
            self.names = schema.names

        def read(self, partition):
            rows = {}
            for file in sorted(self.folder.glob("*.write")):
                for cells in pickle.loads(file.read_bytes()):
                    rows.setdefault((cells[self.key], cells["date"]), {}).update(cells)
            return iter(
                [tuple(row.get(name) for name in self.names) for row in rows.values()]
            )

        def write(self, iterator):
            file = self.folder / f"{time.time_ns()}-{uuid.uuid4()}.write"
            file.write_bytes(pickle.dumps([row.asDict() for row in iterator]))
            return WriterCommitMessage()

    class KeyedStore(DataSource):
        def schema(self):
            return self.options.get("columns", PAGE_DAY)

        def reader(self, schema):
            return Cells(self.options, schema)

        def writer(self, schema, overwrite):
            return Cells(self.options, schema)

    spark.dataSource.register(KeyedStore)
    return KeyedStore.name()


def test_a_store_is_sent_only_the_key_and_the_changed_columns(
    spark, connector, tmp_path
):
    rows = [page("a", ["t"], counts={"comments": 1}), page("a", ["t"], date=NEXT_DAY)]
    store = StoreTable(spark, connector, {"folder": str(tmp_path)})
    copy_table(spark, write_parquet_file(tmp_path / "given.parquet", rows), store)
    allocate_day(spark, store, day=DAY, campaigns=CAMPAIGNS)

    revenue = {"revs": {"cp_ad": 100.0}, "rev": 100.0}
    assert pickle.loads(max(tmp_path.glob("*.write")).read_bytes()) == [
        {"url": "a", "date": DAY, **revenue}
    ]
    assert collect_rows(store.read(), "date") == [rows[0] | revenue, rows[1]]


def create_store_table(spark, connector, folder: Path, **options: str) -> StoreTable:
    folder.mkdir()
    return StoreTable(spark, connector, {"folder": str(folder), **options})


def collect_written_rows(
    stream: Callable[[], StreamingQuery], store: StoreTable
) -> list[dict]:
    """The rows that the store is sent while the stream catches up."""
    folder = Path(store.options["folder"])
    before = set(folder.iterdir())
    stream().awaitTermination()
    return [
        cells
        for file in sorted(set(folder.iterdir()) - before)
        for cells in pickle.loads(file.read_bytes())
    ]


def test_tag_totals_overwrite_equal_keys_and_keep_all_others(
    spark, connector, tmp_path
):
    store = create_store_table(
        spark,
        connector,
        tmp_path / "store",
        key="tag",
        columns="tag string, date date, pi double",
    )
    upsert_tag_totals(
        spark,
        write_parquet_file(tmp_path / "older", [page("a", ["gone", "t"], 1)]),
        store,
    )
    upsert_tag_totals(
        spark,
        write_parquet_file(tmp_path / "newer", [page("a", ["t", "new"], 5)]),
        store,
        start=DAY,
    )
    assert collect_by_key(store.read().drop("date")) == {"gone": 1, "t": 5, "new": 5}


def test_streams_send_a_store_only_the_cells_that_they_change(
    spark, connector, tmp_path
):
    versions = ", ".join(
        f"{name} struct<written_at timestamp_ntz, write_id bigint>"
        for name in VERSION_COLUMNS
    )
    columns = f"{PAGE_DAY.toDDL()}, {versions}, last_written_at timestamp_ntz"
    store = create_store_table(spark, connector, tmp_path / "store", columns=columns)
    copy_table(
        spark,
        write_parquet_file(tmp_path / "given", [page(url, ["t"]) for url in "abc"]),
        store,
    )

    def run(keep, rows: list[dict], schema, **options) -> list[dict]:
        stream = replay_as_stream(make_df(spark, rows, schema), 1)
        checkpoint = str(tmp_path / keep.__name__)
        return collect_written_rows(
            lambda: keep(stream, store, checkpoint=checkpoint, **options), store
        )

    sent = run(
        keep_enriching,
        [make_response(1, "b", answer(4))],
        SHARE_RESPONSE,
        applied_table=str(tmp_path / "applied"),
    )
    assert sent == [
        {
            "url": "b",
            "date": DAY,
            "counts": {"gp_shares": 4},
            "tags": ["t", "gpenriched:v3"],
        }
    ]
    sent = run(
        keep_applying_writes,
        [write(2, "a", 2, pi=2)],
        COLUMN_WRITE,
        quarantine_folder=str(tmp_path / "aside"),
    )
    assert [(cells["url"], cells["pi"], "revs" in cells) for cells in sent] == [
        ("a", 2, False)
    ]
    run(
        keep_revenue_current,
        [write(1, "a", 1, pi=9)],
        COLUMN_WRITE,
        campaigns=CAMPAIGNS,
    )
    assert collect_by_key(store.read().select("url", "rev")) == {
        "a": 50,
        "b": 25,
        "c": 25,
    }


def test_a_monitoring_batch_works_out_only_its_own_calls_and_windows(
    spark, connector, tmp_path
):
    folders = {"requests": SHARE_REQUEST, "responses": SHARE_RESPONSE}
    write_parquet_file(
        tmp_path / "requests" / "0",
        [make_request(n, "a", 3600 * n) for n in range(8)],
        SHARE_REQUEST,
    )
    write_parquet_file(
        tmp_path / "responses" / "0",
        [make_response(n, "a", "[]", 3600 * n) for n in range(7)],
        SHARE_RESPONSE,
    )
    requests, responses = (
        read_parquet_stream(spark, str(tmp_path / name), schema)
        for name, schema in folders.items()
    )

    def runner(keep, derived, key: str, *streams) -> Callable[[], list]:
        store = create_store_table(
            spark,
            connector,
            tmp_path / key,
            key=key,
            columns=derived(*streams).schema.toDDL(),
        )
        return lambda: collect_written_rows(
            lambda: keep(*streams, store, checkpoint=str(tmp_path / keep.__name__)),
            store,
        )

    verdicts = runner(
        keep_call_verdicts, call_verdicts, "request_id", requests, responses
    )
    windows = runner(keep_health_windows, health_windows, "window_start", responses)
    assert (len(verdicts()), len(windows())) == (8, 28)
    write_parquet_file(
        tmp_path / "responses" / "1",
        [make_response(7, "a", "[]", 3600 * 7)],
        SHARE_RESPONSE,
    )
    assert (len(verdicts()), len(windows())) == (1, 4)


def test_a_store_must_already_have_the_written_columns(spark, connector, tmp_path):
    # The password is made up.
    store = StoreTable(
        spark, connector, {"folder": str(tmp_path), "password": "made-up"}
    )
    with pytest.raises(SchemaError, match="rev_micros .* is missing") as refusal:
        allocate_range(spark, store, start=DAY, end=NEXT_DAY, campaigns=CAMPAIGNS)
    assert "made-up" not in str(refusal.value)
    assert not list(tmp_path.iterdir())


def test_jobs_that_rewrite_whole_days_refuse_a_store(spark):
    with pytest.raises(ValueError, match="kept in files"):
        repair_revenue_sums(spark, StoreTable(spark, "any", {}))


def test_the_command_line_names_a_store_by_connector_and_options(spark):
    named = open_table(
        spark, "store:some.connector?space=web&table=url%20day", "parquet"
    )
    assert named.is_same(
        StoreTable(spark, "some.connector", {"table": "url day", "space": "web"})
    )
    assert not named.is_same(
        StoreTable(spark, "some.connector", {"table": "other", "space": "web"})
    )
