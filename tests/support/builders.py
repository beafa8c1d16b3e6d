"""Builders for test rows, DataFrames and tables. Rows are dicts, and omitted columns are null."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageledger.operators.column_writes import METADATA_COLUMNS
from pageledger.schemas import CAMPAIGN, PAGE_DAY
from pageledger.sources.day_table import DayTable

DAY = dt.date(2015, 10, 8)
NEXT_DAY = dt.date(2015, 10, 9)
THIRD_DAY = dt.date(2015, 10, 10)
NOON = dt.datetime(2015, 10, 8, 12)


def page(
    url: str,
    tags: list | None = None,
    pi: int | None = 1,
    date: dt.date = DAY,
    **columns: Any,
) -> dict:
    """Build a page-day row with all columns. The impression factor ``pif`` defaults to 1."""
    return {
        **dict.fromkeys(PAGE_DAY.names),
        "url": url,
        "date": date,
        "tags": tags,
        "pi": pi,
        "pif": 1.0,
        **columns,
    }


def make_campaign_rows(*campaigns: tuple[str, str, float]) -> list[dict]:
    """Build campaign rows from ``(name, tag, budget)`` tuples, numbered in argument order."""
    return [
        dict(zip(CAMPAIGN.names, (list_pos, *campaign)))
        for list_pos, campaign in enumerate(campaigns, 1)
    ]


def date_at(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``DAY``."""
    return DAY + dt.timedelta(days=offset)


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the timestamp the given number of seconds after noon on ``DAY``."""
    return NOON + dt.timedelta(seconds=seconds)


def write(
    write_id: int,
    url: str | None,
    seconds: float = 0,
    date: dt.date | None = DAY,
    **columns: Any,
) -> dict:
    """Build a column-write row."""
    return {
        "write_id": write_id,
        "url": url,
        "date": date,
        "written_at": timestamp_at(seconds),
        **columns,
    }


def answer(count: object) -> str:
    """Build a share service response body with ``count`` inserted verbatim."""
    return (
        '[{"id":"p","result":{"metadata":{"globalCounts":{"count":'
        + str(count)
        + "}}}}]"
    )


def make_request(request_id: int, url: str, seconds: float = 0) -> dict:
    """Build a share service request row."""
    return {"request_id": request_id, "url": url, "sent_at": timestamp_at(seconds)}


def make_response(
    request_id: int,
    url: str,
    body: str | None,
    seconds: float = 0,
    status: int | None = 200,
) -> dict:
    """Build a share service response row."""
    return {
        "request_id": request_id,
        "url": url,
        "received_at": timestamp_at(seconds),
        "http_status": status,
        "body": body,
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = PAGE_DAY
) -> DataFrame:
    """Create a DataFrame from dict rows."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as ``"a int, b string"``."""
    schema = StructType.fromDDL(columns)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def make_campaigns_df(
    spark: SparkSession, *campaigns: tuple[str, str, float]
) -> DataFrame:
    """Return the output of ``make_campaign_rows`` as a DataFrame."""
    return make_df(spark, make_campaign_rows(*campaigns), CAMPAIGN)


def write_parquet_file(
    path: Path, rows: Iterable[dict], schema: StructType = PAGE_DAY
) -> str:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_partitioned_table(
    table_dir: Path, rows: list[dict], schema: StructType = PAGE_DAY
) -> str:
    """Write the rows as a table partitioned by date."""
    file_schema = StructType([field for field in schema if field.name != "date"])
    for day in {row["date"] for row in rows}:
        write_parquet_file(
            table_dir / f"date={day}" / "given.parquet",
            [row for row in rows if row["date"] == day],
            file_schema,
        )
    return str(table_dir)


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dicts, sorted by the given columns."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def collect_by_key(df: DataFrame, num_key_columns: int = 1) -> dict:
    """Collect a dict mapping the leading key columns to the rest. A single column is not wrapped in a tuple."""

    def unwrap_singleton(values: tuple) -> Any:
        return values[0] if len(values) == 1 else values

    rows = df.collect()
    values_by_key = {
        unwrap_singleton(row[:num_key_columns]): unwrap_singleton(row[num_key_columns:])
        for row in rows
    }
    assert len(values_by_key) == len(rows), "a key comes twice"
    return values_by_key


def read_stored_rows(spark: SparkSession, table: str) -> list[dict]:
    """Read a page-day table's rows, sorted by date and URL, excluding the write metadata columns."""
    return collect_rows(
        DayTable(spark, table).read().drop(*METADATA_COLUMNS), "date", "url"
    )


def list_data_files(table_dir: str | Path) -> set[Path]:
    """List a table's Parquet files. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return set(Path(table_dir).rglob("*.parquet"))
