"""A table in a keyed store, such as a wide-column database, accessed through the store's Spark connector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pageledger.functions.dates import on_days
from pageledger.plans.days import Days
from pageledger.schemas import PAGE_DAY_KEY, require_columns
from pageledger.sources.table import Table


class StoreTable(Table):
    """A connector-backed table. It must already exist, and the store must treat appends as column-level upserts.

    Only the key and the changed columns are written, with no join or rewrite. Writes are idempotent,
    so an interrupted task or job is safe to retry. The options may contain credentials and are
    never included in messages.
    """

    def __init__(self, spark: SparkSession, connector: str, options: Mapping[str, str]):
        self.spark = spark
        self.connector = connector
        self.options = dict(options)

    def read(
        self, days: Days | None = None, needs: StructType | None = None
    ) -> DataFrame:
        """Read the table. Spark pushes the date filter and column projection down to the connector."""
        df = self.spark.read.format(self.connector).options(**self.options).load()
        if needs is not None:
            require_columns(df, needs, f"the table in {self.connector}")
        return df if days is None else df.filter(on_days(days))

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str] = PAGE_DAY_KEY,
        days: Days | None = None,
    ) -> None:
        """Upsert on the store's own primary key. There is no schema evolution, so every column must already exist."""
        self.read(needs=updates_df.schema)
        updates_df.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()

    def is_same(self, other: Table) -> bool:
        """Return True if both tables use the same connector and options."""
        return isinstance(other, StoreTable) and (other.connector, other.options) == (
            self.connector,
            self.options,
        )
