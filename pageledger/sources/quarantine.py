"""Quarantine storage for rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.folders import Folder, isolated_write_options

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Quarantine:
    """An append-only Parquet dataset that deduplicates records across redeliveries and job reruns."""

    def __init__(self, spark: SparkSession, path: str, beside: Folder | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        if beside is not None and self.folder.overlaps(beside):
            raise ValueError(
                f"the quarantine {path} must lie apart from the table {beside.uri}"
            )

    def add(self, df: DataFrame) -> None:
        """Append records that are not already quarantined, adding a content hash as ``fingerprint``."""
        is_first_write = not self.folder.names()
        if not is_first_write and df.isEmpty():
            return
        record_json = F.to_json(F.struct(*df.columns), _MICROSECOND_FORMAT_OPTIONS)
        df = df.withColumn("fingerprint", F.sha2(record_json, 256)).dropDuplicates(
            ["fingerprint"]
        )
        if not is_first_write:
            existing_df = self.spark.read.schema("fingerprint string").parquet(
                self.folder.uri
            )
            df = df.join(existing_df, "fingerprint", "left_anti").select(*df.columns)
        df.write.mode("append").options(**isolated_write_options()).parquet(
            self.folder.uri
        )
