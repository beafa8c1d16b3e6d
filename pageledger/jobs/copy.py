"""Job that copies a page-day table."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pageledger.jobs.tables import TableOrPath, Tables, as_table, open_day_table
from pageledger.plans.days import gather_days, scan_by_days
from pageledger.schemas import page_day_schema
from pageledger.sources.day_table import DayTable

log = logging.getLogger(__name__)


def copy_table(
    spark: SparkSession,
    source_table: TableOrPath,
    target_table: TableOrPath | None = None,
) -> None:
    """Upsert all source rows, with all their columns, into the target. Nothing is cleaned or deleted.

    A new target is partitioned by date, so use this job to convert unpartitioned files into a table that other
    jobs can update. An existing target must have all source columns with matching types; any extra columns
    are set to null on replaced rows. Copying a table onto itself is a no-op.
    """
    source = as_table(spark, source_table)
    if target_table is None or source.is_same(as_table(spark, target_table)):
        source.read(needs=page_day_schema())
        log.info("the source is its own target, so there is nothing to copy")
        return

    target = Tables.open(spark, source, target_table).target
    df, is_partitioned = source.read(needs=page_day_schema()), source.is_partitioned()
    if target.exists():
        extra_fields = [
            field
            for field in target.read(needs=df.schema).schema
            if field.name not in df.columns
        ]
        df = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in extra_fields}
        )
        target.upsert(df, days=source.days() if is_partitioned else None)
    else:
        cluster_by_date = scan_by_days if isinstance(source, DayTable) else gather_days
        open_day_table(spark, target).replace_days(
            df if is_partitioned else cluster_by_date(df)
        )
