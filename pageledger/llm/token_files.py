"""Store token ids as Parquet list columns, optimized for point lookups and length-only scans.

A folder contains one file (a *shard*) per ``doc_id`` range, plus a ``_shards`` table with each shard's global
token offset. Rows are sorted, row groups are sized by token count, and every column has a page index, so a
filter on ``doc_id`` prunes files, row groups and pages. Any Parquet reader can open the shards.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pageledger.folders import Folder
from pageledger.llm.documents import decodable_text, range_partition_and_sort
from pageledger.llm.tasks import task_file, require_empty_folder
from pageledger.llm.tokens import TextEncoder
from pageledger.plans.lookups import broadcast_if_small

_SHARD_TABLE = "_shards"
_METADATA_COLUMNS = ("doc_id", "shard", "shard_offset", "n_tokens")
_ROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_METADATA_COLUMNS, pa.int64()), "ids": pa.list_(pa.int32())}
)
_IDS_LEAF = "ids.list.element"


@dataclass(frozen=True)
class Layout:
    """Parquet writer settings. Token ids use per-row-group ``dictionary`` encoding or bit-packed ``delta`` encoding."""

    encoding: str = "dictionary"
    row_group_tokens: int = 4 << 20
    page_bytes: int = 64 << 10
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        if self.row_group_tokens < 1 or self.page_bytes < 1:
            raise ValueError("row groups and pages need a positive size")

    def open(self, stream: pa.NativeFile) -> pq.ParquetWriter:
        """Open a Parquet writer for one shard."""
        dictionary_columns = [_IDS_LEAF] if self.encoding == "dictionary" else []
        delta_columns = [
            name
            for name in (*_METADATA_COLUMNS, _IDS_LEAF)
            if name not in dictionary_columns
        ]
        return pq.ParquetWriter(
            stream,
            _ROW_SCHEMA,
            use_dictionary=dictionary_columns,
            column_encoding=dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            compression=self.compression,
            data_page_size=self.page_bytes,
            write_page_index=True,
            write_page_checksum=True,
            sorting_columns=[pq.SortingColumn(0, nulls_first=True)],
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    *,
    tokenizer_file: str,
    end_id: int,
    layout: Layout = Layout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Texts are range-partitioned into one shard per shuffle partition and tokenized in the writing task. A null or
    empty text produces only ``end_id``. No rows are dropped: a null ``doc_id`` sorts first, and rows sharing one,
    which may span many shards, are ordered by the text's first 16 bytes and its hash. Other columns are ignored.
    The folder must be new or empty, and is readable once this call returns.
    """
    output_uri = require_empty_folder(documents.sparkSession, folder).uri
    encoder = TextEncoder.per_worker(documents.sparkSession, tokenizer_file, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        num_rows = 0
        num_tokens = 0
        parts = _row_group_parts(
            encoder.get().encode_batches(itertools.chain([first_batch], batches)),
            shard,
            layout,
        )
        with task_file(output_uri, ".parquet") as (file_name, stream), layout.open(
            stream
        ) as writer:
            for _, group in itertools.groupby(parts, key=lambda pair: pair[0]):
                table = pa.Table.from_batches(part for _, part in group)
                writer.write_table(table, row_group_size=len(table))
                num_rows, num_tokens = num_rows + len(table), num_tokens + int(
                    table["n_tokens"].to_numpy().sum()
                )
        yield pa.record_batch(
            {
                "shard": [shard],
                "file": [file_name],
                "documents": [num_rows],
                "tokens": [num_tokens],
            }
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), decodable_text().alias("text")
    )
    sorted_texts = range_partition_and_sort(texts, "doc_id", key_bytes=16)
    shards = sorted_texts.mapInArrow(
        write_shard, "shard bigint, file string, documents bigint, tokens bigint"
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = shards.withColumn(
        "shard_start", F.zeroifnull(F.sum("tokens").over(preceding_shards))
    )
    shards.write.parquet(f"{output_uri}/{_SHARD_TABLE}/table")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the page indexes. Token data is read only if ``ids`` is used.
    """
    return _with_global_offsets(*_read_shards(spark, folder))


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the global token range ``[start, end)``, with the same schema as ``read_token_files``.

    The range is clamped to the token stream, and the first and last documents are trimmed to fit. Both are
    located without reading token data, and row groups and pages outside them are pruned.
    """
    documents, shards = _read_shards(spark, folder)
    shard = F.col("shard")
    offset = F.col("shard_offset")
    start = max(start, 0)
    end = min(end, shards.agg(F.sum("tokens")).first()[0] or 0)
    if start >= end:
        return _with_global_offsets(documents.limit(0), shards)

    def locate_document(position: int) -> tuple[int, int]:
        shard_row = (
            shards.where(F.col("shard_start") <= position).orderBy(shard.desc()).first()
        )
        candidates = documents.where(
            (shard == shard_row.shard) & (offset <= position - shard_row.shard_start)
        )
        return shard_row.shard, candidates.agg(F.max(offset)).first()[0]

    (first_shard, first_offset), (last_shard, last_offset) = locate_document(
        start
    ), locate_document(end - 1)
    lower_bound_filter = (shard > first_shard) | (
        (shard == first_shard) & (offset >= first_offset)
    )
    upper_bound_filter = (shard < last_shard) | (
        (shard == last_shard) & (offset <= last_offset)
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    overlapping_docs = _with_global_offsets(
        documents.where(lower_bound_filter & upper_bound_filter), shards
    )
    return overlapping_docs.withColumns(
        {"start": slice_start, "n_tokens": length, "ids": ids}
    )


def _read_shards(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the documents from all shards and the shard metadata table."""
    source = Folder(spark, folder)
    shards = spark.read.parquet((source / _SHARD_TABLE / "table").uri)
    return spark.read.schema(from_arrow_schema(_ROW_SCHEMA)).parquet(source.uri), shards


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    documents = documents.join(
        broadcast_if_small(shards.select("shard", "shard_start")), "shard"
    )
    return documents.select(
        "doc_id",
        (F.col("shard_start") + F.col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _row_group_parts(
    encoded_batches: Iterable[tuple[pa.Array, pa.ListArray]], shard: int, layout: Layout
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(row group index, batch)`` pairs for a shard, assigning documents to row groups by start offset."""
    shard_offset = 0
    for doc_ids, ids in encoded_batches:
        offsets = ids.offsets.to_numpy().astype(np.int64) + shard_offset
        batch = pa.record_batch(
            [doc_ids, np.full(len(ids), shard), offsets[:-1], np.diff(offsets), ids],
            _ROW_SCHEMA,
        )
        row_groups = np.unique(
            offsets[:-1] // layout.row_group_tokens,
            return_index=True,
            return_counts=True,
        )
        for group_index, first_row, num_rows in zip(*row_groups):
            yield group_index, batch.slice(first_row, num_rows)
        shard_offset = offsets[-1]
