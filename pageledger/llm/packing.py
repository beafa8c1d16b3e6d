"""Build training sequences by power-of-two decomposition.

Each document is split by the binary decomposition of its length, and the chunks are bucketed by length. Each chunk
is its own sequence, so sequences never cross document boundaries or need padding (Pouransari et al., "Dataset
Decomposition: Faster LLM Training with Variable Sequence Length Curriculum", 2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.llm.documents import decodable_text
from pageledger.llm.steps import settle
from pageledger.llm.tasks import require_empty_folder
from pageledger.llm.tokens import TextEncoder
from pageledger.plans.lookups import Lookup
from pageledger.plans.ordering import with_running_totals

ID_BYTES = 4
_CHUNK_SCHEMA = "task int, row bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint"


def write_buckets(
    documents: DataFrame,
    folder: str,
    *,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 4096,
) -> None:
    """Tokenize and chunk the documents, then write them as Parquet partitioned by ``length``, without a shuffle.

    A document of 9,000 tokens, including ``end_id``, yields chunks of 4096, 4096, 512, 256, 32 and 8, in that order.
    Null or empty text yields one chunk containing only ``end_id``. Every row is treated as a document, even if its id
    is null or duplicated; other columns are ignored. The folder must be new or empty.
    """
    _require_power_of_two(max_length, "the longest sequence")
    target = require_empty_folder(documents.sparkSession, folder)
    chunks_df = _split_into_chunks(
        _encode(documents, tokenizer_file, end_id), max_length
    )
    # Each task writes one file per length, and row numbers are consecutive within each file.
    position_columns = {
        "task": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    writer = (
        chunks_df.sortWithinPartitions("length", "doc_id", "start")
        .withColumns(position_columns)
        .write.mode("append")
    )
    writer.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": 1})
    writer.option("parquet.enable.dictionary", False).partitionBy("length").parquet(
        target.uri
    )


def read_sequences(
    spark: SparkSession, folder: str, batch_tokens: int = 1 << 20
) -> DataFrame:
    """Read the saved chunks and add ``sequence_id`` and ``batch``; ``ids`` holds little-endian 32-bit integers.

    Sequence ids are consecutive from 0, ordered by descending bucket length and then by file, so each batch is stored
    contiguously. ``batch`` starts at 0 in each bucket, and every batch except a bucket's last holds exactly
    ``batch_tokens`` tokens, or one sequence if that is longer. Filtering on ``length`` reads ``ids`` only from that
    partition. Ids are assigned from per-file row counts without moving the chunks, so buckets can be of any size.
    """
    _require_power_of_two(batch_tokens, "a batch")
    chunks_df = spark.read.schema(_CHUNK_SCHEMA).parquet(folder)
    file_stats = chunks_df.groupBy("length", "task").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows")
    )
    totals = {
        "running": {"so_far": F.col("rows")},
        "overall": {"bucket_size": F.col("rows")},
    }
    file_stats = with_running_totals(settle(file_stats), ["length"], ["task"], **totals)
    row_offset = F.col("so_far") - F.col("rows") - F.col("first_row")
    file_stats = Lookup.of(
        file_stats.select("length", "task", row_offset.alias("shift"), "bucket_size")
    )

    bucket_start, running_total = F.lit(0), 0
    for length, bucket_size in sorted(
        file_stats.rows.select("length", "bucket_size").distinct().collect(),
        reverse=True,
    ):
        bucket_start = F.when(F.col("length") == length, running_total).otherwise(
            bucket_start
        )
        running_total = running_total + bucket_size
    index_in_bucket = F.col("row") + F.col("shift")
    batch = F.call_function(
        "div",
        index_in_bucket * F.least("length", F.lit(batch_tokens)),
        F.lit(batch_tokens),
    )
    id_columns = [
        (bucket_start + index_in_bucket).alias("sequence_id"),
        batch.alias("batch"),
    ]
    joined_df = chunks_df.join(file_stats.join_side, ["length", "task"])
    return joined_df.select(
        "doc_id", "start", "length", "doc_tokens", *id_columns, "ids"
    )


def _require_power_of_two(n_tokens: int, description: str) -> None:
    if n_tokens < 1 or n_tokens.bit_count() != 1:
        raise ValueError(
            f"{description} must hold a power of two of tokens, not {n_tokens}"
        )


def _encode(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    encoder = TextEncoder.per_worker(documents.sparkSession, tokenizer_file, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in encoder.get().encode_batches(batches):
            byte_offsets = token_ids.offsets.to_numpy() * ID_BYTES
            values = token_ids.values.to_numpy().astype("<i4", copy=False)
            packed_ids = pa.Array.from_buffers(
                pa.binary(),
                len(token_ids),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
            )
            yield pa.record_batch({"doc_id": doc_ids, "ids": packed_ids})

    texts_df = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), decodable_text().alias("text")
    )
    return texts_df.mapInArrow(encode, "doc_id bigint, ids binary")


def _split_into_chunks(encoded_df: DataFrame, max_length: int) -> DataFrame:
    """Split token ids into power-of-two chunks.

    Negative steps produce the full-length chunks. Step ``n >= 0`` covers the remainder's ``n``-th bit, highest first.
    """
    n_tokens = F.col("doc_tokens")
    step = F.col("step")
    n_bits = max_length.bit_length() - 1
    n_full_chunks = F.shiftright(n_tokens, n_bits)
    bit_mask = F.call_function("shiftright", F.lit(max_length), (step + 1).cast("int"))
    length = F.when(step < 0, max_length).otherwise(n_tokens.bitwiseAND(bit_mask))
    start = F.when(step < 0, (n_full_chunks + step) * max_length).otherwise(
        n_tokens - n_tokens % (2 * bit_mask)
    )
    token_ids = F.substring(
        "ids",
        (F.col("start") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return (
        encoded_df.withColumn(
            "doc_tokens", F.call_function("div", F.octet_length("ids"), F.lit(ID_BYTES))
        )
        .withColumn("step", F.explode(F.sequence(-n_full_chunks, F.lit(n_bits - 1))))
        .withColumns({"start": start, "length": length})
        .filter(F.col("length") > 0)
        .select("doc_id", "start", "doc_tokens", token_ids.alias("ids"), "length")
    )
