"""Read and write WARC archives compressed with a shared Zstandard dictionary.

Following the IIPC's "Zstandard Compression for WARC Files", each file starts with a skippable frame containing
the dictionary, followed by one frame per record. This allows random access to records while storing markup
common to many pages only once. Spark expressions build and parse the records; Python tasks only handle frames.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import logging
import math
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.folders import Folder
from pageledger.llm.steps import settle
from pageledger.llm.tasks import (
    SLICE_BYTES,
    resolve_file_system,
    task_file,
    require_empty_folder,
)
from pageledger.plans.lookups import broadcast_if_small

log = logging.getLogger(__name__)

SUFFIX = ".warc.zst"
# Smaller payloads are not deduplicated, because a revisit record would save no space.
MIN_REVISIT_BYTES = 1000
# Bytes taken from each end of a sampled record to train the dictionary, since that is where markup repeats.
SAMPLE_EDGE_BYTES = 2048

_INDEX_PATH = "_index/records"
# A record's header and content block.
_Record = tuple[bytes, bytes]

# Defined by the specifications: the two frame magic numbers and the identical-payload revisit profile.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: dt.datetime | None = None,
    sample_records: int = 2048,
    dictionary_bytes: int = 110 << 10,
    level: int = 6,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, one file per task, and return the index.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the largest id becomes a
    ``response`` record and the rest become ``revisit`` records. The dictionary is trained on at most
    ``sample_records`` records and is omitted if there are too few. The index, saved under ``_index``, holds each
    record's ``file``, ``offset`` and ``length``. Records are sorted by page id within each file.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace in urls is
    percent-encoded. Null ids sort first. Duplicate rows are all written, with the same record id. Other columns
    are ignored. The folder must be new or empty; empty input produces only an empty index.
    """
    spark = pages.sparkSession
    output_uri = require_empty_folder(pages.sparkSession, folder).uri
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages, date)
    # A single pass feeds both duplicate detection and sampling. Only the sampled payloads are retained.
    is_sampled = (
        F.pmod(
            F.xxhash64("page_id", "uri"),
            F.lit(max(math.ceil(pages.count() / sample_records), 1)),
        )
        == 0
    )
    summary_columns = {
        "size": F.octet_length("payload"),
        "payload": F.when(is_sampled, F.col("payload")),
    }
    summaries = settle(captures.withColumns(summary_columns))
    originals = broadcast_if_small(_find_originals(summaries))
    sampled = summaries.filter(F.col("payload").isNotNull())
    dictionary = _train_dictionary(
        _build_records(sampled, originals, date),
        sample_records,
        dictionary_bytes,
        level,
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        with task_file(output_uri, SUFFIX) as (file_name, stream):
            if dictionary:
                stream.write(
                    _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
                )
            for batch in itertools.chain([first_batch], batches):
                start = stream.tell()
                lengths = [
                    stream.write(compressor.compress(record.as_buffer()))
                    for record in batch["record"]
                ]
                offsets = list(itertools.accumulate(lengths, initial=start))[:-1]
                locations = {
                    "file": [file_name] * len(batch),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch(
                    {
                        "page_id": batch["page_id"],
                        "record_id": batch["record_id"],
                        **locations,
                    }
                )

    index_schema = (
        "page_id bigint, record_id string, file string, offset bigint, length bigint"
    )
    # A file and its index rows may come from different task attempts, so the write order must be deterministic.
    sorted_records = _build_records(captures, originals, date).sortWithinPartitions(
        "page_id", "record_id"
    )
    sorted_records.mapInArrow(write_file, index_schema).write.parquet(
        f"{output_uri}/{_INDEX_PATH}"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``page_id``, ``record_id`` and frame location (``file``, ``offset`` and ``length``)."""
    return spark.read.parquet((Folder(spark, folder) / _INDEX_PATH).uri)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to_record`` and ``payload``.

    Files are streamed one record at a time. Revisit records have an empty payload; see ``resolve_revisits``. A
    corrupt frame or truncated record fails the read.
    """

    def read_files(rows: Iterator[dict]) -> Iterator[_Record]:
        return itertools.chain.from_iterable(
            _read_all_records(row["path"]) for row in rows
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
        .select("path")
    )
    return _parse_records(files, read_files)


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Like ``read_archives``, but read only the byte ranges of the records listed in ``index``.

    Index rows are range-partitioned by file and offset, so a large file is split across tasks, each of which loads
    its dictionary once. Duplicate rows produce duplicate records, and rows with a null location are skipped.
    """
    source_uri = Folder(index.sparkSession, folder).uri

    def read_frames(rows: Iterator[dict]) -> Iterator[_Record]:
        for file_name, frames in itertools.groupby(rows, key=lambda row: row["file"]):
            yield from _read_records_at(f"{source_uri}/{file_name}", frames)

    frames = index.select("file", "offset", "length").dropna()
    return _parse_records(
        frames.repartitionByRange("file", "offset").sortWithinPartitions(
            "file", "offset"
        ),
        read_frames,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, and add that page id as ``refers_to``.

    Pass ``payload``, or reduce shuffle size by dropping it and passing columns derived from it.
    """
    records = settle(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    revisits = records.filter(is_revisit).drop(*columns, "refers_to")
    referenced = responses.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = revisits.join(
        settle(referenced.dropDuplicates(["refers_to_record"])),
        "refers_to_record",
        "left",
    )
    return non_revisits.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        resolved
    )


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    uri = F.coalesce(F.col("url"), F.lit("about:blank"))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(F.col("page_id").cast("bigint"), uri, payload).toDF(
        "page_id", "uri", "payload"
    )
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    captures = captures.withColumn("content", F.sha2("payload", 256))
    digest = F.md5(F.concat_ws(" ", F.lit(date), "page_id", "uri", "content"))
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", uuid)


def _find_originals(captures: DataFrame) -> DataFrame:
    """Return the ``original`` capture for each deduplicated ``content`` hash, using map-side partial aggregation."""
    return (
        captures.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )


def _build_records(captures: DataFrame, originals: DataFrame, date: str) -> DataFrame:
    """Serialize captures as WARC records, returning ``page_id``, ``record_id`` and the uncompressed ``record``."""
    is_revisit = F.col("original.record_id") != F.col("record_id")
    payload = F.col("payload")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length(payload),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, F.lit(b"")).otherwise(payload),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields), F.col("block"), F.lit(b"\r\n\r\n")
    )
    blocks = captures.join(originals, "content", "left").withColumn("block", block)
    return blocks.select("page_id", "record_id", record.alias("record"))


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including the terminating blank line. Fields with null values are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _train_dictionary(
    records: DataFrame, sample_records: int, dictionary_bytes: int, level: int
) -> bytes:
    record = F.col("record")
    edge_bytes = SAMPLE_EDGE_BYTES
    head_and_tail = F.concat(
        F.substring(record, 1, edge_bytes), F.substring(record, -edge_bytes, edge_bytes)
    )
    truncated = records.select(
        F.when(F.octet_length(record) > 2 * edge_bytes, head_and_tail).otherwise(record)
    )
    samples = sorted(bytes(row[0]) for row in truncated.take(sample_records))
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError as error:
        log.warning(
            "no dictionary can be trained on %d records, so none is used: %s",
            len(samples),
            error,
        )
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _parse_records(
    locations: DataFrame, read_partition: Callable[[Iterator[dict]], Iterator[_Record]]
) -> DataFrame:
    """Apply ``read_partition`` to each partition of ``locations`` and parse its records in size-bounded batches."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for header, block in read_partition(
            row for batch in batches for row in batch.to_pylist()
        ):
            rows.append(
                {
                    "header": header.decode(errors="replace"),
                    "payload": block.partition(b"\r\n\r\n")[2],
                }
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def extract_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all("header", F.lit(rf"(?i)\n{name}: *([^\r]*)")), 0
        )

    return locations.mapInArrow(read_batches, "header string, payload binary").select(
        extract_field("Page-ID").cast("bigint").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Refers-To").alias("refers_to_record"),
        "payload",
    )


@contextmanager
def _open_archive(
    uri: str,
) -> Iterator[tuple[pa.NativeFile, zstandard.ZstdDecompressor]]:
    """Yield the archive file, positioned at its first record, and a decompressor that uses its dictionary."""
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        dictionary = b""
        if file.read(4) == _DICTIONARY_MAGIC:
            dictionary = file.read(*struct.unpack("<I", file.read(4)))
        else:
            file.seek(0)
        yield file, zstandard.ZstdDecompressor(_load_dictionary(dictionary))


def _read_records_at(uri: str, locations: Iterable[dict]) -> Iterator[_Record]:
    with _open_archive(uri) as (file, decompressor):
        for location in locations:
            frame = file.read_at(location["length"], location["offset"])
            yield _split_record(
                decompressor.decompress(frame, allow_extra_data=False), uri
            )


def _read_all_records(uri: str) -> Iterator[_Record]:
    with _open_archive(uri) as (file, decompressor):
        while compressed := file.read(io.DEFAULT_BUFFER_SIZE):
            while compressed:
                frame_decoder = decompressor.decompressobj()
                chunks = [frame_decoder.decompress(compressed)]
                while not frame_decoder.eof:
                    if not (compressed := file.read(io.DEFAULT_BUFFER_SIZE)):
                        raise ValueError(f"{uri} ends inside a record")
                    chunks.append(frame_decoder.decompress(compressed))
                compressed = frame_decoder.unused_data
                yield _split_record(b"".join(chunks), uri)


def _split_record(record: bytes, uri: str) -> _Record:
    header, _, rest = record.partition(b"\r\n\r\n")
    length_match = _CONTENT_LENGTH.search(header)
    if (
        not header.startswith(b"WARC/")
        or not length_match
        or rest[int(length_match[1]) :] != b"\r\n\r\n"
    ):
        raise ValueError(f"{uri} has a frame that isn't one whole record")
    return header, rest[:-4]
