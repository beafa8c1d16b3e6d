"""Queries that run each operator on a full table in a data directory and summarize the result as counts and digests.

Every query takes ``(spark, data_dir)``. Queries that write files use the cluster's shared scratch directory and report
on the data read back. Where output columns can be expressed in SQL, the adjacent constant holds the DuckDB equivalent.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageledger.llm import chat, packing, secret_scan, token_files, warc
from pageledger.llm.decontamination import with_contamination
from pageledger.llm.fertility import with_quality
from pageledger.llm.licenses import with_licenses
from pageledger.llm.simhash import cluster_near_duplicates
from pageledger.llm.substrings import with_repeats_removed
from pageledger.llm.tokens import vocabulary_file
from pageledger.plans.scratch import create_app_scratch_dir

END_ID = 2
# The license names whose match positions are reported.
BASE_NAMES = ("mit license", "apache license", "general public license")

_SPACED_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's payload size and SHA-1, resolving revisit records."""
    scratch_dir = create_app_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), scratch_dir)
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        warc.read_archives(spark, scratch_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster at a Hamming radius of 2."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, radius=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and first and last positions of its ``BASE_NAMES`` matches."""
    base_matches = F.filter(
        "license_names", lambda match: match["name"].isin(*BASE_NAMES)
    )
    return with_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


LICENSE_SCAN_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
found AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def chat_round_trip(
    conversations: DataFrame, template: chat.ChatTemplate = chat.DEFAULT_TEMPLATE
) -> DataFrame:
    """Format and write conversations, then read them back and hash the turns and the text included in the loss.

    SHA-256 must be computed sequentially, so each conversation's turns stream through one task, a batch at a time.
    """
    spark = conversations.sparkSession
    scratch_dir = create_app_scratch_dir(spark, "conversations")
    chat.format_turns(conversations, template).write.mode("append").parquet(scratch_dir)
    saved = spark.read.parquet(scratch_dir)

    text = F.array_join("segments.text", "")
    turns = F.transform(
        template.parse(text),
        lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"]),
    )
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    turn_cols = {
        "turns": turns,
        "learnt": template.unescape(loss_text),
        "chars": F.length(text),
    }
    sorted_turns = saved.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = itertools.starmap(
            _digest_conversation,
            itertools.groupby(rows, key=lambda row: row["conv_id"]),
        )
        while chunk := list(itertools.islice(digests, 10_000)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    digests = (
        sorted_turns.withColumns(turn_cols)
        .select("conv_id", *turn_cols)
        .mapInArrow(digest_partition, schema)
    )
    validation_results = chat.validate_conversations(saved, template).withColumnRenamed(
        "conv_id", "judged"
    )
    return digests.join(
        validation_results, F.col("conv_id").eqNullSafe(F.col("judged"))
    ).drop("judged")


def _digest_conversation(conv_id: int | None, rows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for row in rows:
        turns_hash.update("".join(row["turns"]).encode())
        loss_hash.update(row["learnt"].encode())
        n_turns += len(row["turns"])
        loss_chars += len(row["learnt"])
        formatted_chars += row["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility metrics and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = [
        "script",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
        "symbol_token_share",
    ]
    reasons = F.array_join("rejected_for", ",").alias("rejected_for")
    scored = with_quality(read_table(spark, data_dir))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols, reasons
    )


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_SPACED_WORDS} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document; return word counts and the remaining text's hash."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    deduplicated = with_repeats_removed(read_table(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into numbered sequences of up to 4096 token ``ids``, each one whole chunk of a single document."""
    spark = documents.sparkSession
    tokenizer_file = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    scratch_dir = create_app_scratch_dir(spark, "buckets")
    packing.write_buckets(
        documents,
        scratch_dir,
        tokenizer_file=tokenizer_file,
        end_id=END_ID,
        max_length=4096,
    )
    chunks = packing.read_sequences(spark, scratch_dir).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    position_cols = ["sequence_id", F.lit(0).cast("bigint").alias("offset"), "batch"]
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_cols, "ids"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed output and the CRC-32 of its token ids."""
    return pack_documents(read_table(spark, data_dir), tokenizer_dir).drop("ids")


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, token count and token id CRC-32."""
    scratch_dir = create_app_scratch_dir(spark, "tokens")
    tokenizer_file = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir),
        scratch_dir,
        tokenizer_file=tokenizer_file,
        end_id=END_ID,
    )

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return token_files.read_token_files(spark, scratch_dir).mapInArrow(
        checksum_partition, schema
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    scored = with_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    summary_cols = [
        _size(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
    ]
    return scored.select("doc_id", "n_words", "n_hit", *summary_cols, "contaminated")


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS rest
    FROM places
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM ahead JOIN windows ON word = passage[1] AND rest[:size] = passage
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit, count(DISTINCT item) AS n,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(n, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's rule-based secret findings and list all spans, including learned-format matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return _size(F.filter("secrets", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    rule_findings = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.LEARNED
    )
    return secret_scan.with_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in secret_scan.RULES],
        F.sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _size(array: Column) -> Column:
    return F.size(array).cast("bigint")
