"""Document keys and helpers for joining results back to document rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.plans.lookups import Lookup

# Maximum size of the bitmap filter used when a join side is too large to broadcast: about four million 64-bit rows.
MAX_BITMAP_BITS = 1 << 28
# N bits per result give a false positive rate of about 1/N. False positives are shuffled despite having no match.
_BITS_PER_RESULT = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def decodable_text() -> Column:
    """Return text that Python can decode. Invalid UTF-8, which Spark allows, becomes the replacement character."""
    return F.make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes. ``bytes.split`` splits only on ASCII whitespace, the word delimiter used here."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build the ``doc`` join key from the id and a text hash, which disambiguates null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name, existing_names = "_helper", {name.lower() for name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    expensive_expr: Column,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``expensive_expr`` once per row and add the columns derived from it."""
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, expensive_expr)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def split_by_bitmap_filter(
    df: DataFrame, row_hash: Column, hashes_df: DataFrame, bits: int = MAX_BITMAP_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in the single-column ``hashes_df`` and rows whose hash cannot be.

    Neither output is shuffled: the hashes are broadcast as a bitmap of at most ``MAX_BITMAP_BITS`` bits.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(
            F.shiftright(value, 6), F.lit(max(min(bits, MAX_BITMAP_BITS) // 64, 1))
        )

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )

    temp_col = unique_column_name(df)
    lookup_hash = F.col("hash")
    bitmap_df = (
        hashes_df.toDF("hash")
        .groupBy(word_index(lookup_hash).alias("word"))
        .agg(F.bit_or(bit_mask(lookup_hash)).alias("bits"))
    )
    bitmap_df = F.broadcast(bitmap_df.select(F.struct("word", "bits").alias(temp_col)))
    entry = F.col(temp_col)
    is_set = (entry["word"] == word_index(row_hash)) & (
        entry["bits"].bitwiseAND(bit_mask(row_hash)) != 0
    )
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def join_by_key(documents: DataFrame, results: Lookup, how: str = "left") -> DataFrame:
    """Join documents to results that have one row per ``doc``. Result columns replace columns of the same name.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If the results are too large to broadcast, a bitmap
    filter limits the shuffle to possible matches. If the results would saturate the bitmap, all documents are shuffled.
    """
    join_key = unique_column_name(documents)
    result_schema = results.rows.drop("doc").schema

    def join_results(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn(join_key, document_key()).drop(*result_schema.names)
        return keyed_df.join(
            results.join_side.withColumnRenamed("doc", join_key), join_key, how
        ).drop(join_key)

    if results.is_small or results.count > MAX_BITMAP_BITS:
        return join_results(documents)
    hashes_df = results.rows.select(F.xxhash64("doc.doc_id"))
    candidates_df, unmatched_df = split_by_bitmap_filter(
        documents, F.xxhash64("doc_id"), hashes_df, _BITS_PER_RESULT * results.count
    )
    if how in ("inner", "left_semi"):
        return join_results(candidates_df)
    null_columns = [
        F.lit(None).cast(field.dataType) for field in result_schema if how == "left"
    ]
    return join_results(candidates_df).union(
        unmatched_df.drop(*result_schema.names).select("*", *null_columns)
    )


def range_partition_and_sort(
    df: DataFrame, *order_by: Column | str, key_bytes: int
) -> DataFrame:
    """Range-partition and sort by ``order_by``, keeping partitions balanced even when many rows tie.

    Spark collects a sample of keys to pick range boundaries, so ties are broken by the first ``key_bytes`` of ``text``
    and then by a hash of the full text. Identical texts are interchangeable and are split by source partition id.
    """
    sort_keys = [
        *order_by,
        F.substring(text_bytes(), 1, key_bytes),
        F.xxhash64(text_or_empty()),
    ]
    return df.repartitionByRange(
        *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys, "text")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per ``doc``.

    Intervals are deduplicated before the shuffle, so document length bounds group size even for duplicate documents.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select("doc", F.inline("spans"))
        .withColumn("opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_length(spans: Column) -> Column:
    """Return the total length of disjoint spans, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            spans, zero, lambda total, span: total + span["end"] - span["start"]
        ),
        zero,
    )
