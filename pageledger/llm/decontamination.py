"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

Winnowing selects the k-gram with the minimum hash in each window of words as its fingerprint. Adjacent windows
usually select the same one, which keeps the set small, and identical windows always do (Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Document and benchmark fingerprints are
joined, and each match is extended to the surrounding windows, which are compared word for word. No shared window is
missed, and hash collisions cause no false positives.

Words are sequences of letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.llm.documents import (
    document_key,
    join_by_key,
    merge_spans,
    split_by_bitmap_filter,
    text_or_empty,
    total_length,
)
from pageledger.llm.steps import settle, materialize_with_metrics
from pageledger.plans.lookups import Lookup, broadcast_if_small

WINDOW_WORDS = 13
GRAM_WORDS = 6
MAX_HIT_PERCENT = 5

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Number of windows per segment. Text is winnowed in overlapping segments to bound the array size per row.
_SEGMENT_WORDS = 1024
# A fingerprint is a hash whose low bits store its position in the segment, so the leftmost k-gram wins ties.
_POSITION_MASK = 2 * _SEGMENT_WORDS - 1


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (0-based word offsets, end exclusive), ``n_hit``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A benchmark window is ``window`` consecutive words of an item,
    or the whole item if shorter. Each word within a matching window is a hit, and a document with hits is contaminated
    if they cover at least ``max_hit_percent`` of its words. Null or empty text has no words in either input. Duplicate
    items count once, and items with a null ID match but are omitted from ``item_ids``. Each document row is evaluated
    on its own text, even if its ID is null or duplicated.
    """
    windows = _benchmark_windows(benchmark, window)
    matches = _find_occurrences(documents, windows, window)
    matched_items = (
        matches.select("doc", "passage")
        .distinct()
        .join(windows.select("passage", "item_id"), "passage")
    )
    matched_items = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = (
        merge_spans(matches)
        .withColumnRenamed("spans", "hit_spans")
        .join(matched_items, "doc")
    )

    word_counts_df = documents.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    )
    return (
        join_by_key(word_counts_df, Lookup.of(hits))
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", total_length(F.col("hit_spans")))
        .withColumn("contaminated", _is_contaminated(F.col("n_hit"), max_hit_percent))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag as contaminated."""
    matches = _find_occurrences(
        documents, _benchmark_windows(benchmark, window), window
    )
    hits = merge_spans(matches).join(matches.select("doc", "n_words").distinct(), "doc")
    contaminated_keys = hits.filter(
        _is_contaminated(total_length(F.col("spans")), max_hit_percent)
    ).select("doc")
    return join_by_key(documents, Lookup.of(contaminated_keys), "left_anti")


def _is_contaminated(n_hit: Column, max_hit_percent: float) -> Column:
    return (n_hit > 0) & (100 * n_hit >= F.col("n_words") * max_hit_percent)


def _words() -> Column:
    text = text_or_empty()
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    lower_text = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    lower_text = lower_text.otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lower_text, F.lit(_WORD), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (``item_id``, ``passage``) pairs, where a passage is one window's words joined by spaces."""
    if not 1 <= window <= _SEGMENT_WORDS:
        raise ValueError(
            f"a window must have between 1 and {_SEGMENT_WORDS} words, not {window}"
        )
    window_starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    passage = F.array_join(F.slice("words", F.col("first"), window), " ")
    windows = (
        benchmark.select("item_id", _words())
        .withColumn("first", window_starts)
        .withColumn("passage", passage)
    )
    return settle(
        windows.filter(F.col("passage") != "").select("item_id", "passage").distinct()
    )


def _find_occurrences(
    documents: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Find each occurrence of a ``passage`` in a ``doc``, with its ``start``, ``end`` and the document's ``n_words``.

    Each hash joins to a single row listing up to ``window ** 2`` passage extents (offset and length) around it.
    This avoids a many-to-many join on phrases shared by many items and many documents.
    """
    passages = windows.select("passage").distinct()
    anchors, widths = _build_anchors(passages, window)
    # Keep only the words needed to extend a match, from ``origin`` on. A broadcast join slices them only for matches.
    origin = F.greatest(F.col("place") - (window - min(GRAM_WORDS, window)), F.lit(0))
    context_words = F.slice("words", origin + 1, F.col("place") - origin + window)
    fingerprints = _document_fingerprints(documents, widths, window).withColumns(
        {"origin": origin, "words": context_words}
    )

    passage_start = F.col("place") - F.col("before")
    context_offset = F.greatest(passage_start - F.col("origin"), F.lit(0))
    candidates = (
        _join_anchors(fingerprints, Lookup.of(anchors))
        .select("*", F.inline("extents"))
        .filter(
            (passage_start >= 0) & (context_offset + F.col("length") <= F.size("words"))
        )
        .withColumn(
            "passage",
            F.array_join(F.slice("words", context_offset + 1, F.col("length")), " "),
        )
        .withColumn("start", F.col("segment") + passage_start)
        .select(
            "doc",
            "n_words",
            "passage",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
        )
    )
    return settle(candidates.join(broadcast_if_small(passages), "passage", "left_semi"))


def _join_anchors(fingerprints: DataFrame, anchors: Lookup) -> DataFrame:
    """Join document fingerprints to benchmark anchors without shuffling the entire corpus.

    If the anchors are too large to broadcast, a bounded-size bitmap of their hashes is broadcast as a prefilter
    instead. Only fingerprints whose bit is set reach the exact join.
    """
    if not anchors.is_small:
        fingerprints, _ = split_by_bitmap_filter(
            fingerprints, F.col("hash"), anchors.rows.select("hash")
        )
    return fingerprints.join(anchors.join_side, "hash")


def _build_anchors(passages: DataFrame, window: int) -> tuple[DataFrame, list[int]]:
    """Return the passage ``extents`` for each fingerprint ``hash``, and the window widths used for winnowing.

    Winnowing only guarantees matches at least as long as its window. Shorter passages therefore use the largest
    fallback width that fits, and documents are winnowed at every width used by at least one passage.
    """
    length = F.size("words")
    candidate_widths = sorted(
        {min(width, window) for width in (window, GRAM_WORDS, GRAM_WORDS // 2, 1)},
        reverse=True,
    )
    passage_width = F.coalesce(
        *[F.when(length >= width, width) for width in candidate_widths]
    )
    tokenized_df = passages.select(F.split("passage", " ").alias("words")).withColumn(
        "width", passage_width
    )
    tokenized_df, metrics = materialize_with_metrics(
        tokenized_df, widths=F.collect_set("width")
    )
    widths = sorted(metrics["widths"]) or [window]

    for width in widths:
        tokenized_df = _with_window_minima(tokenized_df, width)
    fingerprint = F.coalesce(
        *[
            F.when(F.col("width") == width, F.get(f"minima_{width}", 0))
            for width in widths
        ]
    )
    extent = F.struct(F.col("place").alias("before"), length.alias("length"))
    anchors = (
        tokenized_df.withColumns(_unpack_fingerprint(fingerprint))
        .groupBy("hash")
        .agg(F.collect_set(extent).alias("extents"))
    )
    return anchors, widths


def _document_fingerprints(
    documents: DataFrame, widths: list[int], window: int
) -> DataFrame:
    """Return one row per fingerprint with its ``hash``, index (``place``) in the segment's ``words`` and segment offset."""
    segments = (
        documents.select(document_key(), _words())
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn(
            "segment",
            F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(_SEGMENT_WORDS))),
        )
        .withColumn(
            "words", F.slice("words", F.col("segment") + 1, _SEGMENT_WORDS + window - 1)
        )
    )
    for width in widths:
        segments = _with_window_minima(segments, width)
    distinct_minima = F.array_distinct(
        F.concat(*[F.slice(f"minima_{width}", 1, _SEGMENT_WORDS) for width in widths])
    )
    # With a plain ``explode``, the optimizer would add a filter that evaluates the whole array a second time.
    fingerprints = segments.withColumn("kept", distinct_minima).withColumn(
        "fingerprint", F.explode_outer("kept")
    )
    return fingerprints.withColumns(_unpack_fingerprint(F.col("fingerprint")))


def _with_window_minima(df: DataFrame, width: int) -> DataFrame:
    """Add ``minima_<width>``: the minimum k-gram hash, packed with its position, for each window of ``width`` words."""
    column = f"minima_{width}"
    gram_size = min(GRAM_WORDS, width)
    hashed_df = _sliding_reduce(
        df.withColumn(column, F.col("words")), column, gram_size, F.xxhash64
    )
    packed_hashes = F.transform(
        column,
        lambda value, position: F.xxhash64(value)
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(position),
    )
    minima_df = _sliding_reduce(
        hashed_df.withColumn(column, packed_hashes),
        column,
        width - gram_size + 1,
        F.least,
    )
    return minima_df.withColumn(
        column, F.slice(column, 1, F.greatest(F.size("words") - width + 1, F.lit(0)))
    )


def _sliding_reduce(
    df: DataFrame, column: str, width: int, combine: Callable[..., Column]
) -> DataFrame:
    """Reduce each sliding window of ``width`` array elements, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        offset = min(covered_width, width - covered_width)
        shifted = F.slice(column, offset + 1, F.size(column))
        df = df.withColumn(
            column,
            F.zip_with(column, shifted, lambda left, right: combine(left, right)),
        )
        covered_width += offset
    return df


def _unpack_fingerprint(fingerprint: Column) -> dict[str, Column]:
    position = fingerprint.bitwiseAND(_POSITION_MASK).cast("int")
    return {
        "hash": F.shiftright(fingerprint, _POSITION_MASK.bit_length()),
        "place": position,
    }
