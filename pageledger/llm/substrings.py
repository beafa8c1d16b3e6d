"""Deduplicate long passages across documents by compacting a de Bruijn graph, keeping the earliest document's copy.

Each window of ``k`` words is an edge from the vertex of its first ``k - 1`` words to that of its last ``k - 1``, and
each document is a walk. A vertex is a *junction* if its occurrences differ in the preceding or following word. The
graph doesn't branch between two junctions, so any document that enters such a path traverses all of it. The path can
therefore be compared as a unit instead of window by window. Splitting the walks at their junctions compacts the
graph in a fixed number of joins, regardless of path length (Minkin, Pham and Medvedev, "TwoPaCo", 2017).

Most vertices are never materialized as rows. Consecutive vertices with the same minimizer form a *run*, and equal
vertices have equal minimizers. A run whose minimizer occurs in no other document cannot contain a duplicate, and a run
whose content is identical wherever its minimizer occurs cannot contain a junction.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.llm.documents import (
    document_key,
    join_by_key,
    merge_spans,
    text_bytes,
    total_length,
    with_derived_columns,
)
from pageledger.llm.steps import settle, materialize_with_metrics
from pageledger.llm.tasks import row_udf
from pageledger.plans.lookups import Lookup

_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def with_repeats_removed(documents: DataFrame, window: int = 50) -> DataFrame:
    """Add ``n_words``, ``removed_spans`` (zero-based word offsets, end exclusive), ``n_removed`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id.
    All windows are matched against the original input. The first occurrence is kept, as are repeats within one id.
    ``kept_text`` preserves the whitespace after each remaining word. Nothing is removed from null, empty or short
    texts, or from rows with a null id, which are excluded from matching. Duplicate rows get identical results.
    """
    spans = _materialize_lookup(
        merge_spans(find_repeated_paths(documents, window)).withColumnRenamed(
            "spans", "removed_spans"
        )
    )
    removed = F.coalesce("removed_spans", F.array())
    remove_udf = row_udf(_remove_spans, "struct<n_words:bigint,kept:binary>")

    def build_columns(result: Column) -> dict[str, Column]:
        stats = {
            "n_words": result["n_words"],
            "removed_spans": removed,
            "n_removed": total_length(removed),
        }
        return {**stats, "kept_text": result["kept"].cast("string")}

    return with_derived_columns(
        join_by_key(documents, spans),
        remove_udf(text_bytes(), removed["start"], removed["end"]),
        build_columns,
    )


def find_repeated_paths(documents: DataFrame, window: int = 50) -> DataFrame:
    """Find each occurrence of a nonbranching path that also appears in an earlier document.

    Returns ``doc``, the word offsets ``start`` and ``end``, and ``source_doc_id``. The 64-bit hashes only select split
    points. Occurrences are matched by a cryptographic digest of their words, so a collision in those hashes can't
    remove a word that isn't duplicated.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, not {window}")
    texts = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    walk_cols = [document_key(), text_bytes().alias("text")]
    walks = settle(
        join_by_key(
            texts, _find_shared_runs(texts.select(*walk_cols), window), "inner"
        ).select(*walk_cols, "runs")
    )

    split_udf = _parallel_arrays_udf(
        _split_at_junctions, window, start="int", end="int", path="binary"
    )
    path_arrays = split_udf(
        "text", "runs.start", "runs.end", F.coalesce("junctions", F.array())
    )
    paths = _explode_parallel_arrays(
        walks.join(_find_junctions(walks, window), "doc", "left"), path_arrays
    )
    sources = paths.groupBy("path").agg(
        F.min("doc.doc_id").alias("source_doc_id"), F.max("doc.doc_id").alias("last")
    )
    sources = settle(sources.filter(F.col("source_doc_id") < F.col("last")))
    duplicates = paths.join(sources, "path").filter(
        F.col("doc.doc_id") > F.col("source_doc_id")
    )
    return duplicates.select("doc", "start", "end", "source_doc_id")


def _materialize_lookup(df: DataFrame) -> Lookup:
    """Checkpoint and count ``df`` as a lookup. It grows with the corpus, so it is never marked for broadcast."""
    materialized, metrics = materialize_with_metrics(df, count=F.count("*"))
    return Lookup(materialized, is_small=False, count=metrics["count"])


def _find_shared_runs(texts: DataFrame, window: int) -> Lookup:
    """Return per ``doc`` the ``runs`` whose minimizer occurs in another document; ``forks`` flags possible branches."""
    runs_udf = _parallel_arrays_udf(
        _minimizer_runs,
        window,
        start="int",
        end="int",
        minimizer="bigint",
        spelling="bigint",
    )
    runs = _explode_parallel_arrays(texts, runs_udf("text"))
    minimizer_flags = runs.groupBy("minimizer").agg(
        _has_multiple_values("doc.doc_id").alias("shared"),
        _has_multiple_values("spelling").alias("forks"),
    )
    shared_runs = runs.join(settle(minimizer_flags.filter("shared")), "minimizer")
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "end", "forks")))
    return _materialize_lookup(
        shared_runs.groupBy("doc").agg(sorted_runs.alias("runs"))
    )


def _find_junctions(walks: DataFrame, window: int) -> DataFrame:
    """Return per ``doc`` the positions of the ``junctions`` on its walk."""
    branching_runs = F.filter("runs", lambda run: run["forks"])
    vertices_udf = _parallel_arrays_udf(
        _hash_vertices, window, place="int", vertex="bigint", context="bigint"
    )
    vertices = _explode_parallel_arrays(
        walks.filter(F.size(branching_runs) > 0),
        vertices_udf("text", branching_runs["start"], branching_runs["end"]),
    )
    junctions = settle(
        vertices.groupBy("vertex")
        .agg(_has_multiple_values("context").alias("branches"))
        .filter("branches")
    )
    return (
        vertices.join(junctions, "vertex", "left_semi")
        .groupBy("doc")
        .agg(F.collect_set("place").alias("junctions"))
    )


def _has_multiple_values(column: str) -> Column:
    """Test for multiple distinct values. Min and max aggregate map-side, so very common passages cause no skew."""
    return F.min(column) != F.max(column)


def _parallel_arrays_udf(
    func: Callable[..., tuple], window: int, **element_types: str
) -> Callable[..., Column]:
    fields = ",".join(
        f"{name}:array<{element_type}>" for name, element_type in element_types.items()
    )
    return row_udf(functools.partial(func, window=window), f"struct<{fields}>")


def _explode_parallel_arrays(walks: DataFrame, arrays: Column) -> DataFrame:
    """Compute parallel arrays once, checkpoint them in compact per-document form, then explode them into rows."""
    doc_arrays = settle(
        walks.select("doc", arrays.alias("arrays")).select("doc", "arrays.*")
    )
    return doc_arrays.select("doc", F.inline(F.arrays_zip(*doc_arrays.columns[1:])))


def _minimizer_runs(text: bytes, window: int) -> tuple:
    """Return each run's vertex range, minimizer (smallest half-window hash) and content hash including neighbors."""
    word_hashes = _word_hashes(text)
    half_window = window // 2
    if len(word_hashes) < window:
        return [], [], [], []
    minimizers = _sliding_reduce(
        _sliding_reduce(word_hashes, half_window, _combine_hashes),
        window - half_window,
        np.minimum,
    )
    boundaries = np.flatnonzero(
        np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    ).astype(np.int32)
    starts, ends = boundaries[:-1], boundaries[1:]
    offsets = np.arange(len(minimizers)) - np.repeat(starts, ends - starts)
    run_hashes = np.add.reduceat(
        _combine_hashes(_context_hashes(word_hashes, window), offsets.view(np.uint64)),
        starts,
    )
    return starts, ends, minimizers[starts].view(np.int64), run_hashes.view(np.int64)


def _hash_vertices(
    text: bytes, starts: list[int], ends: list[int], window: int
) -> tuple:
    word_hashes = _word_hashes(text)
    positions = np.concatenate(
        [np.arange(start, end, dtype=np.int32) for start, end in zip(starts, ends)]
    )
    vertices = _sliding_reduce(word_hashes, window - 1, _combine_hashes)
    contexts = _context_hashes(word_hashes, window)
    return (
        positions,
        vertices[positions].view(np.int64),
        contexts[positions].view(np.int64),
    )


def _split_at_junctions(
    text: bytes, starts: list[int], ends: list[int], junctions: list[int], window: int
) -> tuple:
    """Merge adjacent runs and split them at junctions, returning each path's word range and digest."""
    words = text.split()
    last_vertices = {end - 1 for end in set(ends) - set(starts)}
    boundaries = sorted((set(starts) - set(ends)) | last_vertices | set(junctions))
    spans = [
        (first, last + window - 1)
        for first, last in itertools.pairwise(boundaries)
        if first not in last_vertices
    ]
    digests = [
        hashlib.blake2b(b" ".join(words[start:end]), digest_size=16).digest()
        for start, end in spans
    ]
    return [start for start, _ in spans], [end for _, end in spans], digests


def _remove_spans(text: bytes, starts: list[int], ends: list[int]) -> tuple[int, bytes]:
    if not starts:
        return len(text.split()), text
    words = _WORD_AND_SPACE.findall(text)
    segments = [
        b"".join(words[start:end])
        for start, end in zip([0, *ends], [*starts, len(words)])
    ]
    return len(words), b"".join(segments)


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _context_hashes(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash each vertex with its preceding and following word, padding both ends of the text with a sentinel."""
    sentinel = np.zeros(1, np.uint64)
    return _sliding_reduce(
        np.concatenate([sentinel, word_hashes, sentinel]), window + 1, _combine_hashes
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-dependent hash, using the odd multipliers from SplitMix64."""
    mixed = left * 0xBF58476D1CE4E5B9
    mixed = ((mixed ^ mixed >> 27) + right) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
