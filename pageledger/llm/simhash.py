"""Detect near-duplicate documents with SimHash, with no false negatives within the Hamming radius.

Similar texts get 64-bit fingerprints with a small Hamming distance. Candidate pairs are found by covering
locality-sensitive hashing: a family of bit masks in which at least one excludes any given ``radius`` bits, so every
close pair shares a bucket under some mask (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.llm.documents import (
    document_key,
    join_by_key,
    text_bytes,
    unique_column_name,
)
from pageledger.llm.steps import settle, materialize_with_metrics
from pageledger.llm.tasks import row_udf
from pageledger.plans.components import connected_components
from pageledger.plans.lookups import Lookup

BITS = 64
SEED = 42
# Maximum number of fingerprints a task compares pairwise. Larger buckets are split, never truncated.
BUCKET_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 15


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Fingerprints within Hamming distance ``radius`` are clustered transitively. Texts with no words, including nulls,
    have fingerprint 0 and are clustered normally. Duplicate rows each produce a result. Rows with a null id are also
    clustered; ``component_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    clusters = _DuplicateClusters.of(documents, shingle_words, radius)
    component_ids = clusters.members.join(clusters.keepers, "component")
    component_ids = settle(
        component_ids.select(
            "fingerprint", F.col("keeper.doc_id").alias("component_id")
        )
    )
    return clusters.prints.join(component_ids, "fingerprint").select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, choosing the smallest id with nulls last.

    Rows to drop are identified by key. If the keys are small enough to broadcast, text is shuffled only for retained
    rows with exact duplicates. Those duplicates share a key and are partially deduplicated before the shuffle.
    """
    clusters = _DuplicateClusters.of(documents, shingle_words, radius)
    representatives = clusters.keepers.select(
        F.col("keeper").alias("doc"), F.lit(True).alias("stays")
    )
    key_counts = (
        clusters.prints.groupBy("doc").count().join(representatives, "doc", "left")
    )
    duplicate_keys = key_counts.filter(F.col("stays").isNull() | (F.col("count") > 1))
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, repeated=F.count("stays")
    )
    unique_docs = join_by_key(
        documents, Lookup.of(duplicate_keys.select("doc")), "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    key = unique_column_name(documents)
    exact_duplicates = join_by_key(
        documents, Lookup.of(duplicate_keys.filter("stays").select("doc")), "left_semi"
    )
    return unique_docs.union(
        exact_duplicates.withColumn(key, document_key()).dropDuplicates([key]).drop(key)
    )


@dataclass(frozen=True)
class _DuplicateClusters:
    """Each row's fingerprint, each distinct fingerprint's component, and each component's representative document."""

    prints: DataFrame
    members: DataFrame
    keepers: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, shingle_words: int, radius: int
    ) -> _DuplicateClusters:
        if shingle_words < 1:
            raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
        fingerprint_udf = row_udf(
            functools.partial(fingerprint, shingle_words=shingle_words), "bigint"
        )
        fingerprints = settle(
            documents.select(
                document_key(), fingerprint_udf(text_bytes()).alias("fingerprint")
            )
        )
        # Deduplicate by fingerprint so that later stages process each one only once.
        rank = F.struct(F.col("doc.doc_id").isNull().alias("lacks_id"), "doc")
        nodes = settle(
            fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
        )
        components = connected_components(
            find_similarity_edges(nodes.select("fingerprint"), radius)
        )
        members = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = members.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        return cls(
            fingerprints,
            members,
            settle(
                members.groupBy("component").agg(F.min("rank")["doc"].alias("keeper"))
            ),
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), itertools.repeat(SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def covering_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` masks such that at least one excludes any given ``radius`` bits.

    Each bit is assigned a nonzero binary vector of length ``radius + 1``. Each such vector defines a mask that selects
    the bits whose vectors are not orthogonal to it, about half of ``bits``. No ``radius`` vectors span the whole
    space, so some vector is orthogonal to all of them.
    """
    # Assign the unit vectors first so that no mask is empty as long as there are more bits than the radius.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_labels = list(zip(bits, itertools.cycle(vectors)))
    return [
        sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_similarity_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within the radius.

    Each bucket emits at most one edge per member. Members of an oversized bucket agree on its masked bits, so it is
    split using covering masks over the remaining bits. Each round more than halves those bits, until no bucket
    exceeds ``bucket_size``.
    """
    if radius < 0 or 1 << radius > bucket_size:
        raise ValueError(
            f"the radius must lie between 0 and {bucket_size.bit_length() - 1}, not {radius}"
        )
    forest_udf = row_udf(
        functools.partial(_spanning_forest, radius=radius),
        "array<struct<one:bigint,other:bigint>>",
    )
    is_oversized = F.col("count") > bucket_size
    pending = fingerprints.withColumn("mask", F.lit(0))
    oversized_masks = [0]
    edge_dfs = []
    while oversized_masks:
        members = _refine_buckets(pending, oversized_masks, radius)
        if edge_dfs:
            members = members.distinct()
        counts = members.groupBy("bucket", "mask").count().filter(F.col("count") > 1)
        counts, metrics = materialize_with_metrics(
            counts, crowded=F.collect_set(F.when(is_oversized, F.col("mask")))
        )
        members = settle(members.join(counts, ["bucket", "mask"]))
        buckets = (
            members.filter(~is_oversized)
            .groupBy("bucket", "mask")
            .agg(F.collect_list("fingerprint").alias("all"))
        )
        edge_dfs.append(
            buckets.select(forest_udf("all").alias("links")).select(F.inline("links"))
        )
        pending = members.filter(is_oversized)
        oversized_masks = metrics["crowded"]
    return functools.reduce(DataFrame.unionByName, edge_dfs).distinct()


def _refine_buckets(members: DataFrame, masks: Sequence[int], radius: int) -> DataFrame:
    """Assign each fingerprint a ``bucket`` for every refinement of its ``mask``, which must be one of ``masks``."""
    refined_masks = {}
    for mask in masks:
        extensions = covering_masks(
            [bit for bit in range(BITS) if not mask >> bit & 1], radius
        )
        refined_masks[mask] = (
            np.array(extensions, np.uint64).view(np.int64) | mask
        ).tolist()
    mask_map = F.create_map(*map(F.lit, itertools.chain(*refined_masks.items()))).cast(
        "map<bigint,array<bigint>>"
    )
    refined = members.select(
        "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
    )
    return refined.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _spanning_forest(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    """Return edges from the smallest fingerprint of each connected component in a bucket to its other members."""
    unvisited = np.sort(np.array(fingerprints, np.int64))
    edges = []
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbors, unvisited = (
                unvisited[is_neighbor].tolist(),
                unvisited[~is_neighbor],
            )
            frontier += neighbors
            edges += [(root, neighbor) for neighbor in neighbors]
    return edges
