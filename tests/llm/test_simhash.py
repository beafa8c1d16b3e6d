"""Validate SimHash fingerprints and near-duplicate clusters against a brute-force all-pairs reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
import xxhash

from pageledger.llm.simhash import (
    find_similarity_edges,
    covering_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    split_normalized_words,
    documents,
    passed_through,
    generate_prose,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import by_hand
from tests.support.builders import make_df_from_tuples
from tests.support.compare import physical_plan

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(split_normalized_words(text))
    shingles = Counter(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), 42), n)
        for shingle, n in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > shingles.total()
    )


def reference_clusters(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = itertools.combinations_with_replacement(fingerprints, 2)
    return by_hand.connected_components(
        [
            (a, b)
            for a, b in pairs
            if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
        ]
    )


@pytest.mark.parametrize(
    ("bits", "radius"),
    [(range(64), 0), (range(64), 2), (range(64), 3), ([3, 9, 40], 2)],
)
def test_masks_cover_all_bit_flips_within_radius(bits, radius):
    masks = covering_masks(bits, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(masks)
    for flipped in itertools.combinations(bits, radius):
        assert any(not mask & sum(1 << bit for bit in flipped) for mask in masks)


def test_clusters_match_all_pairs_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "one\ttwo",
        "one two",
        "a\xa0b c",
        "a b c d",
        "x y " * 40_000,
    ]
    for seed in range(6):
        words = generate_prose(seed, 400).split()
        for position in range(0, 120, 10):
            words[position] = "changed"
            texts.append(" ".join(words))
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    clusters = reference_clusters(fingerprints, 2)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in clusters.items()
    ), "some link is indirect"

    actual = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).collect()
    expected = [
        (doc_id, fingerprints[doc_id], clusters[doc_id]) for doc_id in fingerprints
    ]
    assert (
        sorted(
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id in actual
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng, center = random.Random(1), -(2**62) - 12345
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(500)
    }
    edges = find_similarity_edges(
        make_df_from_tuples(spark, zip(fingerprints), "fingerprint bigint"),
        radius=2,
        bucket_size=8,
    ).collect()
    assert by_hand.connected_components(
        [*edges, *zip(fingerprints, fingerprints)]
    ) == reference_clusters(dict(zip(fingerprints, fingerprints)), 2)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, either_plan):
    rows = [
        (7, generate_prose(1)),
        (7, generate_prose(1)),
        (None, generate_prose(1)),
        (9, generate_prose(1).upper()),
        (7, generate_prose(2)),
        (None, generate_prose(3)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_prose(3)), (4, None), (3, "")])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    actual = deduplicated_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [rows[0], rows[4], rows[5], (3, "")]
    )
    assert all(passed_through(row, replaced=()) for row in actual)
    assert Counter(
        row.component_id for row in cluster_near_duplicates(input_df).collect()
    ) == {7: 5, None: 2, 3: 2}


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(n, generate_prose(n % 7)) for n in range(10)])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(7))
    assert "hashpartitioning" not in physical_plan(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
