"""Validate substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pageledger.llm.substrings import find_repeated_paths, with_repeats_removed
from tests.llm.support import (
    documents,
    passed_through,
    generate_prose,
    split_on_whitespace,
    with_conflicting_columns,
)


def reference_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_id = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for passage in sliding_windows(split_on_whitespace(text)):
            first_doc_id.setdefault(passage, doc_id)
    results = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            n
            for n, passage in enumerate(sliding_windows(words))
            if doc_id is not None and first_doc_id[passage] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                tuple(w for n, w in enumerate(words) if n not in removed),
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], window: int) -> None:
    result_rows = with_repeats_removed(
        with_conflicting_columns(documents(spark, rows)), window
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_on_whitespace(row.kept_text)),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(reference_deduplicate(rows, window))
    assert all(map(passed_through, result_rows))


@pytest.mark.parametrize(("window", "alphabet"), [(2, 30), (7, 3), (14, 2), (50, 2)])
def test_overlapping_and_periodic_texts_match_reference(spark, window, alphabet):
    rng, texts = random.Random(window), []
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            new_words = [
                f"w{rng.randrange(alphabet)}" for _ in range(rng.randrange(2 * window))
            ]
            source_words = rng.choice([new_words, *texts])
            start = rng.randrange(len(source_words) + 1)
            words += rng.choice(
                [
                    new_words,
                    new_words[: rng.randint(1, 4)] * window,
                    source_words[start : start + 3 * window],
                ]
            )
        texts.append(words)
    assert_matches_reference(
        spark, list(zip(rng.sample(range(-40, 40), 80), map(" ".join, texts))), window
    )


def test_edge_case_rows_and_boundary_length_passages_match_reference(spark):
    words = generate_prose(1, 200).split()
    long_text = generate_prose(2, 30_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[10:59])),
        (3, "\n\t".join(words[150:])),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, " ".join(words).upper()),
        (7, f"{generate_prose(3)} {generate_prose(3)}"),
        (7, f"x {generate_prose(3)}"),
        (None, rows[0][1]),
    ]
    rows += [
        (None, generate_prose(4)),
        (8, generate_prose(4)),
        (9, long_text),
        (10, f"a {long_text} b"),
        rows[0],
        rows[2],
    ]
    assert_matches_reference(spark, rows, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = with_repeats_removed(
        documents(spark, [(1, "a b c"), (2, "é\n\nx  a\tb c y\nz")]), window=3
    )
    assert sorted(
        deduplicated_df.select("doc_id", "removed_spans", "kept_text").collect()
    ) == [
        (1, [], "a b c"),
        (2, [(2, 5)], "é\n\nx  y\nz"),
    ]


def test_paths_split_only_at_graph_branches(spark):
    words = [f"w{n}" for n in range(1000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, " ".join(["other", *words[300:]])),
    ]
    paths_df = find_repeated_paths(documents(spark, rows)).select(
        "doc.doc_id", "start", "end", "source_doc_id"
    )
    assert sorted(paths_df.collect()) == [
        (2, 0, 349, 1),
        (2, 300, 1000, 1),
        (3, 1, 701, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(documents(spark, [])).collect() == []
