"""Tests for benchmark decontamination on synthetic documents, compared with a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest

from pageledger.llm import steps
from pageledger.llm.decontamination import drop_contaminated, with_contamination
from tests.llm.support import (
    documents,
    passed_through,
    plain_words,
    with_conflicting_columns,
)
from tests.support.builders import make_df_from_tuples
from tests.support.compare import physical_plan


def benchmark(spark, items):
    return make_df_from_tuples(spark, items, "item_id bigint, text string")


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def reference_hits(text: str | None, items: list[tuple]) -> tuple:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram[tuple(item_words[start : start + 13])].add(item_id)
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= ids - {None}
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_reference(spark, rows: list[tuple], items: list[tuple]) -> None:
    input_dfs = with_conflicting_columns(
        documents(spark, rows)
    ), with_conflicting_columns(benchmark(spark, items))
    actual = with_contamination(*input_dfs).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        ) == reference_hits(row.text, items)
        assert passed_through(row)


@pytest.mark.parametrize(
    ("alphabet", "lengths"), [("ab", range(13, 30)), ("abcdefgh", range(1, 16))]
)
def test_finds_all_ngrams_with_ties_and_short_items(
    spark, either_plan, alphabet, lengths
):
    rng = random.Random(8)
    items = [
        (n, " ".join(rng.choices(alphabet, k=length)))
        for n, length in enumerate([*lengths, *lengths])
    ]
    items.append((99, "a " * 14))
    texts = [
        " ".join(
            rng.choices([*alphabet * 9, *dict(items).values()], k=rng.randrange(30))
        )
        for _ in range(120)
    ]
    assert_matches_reference(
        spark, list(enumerate([*texts, "a " * 2100, " ".join(texts)])), items
    )


def test_finds_passages_across_segment_boundaries(spark):
    texts = [
        f"{'x ' * before}{make_numbered_words('q', 13)}{' x' * after}"
        for before in range(1008, 1028)
        for after in (0, 20)
    ]
    assert_matches_reference(
        spark,
        list(enumerate([*texts, "x " * 100_000 + make_numbered_words("q", 14)])),
        [(1, make_numbered_words("q", 20))],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, "Café_au LAIT"),
        (1, "Café_au LAIT"),
        (1, "tea"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    rows = [
        (1, "café, au-lait!"),
        (2, "CAFÉ AU LAIT"),
        (3, None),
        (4, ""),
        (None, "tea"),
        (None, "no id"),
        (5, "😀"),
    ]
    assert_matches_reference(spark, [*rows, rows[0], (1, "other text")], items)
    assert_matches_reference(spark, rows, [])
    assert_matches_reference(spark, [], items)


def test_drops_documents_at_five_percent_overlap_without_python_udfs(spark):
    at_threshold, below_threshold = (
        f"{make_numbered_words('q', 13)} {make_numbered_words('w', num_words)}"
        for num_words in (247, 248)
    )
    rows = [
        (1, at_threshold),
        (2, below_threshold),
        (1, "same id"),
        (None, at_threshold),
        (None, None),
        (2, below_threshold),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    with mock.patch.object(
        steps, "materialize", wraps=steps.materialize
    ) as materialize_spy:
        clean_df = drop_contaminated(
            input_df, benchmark(spark, [(1, make_numbered_words("q", 13))])
        )
    assert Counter(clean_df.collect()) == Counter(
        row for row in input_df.collect() if row.text != at_threshold
    )
    assert clean_df.columns == input_df.columns
    for df in [clean_df, *[call.args[0] for call in materialize_spy.call_args_list]]:
        assert not re.search("Python|Arrow|Pandas", physical_plan(df))
