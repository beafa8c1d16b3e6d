"""License name and text detection on synthetic documents, and suffix automaton checks against brute-force search."""

from __future__ import annotations

import random

import pytest

from pageledger.llm.license_templates import TEMPLATES, Template
from pageledger.llm.licenses import NAME_SCORE, with_licenses
from pageledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    documents,
    passed_through,
    plain_words,
    generate_prose,
    with_conflicting_columns,
)

LICENSE_TEXTS = {
    template.label: template.text for template in TEMPLATES if not template.is_name
}


def scan(spark, texts, **options):
    return sorted(
        with_licenses(documents(spark, enumerate(texts)), **options).collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force_search(seed):
    rng = random.Random(seed)
    sequences = [
        rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 25)) for _ in range(4)
    ]
    words = rng.choices([b"a", b"b", b"c", b"x"], [5, 5, 5, 1], k=80)
    automaton = SuffixAutomaton(sequences)

    def find_end_positions(phrase: list[bytes]) -> dict[int, list[int]]:
        size = len(phrase)
        ends = [
            [
                end
                for end in range(size, len(seq) + 1)
                if seq[end - size : end] == phrase
            ]
            for seq in sequences
        ]
        return {
            seq_index: positions
            for seq_index, positions in enumerate(ends)
            if positions
        }

    expected = {}
    for end in range(1, len(words) + 1):
        for length in range(1, end + 1):
            if ends := find_end_positions(words[end - length : end]):
                expected[end] = length, ends
    actual = {
        end: (length, automaton.ends(state))
        for end, length, state in automaton.matching_statistics(words)
    }
    assert actual == expected


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(2)
    fragments = [
        "MIT",
        "apache",
        "license",
        "LICENSE,",
        "general-public",
        "lesser",
        "mit_",
        "İ",
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(60)] + list(
        LICENSE_TEXTS.values()
    )
    names = [
        (template.text, plain_words(template.text))
        for template in TEMPLATES
        if template.is_name
    ]
    for row in scan(spark, texts):
        words = plain_words(row.text)
        expected = [
            (name, n)
            for name, phrase in names
            for n in range(len(words))
            if words[n : n + len(phrase)] == phrase
        ]
        assert sorted(
            (match.name, match.start) for match in row.license_names
        ) == sorted(expected)
        assert row.n_words == len(words)


def test_full_license_text_yields_single_labeled_span(spark):
    for label, row in zip(
        LICENSE_TEXTS,
        scan(
            spark,
            [
                f"{generate_prose(1, 24)} {text} {generate_prose(2)}"
                for text in LICENSE_TEXTS.values()
            ],
        ),
    ):
        word_count = len(plain_words(LICENSE_TEXTS[label]))
        assert row.license_spans == [(label, 24, 24 + word_count, 0, word_count, 1.0)]
        assert label in row.licenses
        assert row.license_score == 1


def test_chains_matches_in_edited_text_but_not_scattered_fragments(spark):
    words = plain_words(LICENSE_TEXTS["mit"])
    edited = [
        "acme" if position % 12 == 11 else word for position, word in enumerate(words)
    ]
    fragments = [
        " ".join(words[start : start + 20]) for start in range(0, len(words), 20)
    ]
    texts = [
        " ".join(edited),
        " ".join(reversed(fragments)),
        f" {generate_prose(3, 60)} ".join(fragments),
        LICENSE_TEXTS["mit"] * 2,
    ]
    edited_row, reversed_row, scattered_row, repeated_row = scan(spark, texts)
    assert edited_row.licenses == ["mit"]
    assert edited_row.license_score == pytest.approx(
        1 - edited.count("acme") / len(words)
    )
    assert reversed_row.licenses == scattered_row.licenses == []
    assert [span.start for span in repeated_row.license_spans] == [0, len(words)]


def test_custom_templates_replace_defaults(spark):
    custom_templates = [
        Template("house", "house rules", is_name=True),
        Template("long", generate_prose(5, 40)),
    ]
    [row] = scan(
        spark,
        [f"MIT License. House Rules: {generate_prose(5, 40)}"],
        templates=custom_templates,
    )
    assert row.licenses == ["house", "long"]


def test_scans_edge_case_rows_independently(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "mit license"),
        (3, "x " * 300_000 + "MIT license"),
        (2, ""),
    ]
    actual = with_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    no_match = ([], 0)
    name_match = (["mit"], NAME_SCORE)
    assert [(row.licenses, row.license_score) for row in actual] == [
        no_match,
        no_match,
        name_match,
        name_match,
        no_match,
    ]
    assert actual[3].license_names == [("mit", "mit license", 300_000)]
    assert all(map(passed_through, actual))
    assert scan(spark, []) == []
