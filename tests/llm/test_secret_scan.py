"""Secret detection using rules and learned formats. All credentials here are fake and grant no access."""

from __future__ import annotations

import random
import re
import string

import pytest

from pageledger.llm.secret_scan import (
    LEARNED,
    ORDINARY,
    fit_formats,
    label_by_rules,
    redact_secrets,
    with_secrets,
)
from pageledger.llm.state_merging import MAX_STATES, Automaton
from tests.llm.support import (
    documents,
    passed_through,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df_from_tuples

HEX = "0123456789abcdef"
SECRET_FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + "234567", 16),
    "service": ("svc_live_", string.ascii_letters + string.digits, 24),
    "digest": ("", HEX, 40),
}


def generate_fake_secrets(kind: str, count: int, seed: int) -> list[str]:
    rng, (prefix, alphabet, length) = random.Random(seed), SECRET_FORMATS[kind]
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def generate_non_secret_tokens(count: int, seed: int) -> list[str]:
    """Generate non-secret tokens with the same lengths as the credentials."""
    letters = re.sub("[^a-z]", "", generate_prose(seed, 12 * count).lower())
    return [letters[40 * n :][: (20, 33, 40)[n % 3]] for n in range(count)]


def reference_rule_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_infers_state_chain_for_fixed_prefix_and_self_loop_for_random_body():
    automaton = Automaton.infer(generate_fake_secrets("access", 300, 1))
    assert [set(transitions) for transitions in automaton.steps[:4]] == [
        {"A"},
        {"K"},
        {"I"},
        {"A"},
    ]
    assert len(automaton.steps) == 5
    assert {state for state, _ in automaton.steps[4].values()} == {4}
    for transitions in automaton.steps:
        assert sum(
            2**log_prob for _, log_prob in transitions.values()
        ) == pytest.approx(1)


def test_infers_self_loop_for_long_padding():
    padded = [f"{n:0512x}" for n in range(20)]
    automaton = Automaton.infer(padded)
    assert len(automaton.steps) == 1
    assert all(map(automaton.accepts, padded))


def test_many_long_prefixes_yield_bounded_automaton_that_accepts_all_values():
    rng = random.Random(9)
    alphabet = string.ascii_letters + string.digits
    prefixes = ["".join(rng.choices(alphabet, k=200)) for _ in range(100)]
    values = [prefix + "".join(rng.choices(alphabet, k=20)) for prefix in prefixes * 21]
    automaton = Automaton.infer(values[100:])
    assert len(automaton.steps) == MAX_STATES + 1
    assert all(map(automaton.accepts, values))
    for transitions in automaton.steps:
        assert sum(
            2**log_prob for _, log_prob in transitions.values()
        ) == pytest.approx(1)


def test_detects_held_out_credentials_without_false_positives(spark):
    examples = [
        (kind, value)
        for kind in SECRET_FORMATS
        for value in generate_fake_secrets(kind, 400, 2)
    ]
    examples += [(ORDINARY, word) for word in generate_non_secret_tokens(400, 2)] + [
        (None, "x"),
        ("odd", None),
        ("odd", ""),
    ]
    model = fit_formats(
        make_df_from_tuples(spark, examples, "kind string, value string"),
        max_examples=200,
    )
    assert set(model.formats) == set(SECRET_FORMATS)

    def detect_learned_formats(tokens: list[str]) -> list[str]:
        return [span[4] for span in model.find(" ".join(tokens)) if span[0] == LEARNED]

    for kind in SECRET_FORMATS:
        assert (
            detect_learned_formats(generate_fake_secrets(kind, 500, 3)).count(kind)
            >= 490
        )
    words = generate_non_secret_tokens(600, 3)
    assert (
        detect_learned_formats(
            [
                *words,
                *map(str.upper, words),
                "4000-0000-0000-00000",
                "https://a.example/news/2015/10/08",
            ]
        )
        == []
    )


def test_format_learned_from_rule_matches_detects_standalone_credential(spark):
    *assigned_secrets, standalone_secret = generate_fake_secrets("service", 81, 4)
    texts = (
        [f"api_key = '{value}'" for value in assigned_secrets]
        + generate_non_secret_tokens(80, 4)
        + [f"😀 see {standalone_secret}."]
    )
    actual = with_secrets(documents(spark, enumerate(texts))).collect()
    assert [(*span[:3], span.format) for span in actual[-1].secrets] == [
        (LEARNED, 6, 39, "assign")
    ]
    assert not any(row.secrets for row in actual[80:-1])


def test_outlier_passwords_do_not_cause_false_positives_on_words_or_numbers(spark):
    outliers = [
        "made-up.pass",
        "correct_horse_battery_staple",
        "the-quick-brown-fox.jumps/over+a=lazy=dog",
        "123456",
    ]
    texts = [
        f"password: {value}"
        for value in generate_fake_secrets("digest", 60, 7) + outliers
    ] + generate_non_secret_tokens(300, 7)
    model = fit_formats(label_by_rules(documents(spark, enumerate(texts))))
    assert (
        model.find(
            " ".join(
                [
                    *generate_non_secret_tokens(300, 8),
                    "4000-0000-0000-0000",
                    "192.0.2.100/24",
                    "555-010-0199",
                ]
            )
        )
        == []
    )


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = ["token", "API_KEY", "paſſwd", "to\N{KELVIN SIGN}en", "=", ": ", '"']
    fragments += ["abc", "0123456789ab", "AKIA", "Q" * 8, "😀"]
    texts = [
        None,
        "",
        "x " * 500_000 + "secret=abcdef",
        "token=token:abcdefg",
        "f" * 23,
        "f" * 24,
        "f" * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "f" * 24), (5, "f" * 24)]
    actual = with_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        assert [
            span[:3] for span in row.secrets if span.kind != LEARNED
        ] == reference_rule_spans(row.text)
        assert passed_through(row)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{HEX * 2}" and {generate_fake_secrets("access", 1, 6)[0]}.'),
        (2, None),
        (3, ""),
        (4, generate_prose(1)),
    ]
    redacted = redact_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [row[:2] for row in redacted] == [
        (1, 'é [REDACTED]" and [REDACTED].'),
        *rows[1:],
    ]
    assert all(passed_through(row, replaced=()) for row in redacted)


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(documents(spark, [])).collect() == []
