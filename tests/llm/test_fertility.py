"""Tests for quality filters against reference counts and labelled data. The low-quality samples are synthetic."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
import sentencepiece

from pageledger.llm.fertility import MetricBounds, drop_low_quality, with_quality
from pageledger.llm.queries import quality_verdicts, read_table
from tests.llm.languages import SAMPLE_TEXTS
from tests.llm.support import (
    documents,
    passed_through,
    generate_prose,
    split_on_whitespace,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support.builders import make_df_from_tuples
from tests.support.compare import physical_plan

_, RUSSIAN = SAMPLE_TEXTS["ru"]


def reference_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng, fragments = random.Random(5), [
        "a ",
        "b ",
        "A",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "é😀",
        "#",
        "<|",
    ]
    half_repeated = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        half_repeated,
        half_repeated + " 100",
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 900_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    rows = [*enumerate(texts), (None, half_repeated), (3, "a a a a")]
    actual = with_quality(with_conflicting_columns(documents(spark, rows))).collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == reference_counts(row.text)
        assert row.kept == (not row.base_failed and not row.rejected_for)
        assert (row.chars_per_token is None) == (row.n_words == 0)
        assert passed_through(row)


def test_token_metrics_match_sentencepiece(spark):
    model_path = tokenizer_file("piece_bpe_32k.model")
    text = f"{generate_prose(3)}\n\U00013000 Straße {RUSSIAN}"
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    token_ids = model.encode(" ".join(split_on_whitespace(text)))
    entropy = -sum(
        n / len(token_ids) * math.log2(n / len(token_ids))
        for n in Counter(token_ids).values()
    )

    row = with_quality(documents(spark, [(1, text)]), [model_path]).first()
    assert row.chars_per_token == pytest.approx(row.word_chars / len(token_ids))
    assert row.byte_fallback_share == pytest.approx(4 / len(token_ids))
    assert row.token_entropy == pytest.approx(entropy / math.log2(len(token_ids)))


def test_each_low_quality_sample_is_rejected_for_expected_metric(spark):
    rng = random.Random(6)
    low_quality_texts = {
        "chars_per_token": " ".join(
            "".join(rng.choices(string.ascii_letters + "0123", k=9)) for _ in range(80)
        ),
        "byte_fallback_share": " ".join(
            word + chr(0x13000 + n) for n, word in enumerate(generate_prose(1).split())
        ),
        "token_entropy": " ".join(
            rng.choices(
                "one two three four five six seven eight nine ten".split(), k=90
            )
        ),
        "symbol_token_share": " | ".join(dict.fromkeys(generate_prose(2).split())),
    }
    input_df = make_df_from_tuples(
        spark,
        [
            (text, "en")
            for text in (*low_quality_texts.values(), generate_prose(3), RUSSIAN)
        ],
        "text string, lang string",
    )
    *low_quality_rows, english, russian = with_quality(input_df).collect()
    for metric, row in zip(low_quality_texts, low_quality_rows):
        assert metric in row.rejected_for
        assert not row.base_failed and not row.kept
    assert [(row.script, row.kept) for row in (english, russian)] == [
        ("Latin", True),
        ("Cyrillic", True),
    ]


def test_keeps_prose_in_every_script_and_rejects_mojibake(spark):
    prose_rows = [(text, language) for language, (_, text) in SAMPLE_TEXTS.items()]
    mojibake_rows = [
        (text.encode().decode("cp1252", "replace"), language)
        for text, language in prose_rows
    ]
    input_df = make_df_from_tuples(
        spark, prose_rows + mojibake_rows, "text string, lang string"
    )
    actual = with_quality(input_df, min_words=1).collect()
    assert [(row.script, row.kept) for row in actual[: len(SAMPLE_TEXTS)]] == [
        (script, True) for script, _ in SAMPLE_TEXTS.values()
    ]
    assert all(row.rejected_for for row in actual[len(SAMPLE_TEXTS) :])
    assert drop_low_quality(input_df, min_words=1).collect() == prose_rows
    assert SAMPLE_TEXTS.keys() - {
        row.lang for row in drop_low_quality(input_df).collect()
    } == {"zh", "ja", "th"}


def test_language_bounds_override_script_bounds(spark):
    rows = [
        (generate_prose(1), "en"),
        (generate_prose(1), "xx"),
        (generate_prose(1), None),
        (RUSSIAN, "en"),
        (None, "en"),
    ]
    input_df = with_conflicting_columns(
        make_df_from_tuples(spark, rows, "text string, lang string")
    )
    filtered_df = drop_low_quality(
        input_df,
        bands={"en/Latin": MetricBounds((9, 10)), "Latin": MetricBounds((1, 10))},
    )
    assert filtered_df.collect() == input_df.collect()[1:4]
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(filtered_df)
    assert (
        drop_low_quality(input_df.limit(0)).collect()
        == with_quality(input_df.limit(0)).collect()
        == []
    )


def test_quality_filter_agrees_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_pdf = (
        quality_verdicts(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    labelled_pdf = labelled_pdf[~labelled_pdf.base_failed]
    assert labelled_pdf.kept[labelled_pdf.quality == 1].mean() >= 0.99
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() <= 0.1
