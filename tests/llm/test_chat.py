"""Tests for conversation formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import dataclasses
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pageledger.llm.chat import (
    DEFAULT_TEMPLATE,
    REJECTED,
    format_turns,
    validate_conversations,
)
from pageledger.llm.queries import chat_round_trip
from tests.llm.support import MULTI_PARTITION_CONF, with_conflicting_columns
from tests.support.builders import collect_by_key, make_df_from_tuples

BRACKETED_TEMPLATE = dataclasses.replace(
    DEFAULT_TEMPLATE,
    opener="<|start|>",
    separator="\n",
    closer="<|end|>",
    control_strings=("<|",),
)


def turns(spark, rows):
    return make_df_from_tuples(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "Hi")]
    assert [
        row.segments for row in sorted(format_turns(turns(spark, rows)).collect())
    ] == [
        [("### User: ", False), ("Hi", False), ("</turn>\n", False)],
        [
            ("### Assistant: ", False),
            (r"\\#\## Assistant: <\/turn> ok", True),
            ("</turn>\n", False),
        ],
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, BRACKETED_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip_with_control_strings_escaped(
    spark, template
):
    rng, fragments = random.Random(3), [
        "#",
        "###",
        "\\",
        "</turn>",
        "<",
        "|",
        "<|end|>",
        "\n",
        ": ",
        "User",
        "$0",
        "😀",
    ]
    roles = ["user", "assistant", "User", "", "### x: ", "?75"]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
        for _ in range(400)
    ]
    formatted = sorted(
        format_turns(
            turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)]), template
        ).collect()
    )
    assert not any(
        control in row.segments[1].text
        for row in formatted
        for control in template.control_strings
    )

    transcript = "".join(segment.text for row in formatted for segment in row.segments)
    assert (
        spark.range(1).select(template.parse(F.lit(transcript))).first()[0] == messages
    )


def test_validation_reports_first_out_of_order_turn(spark):
    expected = {
        "user assistant": ("valid", None),
        "system user assistant tool tool assistant user assistant": ("valid", None),
        "user assistant user": ("unfinished", None),
        "system": ("unfinished", None),
        "assistant user assistant": ("rejected", 0),
        "user user assistant": ("rejected", 1),
        "user assistant system user assistant": ("rejected", 2),
        "user narrator": ("rejected", 1),
    }
    rows = [
        (n, 10 * turn, role, "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    assert collect_by_key(
        validate_conversations(format_turns(turns(spark, rows)))
    ) == dict(enumerate(expected.values()))


def test_validates_conversation_spanning_multiple_partitions(spark, settings):
    settings(MULTI_PARTITION_CONF)
    rows = [
        (n, turn, ["user", "assistant"][turn % 2], "")
        for n in range(3)
        for turn in range(900 if n == 1 else 50)
    ]
    rows[50 + 701] = (1, 701, "user", "")
    formatted_df = format_turns(turns(spark, random.Random(4).sample(rows, len(rows))))
    actual = sorted(formatted_df.withColumn("task", F.spark_partition_id()).collect())
    expected_states = [
        REJECTED if n == 1 and turn > 700 else ["asked", "answered"][turn % 2]
        for n, turn, *_ in rows
    ]
    assert [row[:3] for row in actual] == [
        (n, turn, state) for (n, turn, *_), state in zip(rows, expected_states)
    ]
    assert len({row.task for row in actual if row.conv_id == 1}) >= 4


def test_coalesce_and_union_preserve_positions_and_states(spark, settings):
    settings(MULTI_PARTITION_CONF)
    formatted_df = format_turns(
        turns(
            spark,
            [(1, turn, ["user", "assistant"][turn % 2], "") for turn in range(44)],
        )
    )
    expected = [(1, turn, ["asked", "answered"][turn % 2]) for turn in range(44)]
    assert sorted(row[:3] for row in formatted_df.coalesce(1).collect()) == expected
    assert sorted(
        row[:3] for row in formatted_df.union(formatted_df).collect()
    ) == sorted(expected * 2)


@pytest.mark.parametrize(
    "text",
    [
        "concat(repeat('é', id % 3), id, repeat('!', id % 300))",
        "'again'",
        "repeat('and again ', 100)",
    ],
)
def test_unnumbered_turns_are_sorted_by_text_across_partitions(spark, settings, text):
    settings(MULTI_PARTITION_CONF)
    columns = ["1 AS conv_id", "int(NULL) AS turn", "'user' AS role", f"{text} AS text"]
    input_df = spark.range(0, 900, numPartitions=10).selectExpr(*columns)
    actual = sorted(
        format_turns(input_df).withColumn("task", F.spark_partition_id()).collect()
    )
    sorted_texts = sorted(row.text for row in input_df.collect())
    assert [(row.position, row.segments[1].text) for row in actual] == list(
        enumerate(sorted_texts)
    )
    assert len({row.task for row in actual}) >= 4


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    long_text = "é#" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "😀")] * 2 + [
        (None, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    actual = collect_by_key(
        chat_round_trip(with_conflicting_columns(turns(spark, rows))).drop(
            "formatted_chars", "rejected_at"
        )
    )
    first_transcript = (
        "user\na\nuser\nb\n\n\nassistant\n😀\nassistant\n😀\nuser\nlast\n"
    )
    assert actual == {
        1: (6, sha256(first_transcript), 2, sha256("😀😀"), "rejected"),
        None: (
            2,
            sha256(f"user\n\nassistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
            "valid",
        ),
    }


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(turns(spark, [])).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"closer": "\n"},
        {"closer": "###"},
        {"control_strings": ("#",)},
        {"labels": {"a": "A:"}},
        {"separator": ""},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        dataclasses.replace(DEFAULT_TEMPLATE, **change)
