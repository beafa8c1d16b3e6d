"""Format conversations for training: validate role order with a state machine and apply a chat template.

The output has one row per turn, so no step needs to hold a whole conversation in memory, regardless of its length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.llm.documents import range_partition_and_sort, text_or_empty
from pageledger.llm.steps import settle

START = "start"
# Sink state, entered when a turn has no valid transition. All later turns stay in this state.
REJECTED = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opener``, role label, ``separator``, escaped text and ``closer``.

    ``transitions`` maps a state and a role to the next state, beginning at ``START``; a valid conversation ends in
    one of the ``final_states``. Only text from ``loss_roles`` contributes to the training loss. Text is escaped by
    inserting a backslash after the first character of each of the ``control_strings`` and doubling existing
    backslashes. This prevents delimiter injection, even with a tokenizer that matches special tokens anywhere.
    """

    opener: str
    separator: str
    closer: str
    labels: Mapping[str, str]
    control_strings: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    loss_roles: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if not all(
            any(control in marker for control in self.control_strings)
            for marker in (self.opener, self.closer)
        ):
            raise ValueError(
                "the opener and the closer must each hold a control string"
            )
        if any(
            self.closer.endswith(self.closer[:length])
            for length in range(1, len(self.closer))
        ):
            raise ValueError(
                "the closer must not end as it begins, or a text's end could pass for its start"
            )
        labels = list(self.labels.values())
        if len(set(labels)) < len(labels) or not all(
            label.isalnum() for label in labels
        ):
            raise ValueError("labels must be distinct, and made of letters and digits")
        if (
            not self.separator
            or self.separator[0].isalnum()
            or self.separator[0] == "?"
        ):
            raise ValueError(
                "the separator must start with a character that no label can hold"
            )

    def step(self, state: str, role: str) -> str:
        """Return the next state for ``role``, or ``REJECTED`` if there is no valid transition."""
        return self.transitions.get(state, {}).get(role, REJECTED)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        patterns = [
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.control_strings
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (``text``, ``loss``) structs. Unknown roles become ``?`` plus their hex bytes."""
        label = F.coalesce(
            _map_literal(self.labels)[role], F.concat(F.lit("?"), F.hex(role))
        )
        parts = [
            (F.concat(F.lit(self.opener), label, F.lit(self.separator)), F.lit(False)),
            (self.escape(text), role.isin(*self.loss_roles)),
            (F.lit(self.closer), F.lit(False)),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse any number of formatted turns into an array of structs with the original ``role`` and ``text``."""
        pattern = F.lit(
            f"(?s){_escape_regex(self.opener)}(.*?){_escape_regex(self.separator)}(.*?){_escape_regex(self.closer)}"
        )
        role_by_label = _map_literal(
            {label: role for role, label in self.labels.items()}
        )

        def decode_turn(label: Column, text: Column) -> Column:
            role = F.coalesce(
                role_by_label[label], F.unhex(F.substr(label, F.lit(2))).cast("string")
            )
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.zip_with(
            F.regexp_extract_all(formatted_text, pattern, 1),
            F.regexp_extract_all(formatted_text, pattern, 2),
            decode_turn,
        )


DEFAULT_TEMPLATE = ChatTemplate(
    opener="### ",
    separator=": ",
    closer="</turn>\n",
    labels={
        "system": "System",
        "user": "User",
        "assistant": "Assistant",
        "tool": "Tool",
    },
    control_strings=("###", "</turn>"),
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=("answered",),
    loss_roles=("assistant",),
)


def format_turns(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute ``position``, ``state`` and ``segments`` for each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Concatenating segments by position gives a conversation's text. Turns that violate the role order are still
    formatted, with state ``REJECTED``; see ``validate_conversations``. Rows are sorted by turn, nulls last, with ties
    broken by role, the first 256 bytes of the text, then its hash. Null roles and text are treated as empty,
    duplicate rows count as separate turns, and rows with a null ID form one conversation. Other columns are ignored.

    The sorted turns are split into range partitions of roughly equal size. A first pass runs each partition's last
    conversation from every possible start state. The results determine each partition's initial state, so a second
    pass can run the state machine on all partitions in parallel.
    """
    sort_keys = ["conv_id", F.col("turn").asc_nulls_last(), "role"]
    columns = [
        F.col("conv_id").cast("bigint"),
        "turn",
        F.coalesce("role", F.lit("")),
        text_or_empty(),
    ]
    turns = conversations.select(*columns).toDF("conv_id", "turn", "role", "text")
    turns = range_partition_and_sort(turns, *sort_keys, key_bytes=256)
    # Store the partition ID in each row, because the task's partition ID changes after a union or coalesce.
    turns = settle(
        turns.select(F.spark_partition_id().alias("range"), "conv_id", "role", "text")
    )
    boundary_states = _compute_boundary_states(turns, template)

    def run_state_machine(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_partition_id = None
        for batch in batches:
            positions, states = [], []
            for partition_id, conv_id, role in _iter_turns(batch):
                if partition_id != current_partition_id:
                    current_partition_id, (current_conv_id, position, state) = (
                        partition_id,
                        boundary_states[partition_id],
                    )
                if conv_id != current_conv_id:
                    current_conv_id = conv_id
                    position = 0
                    state = START
                positions.append(position)
                position = position + 1
                state = template.step(state, role)
                states.append(state)
            yield batch.append_column("position", pa.array(positions)).append_column(
                "state", pa.array(states)
            )

    schema = "range int, conv_id bigint, role string, text string, position bigint, state string"
    validated_df = turns.mapInArrow(run_state_machine, schema)
    segments = template.segments(F.col("role"), F.col("text"))
    return validated_df.select(
        "conv_id", "position", "state", segments.alias("segments")
    )


def validate_conversations(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return each conversation's ``verdict`` (``valid``, ``unfinished`` or ``rejected``) and ``rejected_at`` position."""
    rejected_at = F.min(F.when(F.col("state") == REJECTED, F.col("position")))
    ends_in_final_state = F.max(
        F.when(F.col("state").isin(*template.final_states), F.col("position"))
    ) == F.max("position")
    verdict = (
        F.when(rejected_at.isNotNull(), REJECTED)
        .when(ends_in_final_state, "valid")
        .otherwise("unfinished")
    )
    return formatted_df.groupBy("conv_id").agg(
        verdict.alias("verdict"), rejected_at.alias("rejected_at")
    )


def _compute_boundary_states(
    turns: DataFrame, template: ChatTemplate
) -> dict[int, tuple[int | None, int, str]]:
    """Map each partition to the conversation ID, turn count and state carried over from preceding partitions."""
    start_states = list({START: None, **template.transitions})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_conv_id, turn_count, end_states = None, 0, start_states
        for partition_id, conv_id, role in itertools.chain.from_iterable(
            map(_iter_turns, batches)
        ):
            if conv_id != current_conv_id:
                current_conv_id, turn_count, end_states = conv_id, 0, start_states
            turn_count, end_states = turn_count + 1, [
                template.step(state, role) for state in end_states
            ]
        if turn_count:
            summary = {
                "conv_id": pa.array([current_conv_id], pa.int64()),
                "turns": [turn_count],
                "reached": [end_states],
            }
            yield pa.record_batch({"range": [partition_id], **summary})

    schema = "range bigint, conv_id bigint, turns bigint, reached array<string>"
    boundary_states, (current_conv_id, position, state) = {}, (None, 0, START)
    for summary in sorted(
        turns.drop("text").mapInArrow(summarize_partition, schema).collect()
    ):
        boundary_states[summary.range] = current_conv_id, position, state
        if summary.conv_id != current_conv_id:
            current_conv_id, position, state = summary.conv_id, 0, START
        position, state = position + summary.turns, dict(
            zip(start_states, summary.reached)
        ).get(state, REJECTED)
    return boundary_states


def _iter_turns(batch: pa.RecordBatch) -> Iterator[tuple[int, int | None, str]]:
    return zip(*(batch[name].to_pylist() for name in ("range", "conv_id", "role")))


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):X}}}" for char in text)


def _map_literal(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, itertools.chain(*entries.items()))).cast(
        "map<string,string>"
    )
