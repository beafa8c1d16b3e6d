"""Detect credentials with regex rules and with formats learned from the rule matches.

Rules detect a credential by its context or character pattern. Their matches, or any other labeled credentials, train
one probabilistic automaton per kind. Every long token is then scored by the likelihood ratio between a learned format
and a background model of ordinary tokens, which also detects credentials that appear without context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.llm.documents import decodable_text, text_or_empty
from pageledger.llm.state_merging import Automaton
from pageledger.llm.steps import materialize_with_metrics
from pageledger.llm.tasks import row_udf


class Rule(NamedTuple):
    """A regex, valid in both Java and Python, that captures a credential of at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)
# The kind assigned to spans detected by a learned format, and the label for negative (non-credential) examples.
LEARNED = "learned"
ORDINARY = "ordinary"
PLACEHOLDER = "[REDACTED]"

# A candidate is a whole token of at least 12 characters that contains a letter. Format alone can't distinguish shorter
# tokens from words, or tokens without letters from dates and addresses.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}"
_LETTER = re.compile("[A-Za-z]")
_MAX_EXAMPLE_LENGTH = 512


@dataclass(frozen=True)
class SecretModel:
    """Learned credential formats. A candidate is reported if its likelihood ratio is at least ``2 ** min_bits``."""

    formats: Mapping[str, Automaton]
    ordinary: Automaton
    min_bits: float = 16.0

    def best_format(self, token: str) -> tuple[float, str] | None:
        """Return the highest log-likelihood ratio in bits and its kind, or None if no format accepts the token."""
        scores = [
            (fmt.log_likelihood(token), kind)
            for kind, fmt in self.formats.items()
            if fmt.accepts(token)
        ]
        if not scores:
            return None
        log_likelihood, kind = max(scores)
        # The background model is lowercase so that capitalization alone never flags a word.
        return log_likelihood - self.ordinary.log_likelihood(token.lower()), kind

    def find(self, text: str) -> list[tuple]:
        """Return ``(kind, start, end, bits, format)`` for each finding, sorted by start offset and then rule order."""
        return sorted(self._finds(text), key=lambda span: span[1])

    def _finds(self, text: str) -> Iterator[tuple]:
        for rule in RULES:
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if len(match[1]) >= rule.min_length:
                    yield rule.kind, *match.span(), *(
                        self.best_format(match[1]) or (None, None)
                    )
        for match in re.finditer(_CANDIDATE_PATTERN, text):
            if (
                _LETTER.search(match[0])
                and (best := self.best_format(match[0]))
                and best[0] >= self.min_bits
            ):
                yield LEARNED, *match.span(), *best

    def redact(self, text: str | None) -> str | None:
        """Replace each finding with ``PLACEHOLDER``, merging overlapping spans."""
        if text is None:
            return None
        parts, cursor = [], 0
        for _, start, end, *_ in self.find(text):
            if start >= cursor:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def label_by_rules(documents: DataFrame) -> DataFrame:
    """Return ``(kind, value)`` examples: all rule matches, plus at most one ``ORDINARY`` token per unmatched text."""

    def extract_examples(kind: str, pattern: str, min_length: int = 0) -> Column:
        values = F.regexp_extract_all(text_or_empty(), F.lit(pattern), 1)
        values = F.filter(values, lambda value: F.length(value) >= min_length)
        return F.transform(
            values,
            lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")),
        )

    matches, tokens = F.col("found"), F.col("tokens")
    sampled_token = F.slice(
        tokens, F.pmod(F.hash("text"), F.greatest(F.size(tokens), F.lit(1))) + 1, 1
    )
    rule_examples = F.concat(*[extract_examples(*rule) for rule in RULES])
    candidates = documents.select(
        "text",
        rule_examples.alias("found"),
        extract_examples(ORDINARY, f"({_CANDIDATE_PATTERN})").alias("tokens"),
    )
    return candidates.select(
        F.inline(F.when(F.size(matches) > 0, matches).otherwise(sampled_token))
    )


def fit_formats(examples: DataFrame, max_examples: int = 2000) -> SecretModel:
    """Infer one automaton per ``kind`` from at most ``max_examples`` of its distinct values.

    The values with the smallest hashes are sampled, so row order and duplicates don't affect the model. Null kinds
    are ignored, as are values that are null, empty or longer than 512 characters. With no credential examples, no
    formats are learned and only the rules apply.
    """
    is_valid = F.col("kind").isNotNull() & F.length("value").between(
        1, _MAX_EXAMPLE_LENGTH
    )
    distinct_examples = examples.select("kind", "value").filter(is_valid).distinct()
    distinct_examples, metrics = materialize_with_metrics(
        distinct_examples, kinds=F.collect_set("kind")
    )

    def sample_values(kind: str) -> list[str]:
        sorted_examples = distinct_examples.filter(F.col("kind") == kind).orderBy(
            F.xxhash64("value"), "value"
        )
        return [row.value for row in sorted_examples.limit(max_examples).collect()]

    formats = {
        kind: Automaton.infer(sample_values(kind))
        for kind in sorted(metrics["kinds"])
        if kind != ORDINARY
    }
    return SecretModel(
        formats, Automaton.infer([value.lower() for value in sample_values(ORDINARY)])
    )


def with_secrets(documents: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end`` in code points, ``bits`` and best ``format``.

    By default, the model is fitted on the input documents. Each rule's matches are leftmost and non-overlapping, but
    findings of different kinds may overlap. Null or empty text has no findings. Rows are scanned independently,
    without a shuffle, so ids and duplicate rows don't affect the result.
    """
    model = model or fit_formats(label_by_rules(documents))
    find_secrets_udf = row_udf(
        model.find,
        "array<struct<kind:string,start:bigint,end:bigint,bits:double,format:string>>",
    )
    return documents.withColumn("secrets", find_secrets_udf(decodable_text()))


def redact_secrets(documents: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Redact all ``with_secrets`` findings from ``text``, preserving rows and columns. Null text stays null."""
    model = model or fit_formats(label_by_rules(documents))
    return documents.withColumn(
        "text", row_udf(model.redact, "string")(F.make_valid_utf8("text"))
    )
