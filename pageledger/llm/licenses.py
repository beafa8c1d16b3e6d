"""Detect licenses in documents by name and by license text.

All templates share one suffix automaton. A single pass over a document finds the longest template phrase ending at
each word. Long matches that appear in the same order in both the document and a template are chained, so a license
text is still detected when names, years or a clause have been changed.

Words are runs of letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.llm.documents import text_bytes, with_derived_columns
from pageledger.llm.license_templates import TEMPLATES, Template
from pageledger.llm.suffix_automaton import SuffixAutomaton
from pageledger.llm.tasks import row_udf

# Shorter matches occur by chance; longer gaps, measured in document words, end a chain.
MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 25
# Score for a document that names a license without quoting its text.
NAME_SCORE = 0.5

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_RESULT_SCHEMA = """struct<
    n_words:bigint,
    names:array<struct<label:string,name:string,start:bigint>>,
    chains:array<struct<label:string,start:bigint,end:bigint,template_start:int,template_end:int,coverage:double>>
>"""


def with_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``n_words``, ``license_names``, ``license_spans``, the sorted ``licenses`` and a ``license_score``.

    ``license_names`` lists every name match, including nested and overlapping ones. ``license_spans`` lists the chains
    covering at least ``min_coverage`` of a template, with word offsets into the document and the template (zero-based,
    end exclusive). The score is the highest chain coverage, and at least ``NAME_SCORE`` if a name matches.

    Null or empty text has no words, no matches and a score of 0. Rows are scanned independently without a shuffle, so
    ids and duplicates do not affect the result.
    """

    def build_columns(scan_result: Column) -> dict[str, Column]:
        name_matches = scan_result["names"]
        chains = scan_result["chains"]
        spans = F.filter(chains, lambda chain: chain["coverage"] >= min_coverage)
        name_score = F.when(F.size(name_matches) > 0, NAME_SCORE).otherwise(0.0)
        return {
            "n_words": scan_result["n_words"],
            "license_names": name_matches,
            "license_spans": spans,
            "licenses": F.sort_array(
                F.array_union(name_matches["label"], spans["label"])
            ),
            "license_score": F.greatest(F.array_max(chains["coverage"]), name_score),
        }

    return with_derived_columns(
        documents,
        row_udf(_LicenseScanner(templates).scan, _SCAN_RESULT_SCHEMA)(text_bytes()),
        build_columns,
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass
class _MatchChain:
    """Matches in ascending order in both the document and the template; ``covered`` counts matched template words."""

    template: int
    start: int
    end: int
    template_start: int
    template_end: int
    covered: int

    def extend(self, end: int, length: int, template_ends: list[int]) -> bool:
        """Append a match at its next template position. Return False if it has none or the gap is too large."""
        n_new_words = min(length, end - self.end)
        next_idx = bisect.bisect_left(
            template_ends, self.template_end + (n_new_words + 1) // 2
        )
        if end - length - self.end > MAX_GAP_WORDS or next_idx == len(template_ends):
            return False
        self.covered += min(n_new_words, template_ends[next_idx] - self.template_end)
        self.end, self.template_end = end, template_ends[next_idx]
        return True


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template]):
        sequences = [_words(template.text.encode()) for template in templates]
        if not all(sequences):
            raise ValueError("every template needs at least one word")
        self._templates = list(templates)
        self._sizes = [len(words) for words in sequences]
        self._automaton = SuffixAutomaton(sequences)
        self._shortest = min([MIN_MATCH_WORDS, *self._sizes])
        self._names: dict[int, list[int]] = {}
        for template_idx, words in enumerate(sequences):
            if templates[template_idx].is_name:
                *_, (_, _, state) = self._automaton.matching_statistics(words)
                self._names.setdefault(state, []).append(template_idx)

    def scan(self, text: bytes) -> tuple:
        words = _words(text)
        matches = [
            match
            for match in self._automaton.matching_statistics(words)
            if match[1] >= self._shortest
        ]
        name_matches = [
            (
                self._templates[template_idx].label,
                self._templates[template_idx].text,
                end - self._sizes[template_idx],
            )
            for end, length, state in matches
            for suffix in self._automaton.suffixes(state)
            for template_idx in self._names.get(suffix, ())
            if self._sizes[template_idx] <= length
        ]
        # Among matches with the same start offset, the last is the longest.
        longest_by_start = {
            end - length: (end, length, state)
            for end, length, state in matches
            if length >= MIN_MATCH_WORDS
        }
        return (
            len(words),
            name_matches,
            [
                self._describe(chain)
                for chain in self._best(self._chain(longest_by_start.values()))
            ],
        )

    def _chain(self, matches: Iterable[tuple[int, int, int]]) -> list[_MatchChain]:
        """Group matches into chains, ordered by start offset."""
        chains, active_chains = [], {}
        for end, length, state in matches:
            for template_idx, template_ends in self._automaton.ends(state).items():
                if (
                    self._templates[template_idx].is_name
                    or template_idx in active_chains
                    and active_chains[template_idx].extend(end, length, template_ends)
                ):
                    continue
                active_chains[template_idx] = _MatchChain(
                    template_idx,
                    end - length,
                    end,
                    template_ends[0] - length,
                    template_ends[0],
                    length,
                )
                chains.append(active_chains[template_idx])
        return chains

    def _best(self, chains: list[_MatchChain]) -> list[_MatchChain]:
        """Where chains mostly overlap, keep the one matching the most words, as related licenses share most text."""
        best_chains: list[_MatchChain] = []
        for chain in chains:
            previous = best_chains[-1] if best_chains else None
            if previous and 2 * (previous.end - chain.start) > min(
                previous.end - previous.start, chain.end - chain.start
            ):
                best_chains[-1] = max(
                    previous,
                    chain,
                    key=lambda candidate: (
                        candidate.covered,
                        -self._sizes[candidate.template],
                    ),
                )
            else:
                best_chains.append(chain)
        return best_chains

    def _describe(self, chain: _MatchChain) -> tuple:
        label = self._templates[chain.template].label
        coverage = chain.covered / self._sizes[chain.template]
        return (
            label,
            chain.start,
            chain.end,
            chain.template_start,
            chain.template_end,
            coverage,
        )
