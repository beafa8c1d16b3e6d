"""Quality filters based on tokenizer fertility metrics, computed with public vocabularies.

Prose has a typical token length and diversity. Gibberish and all-caps text need more tokens per character,
encoding errors trigger byte fallback, repetition lowers token entropy, and menus or markup have a high share of
symbol tokens. Typical values depend on the language and script, so each has its own bounds.
"""

from __future__ import annotations

import base64
import functools
import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pageledger.llm.documents import (
    decodable_text,
    text_or_empty,
    unique_column_name,
    with_derived_columns,
)
from pageledger.llm.tasks import WorkerSingleton, batch_udf, iter_batch_slices
from pageledger.llm.tokens import CACHE_BYTES, WordCache, vocabulary_file

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
# Entropy is normalized by its maximum (all tokens distinct), with the token count capped at this value.
ENTROPY_HORIZON = 512


@dataclass(frozen=True)
class MetricBounds:
    """Inclusive lower and upper bounds for each metric."""

    chars_per_token: tuple[float, float]
    byte_fallback_share: tuple[float, float] = (0.0, 0.1)
    token_entropy: tuple[float, float] = (0.62, math.inf)
    symbol_token_share: tuple[float, float] = (0.0, 0.2)


# Keyed by script or by language/script; the latter takes precedence. Tuned for the default vocabularies.
DEFAULT_BOUNDS = {
    "en/Latin": MetricBounds((1.6, 6.5)),
    "de/Latin": MetricBounds((1.6, 6.0)),
    "es/Latin": MetricBounds((1.4, 6.0)),
    "fr/Latin": MetricBounds((1.4, 6.0)),
    "Latin": MetricBounds((1.2, 6.5)),
    "Cyrillic": MetricBounds((1.2, 5.0)),
    "Greek": MetricBounds((0.8, 4.0), token_entropy=(0.5, math.inf)),
    "Arabic": MetricBounds((0.8, 4.0), token_entropy=(0.5, math.inf)),
    "Hebrew": MetricBounds((0.8, 4.0), token_entropy=(0.5, math.inf)),
    "CJK": MetricBounds((0.5, 3.0), byte_fallback_share=(0.0, 0.6)),
    "other": MetricBounds(
        (0.25, 4.0), byte_fallback_share=(0.0, 1.0), token_entropy=(0.35, math.inf)
    ),
}
# A text is classified as Latin unless another script accounts for at least this share of its characters.
_SCRIPT_SHARE = 0.3
_SCRIPTS = {
    "Cyrillic": r"\p{IsCyrillic}",
    "Greek": r"\p{IsGreek}",
    "Arabic": r"\p{IsArabic}",
    "Hebrew": r"\p{IsHebrew}",
    "CJK": r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}",
}
_METRIC_NAMES = tuple(MetricBounds.__annotations__)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_repeat_words")
# Pre-tokenization pattern for the tiktoken rank files.
_TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_WORD = 256
_ONLY_SYMBOLS = regex.compile(r" ?[\p{P}\p{S}]+")


def with_quality(
    documents: DataFrame,
    vocabulary_files: Sequence[str] = (),
    bands: Mapping[str, MetricBounds] = DEFAULT_BOUNDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add word counts, fertility metrics, ``script``, ``base_failed``, ``rejected_for`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``MAX_REPEAT_PERCENT`` of its
    words are in repeated trigrams. ``rejected_for`` lists the metrics outside the bounds in ``bands``, and ``kept``
    is true if both checks pass. Each metric is averaged over the vocabularies (SentencePiece for ``.model`` files,
    otherwise tiktoken rank files), which encode each word independently. Words are split on whitespace, so Chinese,
    Japanese or Thai texts need a lower ``min_words``.

    Null or empty text has zero counts and null metrics, and fails the base rules. A missing, null or unknown ``lang``
    falls back to the script's bounds; if the script has none, no bounds are checked. Rows are evaluated independently
    without a shuffle, so ids and duplicates do not affect the result.
    """
    build_columns = functools.partial(
        _build_quality_columns,
        language=_language(documents),
        bands=bands,
        min_words=min_words,
    )
    return with_derived_columns(
        documents, _metrics_column(documents, vocabulary_files), build_columns
    )


def drop_low_quality(
    documents: DataFrame,
    vocabulary_files: Sequence[str] = (),
    bands: Mapping[str, MetricBounds] = DEFAULT_BOUNDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return only the rows that ``with_quality`` would mark as ``kept``."""
    temp_col = unique_column_name(documents)
    passes_quality = _build_quality_columns(
        F.col(temp_col), _language(documents), bands, min_words
    )["kept"]
    return (
        documents.withColumn(temp_col, _metrics_column(documents, vocabulary_files))
        .where(passes_quality)
        .drop(temp_col)
    )


def _language(documents: DataFrame) -> Column:
    return F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")


def _build_quality_columns(
    measured: Column,
    language: Column,
    bands: Mapping[str, MetricBounds],
    min_words: int,
) -> dict[str, Column]:
    text = text_or_empty()
    script = _detect_script(measured["word_chars"])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_words = measured["n_words"]
    base_failed = (n_words < min_words) | (
        100 * measured["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    rejected_for = _out_of_bounds_metrics(measured, language, script, bands)
    return {
        **{name: measured[name] for name in _COUNT_COLUMNS},
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        **{name: measured[name] for name in _METRIC_NAMES},
        "script": script,
        "base_failed": base_failed,
        "rejected_for": rejected_for,
        "kept": ~base_failed & (F.size(rejected_for) == 0),
    }


def _out_of_bounds_metrics(
    measured: Column,
    language: Column,
    script: Column,
    bands: Mapping[str, MetricBounds],
) -> Column:
    bounds_by_key = {
        key: [list(map(float, interval)) for interval in astuple(bounds)]
        for key, bounds in bands.items()
    }
    bounds_map = F.create_map(
        *map(F.lit, itertools.chain(*bounds_by_key.items()))
    ).cast("map<string,array<array<double>>>")
    row_bounds = F.coalesce(
        bounds_map[F.concat(language, F.lit("/"), script)], bounds_map[script]
    )
    metrics = F.array(
        *[
            F.struct(F.lit(name).alias("name"), measured[name].alias("value"))
            for name in _METRIC_NAMES
        ]
    )
    violations = F.zip_with(
        metrics,
        row_bounds,
        lambda metric, interval: F.when(
            ~metric["value"].between(interval[0], interval[1]), metric["name"]
        ),
    )
    return F.coalesce(F.array_compact(violations), F.array())


def _detect_script(word_chars: Column) -> Column:
    text = text_or_empty()
    min_chars = _SCRIPT_SHARE * word_chars
    char_classes = {
        **_SCRIPTS,
        "other": rf"\p{{L}}\p{{M}}&&[^\p{{IsLatin}}{''.join(_SCRIPTS.values())}]",
    }
    counts = [
        F.struct(
            F.regexp_count(text, F.lit(f"[{char_class}]")).alias("chars"),
            F.lit(name).alias("name"),
        )
        for name, char_class in char_classes.items()
    ]
    dominant_script = F.array_max(
        F.filter(F.array(*counts), lambda script: script["chars"] >= min_chars)
    )
    # Each non-ASCII character adds at least one byte, so most texts are classified as Latin without regex counting.
    return F.coalesce(
        F.when(
            F.octet_length(text) - F.length(text) > min_chars, dominant_script["name"]
        ),
        F.lit("Latin"),
    )


def _metrics_column(documents: DataFrame, vocabulary_files: Sequence[str]) -> Column:
    """Build a struct column of the counts and metrics that require splitting the text into words."""
    files = [
        Path(file)
        for file in vocabulary_files or map(vocabulary_file, DEFAULT_VOCABULARIES)
    ]
    vocabularies = WorkerSingleton(
        documents.sparkSession,
        _load,
        [(file.suffix, file.read_bytes()) for file in files],
    )
    fields = [f"{name}:bigint" for name in _COUNT_COLUMNS] + [
        f"{name}:double" for name in _METRIC_NAMES
    ]
    return_type = f"struct<{','.join(fields)}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        metric_rows = [
            row
            for batch_slice in iter_batch_slices(texts)
            for row in _compute_metrics(texts[batch_slice], vocabularies.get())
        ]
        return pa.array(metric_rows, arrow_type)

    return batch_udf(compute_batch_metrics, return_type)(decodable_text())


class _Vocabulary:
    """A cached word encoder with masks for byte-fallback and symbol-only token ids."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        tokens: list[str | None],
        cache_bytes: int,
    ):
        self.cache = WordCache(encode, cache_bytes)
        self._is_byte = np.array([token is None for token in tokens])
        self._is_symbol = np.array(
            [bool(token and _ONLY_SYMBOLS.fullmatch(token)) for token in tokens]
        )

    def measures(
        self, token_ids: np.ndarray, n_chars: int
    ) -> tuple[float, float, float, float]:
        """Compute the metrics for one text, in ``MetricBounds`` field order."""
        n_tokens = max(len(token_ids), 1)
        unique_ids, counts = np.unique(token_ids, return_counts=True)
        frequencies = counts / n_tokens
        entropy = abs(frequencies @ np.log2(frequencies)) / math.log2(
            min(max(n_tokens, 2), ENTROPY_HORIZON)
        )
        return (
            n_chars / n_tokens,
            frequencies @ self._is_byte[unique_ids],
            entropy,
            frequencies @ self._is_symbol[unique_ids],
        )


def _load(files: list[tuple[str, bytes]]) -> list[_Vocabulary]:
    tokenizers = [
        (_load_sentencepiece if suffix == ".model" else _load_tiktoken)(content)
        for suffix, content in files
    ]
    return [
        _Vocabulary(encode, tokens, CACHE_BYTES // len(files))
        for encode, tokens in tokenizers
    ]


def _load_sentencepiece(content: bytes) -> tuple[Callable, list[str | None]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    token_ids = range(model.vocab_size())
    tokens = [
        (
            None
            if model.is_byte(token_id)
            else model.id_to_piece(token_id).replace("▁", " ")
        )
        for token_id in token_ids
    ]
    return functools.partial(model.encode, num_threads=1), tokens


def _load_tiktoken(content: bytes) -> tuple[Callable, list[str | None]]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(word: str) -> list[int]:
        if len(word) <= _LONG_WORD:
            return encoding.encode_ordinary(word)
        # BPE merging is quadratic in word length, so encode long words in chunks.
        return [
            token_id
            for start in range(0, len(word), _LONG_WORD)
            for token_id in encode(word[start : start + _LONG_WORD])
        ]

    tokens: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        text = token.decode(errors="ignore")
        tokens[rank] = text if text.encode() == token else None
    return lambda words: [encode(f" {word}") for word in words], tokens


def _compute_metrics(
    texts: pa.Array, vocabularies: list[_Vocabulary]
) -> Iterable[tuple]:
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    doc_offsets = np.searchsorted(
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
        np.arange(len(texts) + 1),
    )
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    encoded = [vocabulary.cache.ids(words) for vocabulary in vocabularies]
    encoded = [
        (token_ids.values.to_numpy(), token_ids.offsets.to_numpy())
        for token_ids in encoded
    ]

    for start, end in itertools.pairwise(doc_offsets.tolist()):
        n_chars = int(word_lengths[start:end].sum())
        doc_token_ids = [
            token_ids[offsets[start] : offsets[end]] for token_ids, offsets in encoded
        ]
        values_by_metric = zip(
            *[
                vocabulary.measures(token_ids, n_chars)
                for vocabulary, token_ids in zip(vocabularies, doc_token_ids)
            ]
        )
        means = [
            sum(values) / len(values) if n_chars else None
            for values in values_by_metric
        ]
        yield end - start, n_chars, _count_repeated_words(
            word_ids[start:end].astype(np.int64)
        ), *means


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated trigram. ``word_ids`` holds the dictionary-encoded words."""
    _, bigram_ids = np.unique(word_ids[:-2] << 32 | word_ids[1:-1], return_inverse=True)
    _, trigram_ids, counts = np.unique(
        bigram_ids << 32 | word_ids[2:], return_inverse=True, return_counts=True
    )
    return (
        np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1]))
        if len(trigram_ids)
        else 0
    )
