"""Tokenize text with public vocabularies, caching by word so that cost scales with the number of distinct words."""

from __future__ import annotations

import itertools
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pageledger.llm.tasks import WorkerSingleton, iter_batch_slices

CACHE_BYTES = 64 << 20

_BEFORE, _BETWEEN = 1, 2
# In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters. No Unicode normalization form composes them with each other.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
# Covers every kind of boundary at which texts are split.
_PROBE_TEXT = (
    "It's 3.14,  isn't it?\n\nYes; (very) e-mail.\r\n\tcafé ́x   да 中!\n  end.\nof_it "
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordCache:
    """A cache of token ids by word, backed by two Arrow arrays that are cleared when they exceed ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def ids(self, words: pa.DictionaryArray) -> pa.ListArray:
        """Return the token ids of each word. Only cache misses are tokenized, once per distinct word."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        distinct_words = words.dictionary
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        new_words = distinct_words.take(miss_indices)
        encoded = [
            self._encode(new_words[i : i + 1024].to_pylist())
            for i in range(0, len(new_words), 1024)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(itertools.chain.from_iterable(encoded), self._ids.type),
            ]
        )
        # Arrow would otherwise retain the memory of the replaced arrays, a few hundred megabytes per worker.
        pa.default_memory_pool().release_unused()
        return self._ids.take(slots).take(words.indices)


class TextEncoder:
    """Encodes texts to the same token ids as a ``tokenizers`` definition, and appends ``end_id`` to each.

    Texts are split at the boundaries that word-splitting tokenizers already use, so the segments can be cached.
    Plain words go directly to the tokenizer's model, which takes a third of the time of the full pipeline. If
    this changes the encoding of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache, self._spellings = (
            WordCache(self._encode_parts),
            self._model_spellings(),
        )
        self._cuts = _build_split_table(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
        )
        if (
            self.encode(pa.array([_PROBE_TEXT])).values.to_pylist()[:-1]
            != self._encode_each([_PROBE_TEXT])[0]
        ):
            self._cache, self._cuts = WordCache(self._encode_each), np.zeros_like(
                self._cuts
            )

    @classmethod
    def per_worker(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> WorkerSingleton[TextEncoder]:
        """Create one encoder per Python worker. The tokenizer file only needs to exist on the driver."""
        return WorkerSingleton(
            spark, cls, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_parts(self, segments: list[str]) -> list[list[int]]:
        letters = "".join(
            letter for letter in map(chr, self._spellings) if letter != " "
        )
        word_matches = list(
            map(re.compile(f" ?[{letters}]+" if letters else "").fullmatch, segments)
        )
        fallback_ids = iter(
            self._encode_each(
                [segment for segment, match in zip(segments, word_matches) if not match]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(segment.translate(self._spellings))]
                if match
                else next(fallback_ids)
            )
            for segment, match in zip(segments, word_matches)
        ]

    def _model_spellings(self) -> dict[int, str]:
        """Map a leading space and each word-internal letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.strip().isalpha() for token in added_tokens
        ):
            return {}
        translation_table = {}
        for prefix, char in [("", " "), *[("a", letter) for letter in _PLAIN_LETTERS]]:
            word = f"{prefix}{char}a"
            pieces = pre_tokenizer.pre_tokenize_str(
                word if normalizer is None else normalizer.normalize_str(word)
            )
            if len(pieces) == 1:
                translation_table[ord(char)] = pieces[0][0][len(prefix) : -1]
        return translation_table

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.string())
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        content = content[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        data = np.frombuffer(content, np.uint8)
        split_types = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        # Ignore byte pairs that span two texts.
        split_types[is_split[1:-1]] = 0
        is_split[:-2] |= split_types == _BEFORE
        is_split[1:-1] |= split_types == _BETWEEN
        split_offsets = np.flatnonzero(is_split).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), content
        )

        ids = self._cache.ids(segments.dictionary_encode())
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
        terminated_ids = np.insert(
            ids.values.to_numpy(), token_offsets[1:], self._end_id
        )
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets), dtype=np.int32),
            terminated_ids,
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the ``doc_id`` column and the tokenized ``text`` column for each slice of each batch."""
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                yield batch["doc_id"][row_slice], self.encode(batch["text"][row_slice])


def _build_split_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of whether a text may be split ``_BEFORE`` or ``_BETWEEN`` each pair of bytes.

    Splits are allowed before the last whitespace character preceding a word, and between a letter and punctuation.
    Special tokens are never split or separated from their leading whitespace.
    """
    word_start_bytes = [
        byte for byte in range(0x21, 0x100) if byte not in _WIDE_SPACE_LEADS
    ]
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(list(string.whitespace.encode()), word_start_bytes)] = _BEFORE
    table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _BETWEEN
    for token in (list(token.encode()) for token in special_tokens):
        table[:, token[0]] = table[token[:-1], token[1:]] = table[token[-1], :] = 0
    return table.ravel()
