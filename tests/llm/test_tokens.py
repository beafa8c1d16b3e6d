"""Encoding through the word cache returns the same token IDs as running the tokenizer on full texts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from pageledger.llm.tokens import TextEncoder, WordCache, vocabulary_file
from tests.llm.support import tokenizer_file, reference_token_ids

# Fragments that normalizers or split patterns handle as special cases.
TEXT_FRAGMENTS = [
    "a",
    "Zb",
    "1",
    "23",
    "'s",
    "'",
    "ll",
    ".",
    ",",
    "_",
    "=",
    "<",
    "|",
    ">",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXT_FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\x0b",
    "\x0c",
    "\x1c",
    "\x00",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
]
TEXT_FRAGMENTS += [
    "é",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "中",
    "Σ",
    "İ",
    "😀",
]
TEXT_FRAGMENTS += ["ß", "Ж", "ǅ", "\N{GREEK NUMERAL SIGN}", "\N{GREEK YPOGEGRAMMENI}"]


def random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_texts_preserves_token_ids(name):
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text(), 2)
    texts = ["", "", *random_texts(20_000)]
    batches = [
        pa.array(texts)[row_slice]
        for row_slice in (slice(0, 2), slice(2, 9000), slice(9000, None))
    ]
    assert [
        ids for batch in batches for ids in encoder.encode(batch).to_pylist()
    ] == reference_token_ids(name, texts)


def test_split_sensitive_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = random_texts(500)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = [
        [*encoding.ids, 9]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        TextEncoder(tokenizer.to_str(), 9).encode(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("max_bytes", "expected"),
    [(1000, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "a"])],
)
def test_encodes_each_word_once_until_cache_is_full(max_bytes, expected):
    cache_misses = []

    def encode(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [[len(word)] * len(word) for word in words]

    cache = WordCache(encode, max_bytes)
    assert cache.ids(pa.array(["a", "bb", "a"]).dictionary_encode()).to_pylist() == [
        [1],
        [2, 2],
        [1],
    ]
    assert cache.ids(pa.array(["ccc", "a"]).dictionary_encode()).to_pylist() == [
        [3, 3, 3],
        [1],
    ]
    assert cache_misses == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_file("any.json")
