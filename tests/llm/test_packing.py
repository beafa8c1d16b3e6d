"""Tests for splitting documents into power-of-two sequences and reassembling them."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from pageledger.llm.packing import read_sequences, write_buckets
from pageledger.llm.queries import pack_documents
from tests.llm.support import (
    MULTI_PARTITION_CONF,
    documents,
    generate_prose,
    tokenizer_file,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan

VOCABULARY = "word_bpe_49k.json"


def test_pieces_follow_binary_decomposition_and_preserve_token_ids(spark):
    texts = [
        None,
        "",
        "Grüße, 中文!",
        generate_prose(1, 60_000),
        *["a " * (n_tokens - 1) for n_tokens in (4095, 4096, 4097, 9000)],
    ]
    pieces = sorted(
        pack_documents(
            with_conflicting_columns(documents(spark, enumerate(texts)))
        ).collect()
    )
    for doc_id, ids in enumerate(reference_token_ids(VOCABULARY, texts)):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        remainder_lengths = [
            1 << bit for bit in range(11, -1, -1) if len(ids) >> bit & 1
        ]
        assert [piece.length for piece in doc_pieces] == [4096] * (
            len(ids) // 4096
        ) + remainder_lengths
        assert (
            b"".join(piece.ids for piece in doc_pieces)
            == np.array(ids, "<u4").tobytes()
        )
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(
                np.array(ids[piece.start :][: piece.length], "<u4")
            )
            assert (piece.doc_tokens, piece.offset) == (len(ids), 0)
    assert [piece.length for piece in doc_pieces] == [4096, 4096, 512, 256, 32, 8]
    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))


def test_sequences_are_numbered_by_bucket_and_batched_by_length(
    spark, tmp_path, settings
):
    settings(MULTI_PARTITION_CONF)
    rows = [(n, "a " * n) for n in range(120)] + [(5, "a " * 5), (None, "a a")]
    options = {
        "tokenizer_file": tokenizer_file(VOCABULARY),
        "end_id": 2,
        "max_length": 32,
    }
    write_buckets(
        documents(spark, rows).repartitionByRange(5, "doc_id"), str(tmp_path), **options
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("length=*")} == {
        f"length={1 << bit}" for bit in range(6)
    }

    sequences_df = read_sequences(spark, str(tmp_path), batch_tokens=16)
    assert "hashpartitioning" not in physical_plan(sequences_df)
    pieces = sequences_df.orderBy("sequence_id").collect()
    assert [piece.sequence_id for piece in pieces] == list(range(len(pieces)))
    assert pieces == sorted(
        pieces, key=lambda p: (-p.length, -1 if p.doc_id is None else p.doc_id, p.start)
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(text.split()) + 1 for _, text in rows
    )
    for length, count in Counter(piece.length for piece in pieces).items():
        assert [p.batch for p in pieces if p.length == length] == [
            n // max(16 // length, 1) for n in range(count)
        ]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_rejects_non_power_of_two_max_length(spark, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        write_buckets(
            documents(spark, []),
            str(tmp_path),
            tokenizer_file="unused",
            end_id=2,
            max_length=3000,
        )
