"""Tests for lossless token file round trips and the Parquet layout as read by PyArrow."""

from __future__ import annotations

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pageledger.llm.token_files import (
    Layout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    MULTI_PARTITION_CONF,
    documents,
    generate_prose,
    tokenizer_file,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan

VOCABULARY = "byte_bpe_50k.json"


def save(df, output_dir, **options):
    write_token_files(
        df,
        str(output_dir),
        tokenizer_file=tokenizer_file(VOCABULARY),
        end_id=2,
        **options,
    )
    return read_token_files(df.sparkSession, str(output_dir))


def test_edge_case_rows_round_trip_in_deterministic_order_with_contiguous_offsets(
    spark, tmp_path, settings
):
    settings(MULTI_PARTITION_CONF)
    rows = [(None, "no id"), (-5, None), (0, ""), (3, "a"), (3, "a"), (3, "b\n\n")]
    rows += [(4, generate_prose(1, 100_000)), (2**40, "é")]
    actual = (
        save(with_conflicting_columns(documents(spark, rows[::-1])), tmp_path)
        .orderBy("start")
        .collect()
    )
    ids_per_doc = reference_token_ids(VOCABULARY, [text for _, text in rows])
    starts = itertools.accumulate(map(len, ids_per_doc), initial=0)
    assert actual == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, ids_per_doc)
    ]


@pytest.mark.parametrize("ending", ["string(id)", "'again'"])
def test_skewed_doc_id_spans_multiple_shards_with_contiguous_offsets(
    spark, tmp_path, settings, ending
):
    settings(MULTI_PARTITION_CONF)
    columns = [
        "if(id % 3 = 0, id, NULL) AS doc_id",
        f"concat('All of these begin alike: ', {ending}) AS text",
    ]
    input_df = spark.range(0, 900, numPartitions=10).selectExpr(*columns)
    actual = save(input_df, tmp_path).orderBy("start").collect()
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("*.parquet"))
        < 300
    )

    assert [row.doc_id for row in actual] == [None] * 600 + list(range(0, 900, 3))
    assert sorted(row.ids for row in actual) == sorted(
        reference_token_ids(VOCABULARY, [row.text for row in input_df.collect()])
    )
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in itertools.pairwise(actual)
    )


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encoding_row_groups_and_page_indexes(
    spark, tmp_path, settings, encoding, stored
):
    settings(
        MULTI_PARTITION_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    rows = [(n, generate_prose(n, 60)) for n in range(400)]
    saved_df = save(
        documents(spark, random.Random(1).sample(rows, 400)),
        tmp_path,
        layout=Layout(encoding, 1000, 256),
    )

    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("*.parquet"))]
    assert len(files) == 5
    ids_in_file_order = [
        ids for file in files for ids in file.read()["ids"].to_pylist()
    ]
    assert ids_in_file_order == reference_token_ids(VOCABULARY, dict(rows).values())
    for file in files:
        sizes = [
            sum(file.read_row_group(n)["n_tokens"].to_pylist())
            for n in range(file.num_row_groups)
        ]
        assert len(sizes) > 1 and all(900 < size < 1100 for size in sizes[:-1])
        first_column, *_, last_column = map(
            file.metadata.row_group(0).column, range(file.metadata.num_columns)
        )
        assert (last_column.path_in_schema, stored in last_column.encodings) == (
            "ids.list.element",
            True,
        )
        assert (
            first_column.has_column_index
            and first_column.has_offset_index
            and last_column.has_offset_index
        )

    filtered_df = saved_df.filter(F.col("doc_id") == 123)
    assert filtered_df.first().ids == reference_token_ids(VOCABULARY, [rows[123][1]])[0]
    plan = physical_plan(filtered_df.drop("ids"))
    assert "EqualTo(doc_id,123)" in plan and "ids:" not in plan


def test_token_range_matches_slice_of_full_stream(spark, tmp_path, settings):
    settings(MULTI_PARTITION_CONF)
    texts = [None if n % 9 == 0 else generate_prose(n, 40) for n in range(60)]
    save(
        documents(spark, enumerate(texts)),
        tmp_path,
        layout=Layout(row_group_tokens=200, page_bytes=64),
    )
    ids_per_doc = reference_token_ids(VOCABULARY, texts)
    stream = [
        (doc_id, token_id) for doc_id, ids in enumerate(ids_per_doc) for token_id in ids
    ]
    doc_boundary = sum(map(len, ids_per_doc[:12]))

    for start, end in [
        (-3, 1),
        (5, 9),
        (7, doc_boundary),
        (doc_boundary, 1900),
        (1900, 2**40),
        (9, 9),
        (2**40, 2**41),
    ]:
        range_df = read_token_range(spark, str(tmp_path), start, end)
        rows = sorted(range_df.collect())
        actual = [
            (position, (row.doc_id, token_id))
            for row in rows
            for position, token_id in enumerate(row.ids, row.start)
        ]
        assert actual == list(enumerate(stream))[max(start, 0) : end]
        assert all(row.n_tokens == len(row.ids) > 0 for row in rows)
        assert not rows or "GreaterThanOrEqual(shard_offset," in physical_plan(range_df)


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    assert save(documents(spark, []), tmp_path).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 10).collect() == []


def test_rejects_unknown_encoding():
    with pytest.raises(ValueError, match="dictionary"):
        Layout("plain")
