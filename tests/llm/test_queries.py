"""Validate queries on the sample tables against equivalent SQL or Python reference implementations."""

from __future__ import annotations

import hashlib
import itertools
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pageledger.llm import queries
from tests.llm.support import reference_token_ids
from tests.llm.test_secret_scan import reference_rule_spans
from tests.llm.test_simhash import reference_clusters, reference_fingerprint
from tests.support.compare import assert_same_table

QUERIES_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_table(
        getattr(queries, name)(spark, folder).toArrow().select(expected.column_names),
        expected,
    )


def test_fingerprints_are_formatted_as_16_hex_digits(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = reference_clusters(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id]) for doc_id in texts
    ]
    assert sorted(queries.simhash_classes(spark, folder).collect()) == expected


def test_token_file_round_trip_preserves_token_ids(spark, folder, texts):
    ids_per_doc = reference_token_ids("byte_bpe_50k.json", texts.values())
    starts = itertools.accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(texts, starts, ids_per_doc)
    ]
    assert sorted(queries.token_file_round_trip(spark, folder).collect()) == expected


def test_secret_findings_report_rule_counts_digest_and_spans(spark, folder, texts):
    actual = sorted(queries.secret_findings(spark, folder).collect())
    assert [row.doc_id for row in actual] == list(texts)
    for row in actual:
        spans = reference_rule_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.simhash_classes,
        queries.license_scan,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.packed_pieces,
        queries.token_file_round_trip,
        queries.benchmark_overlap,
        queries.secret_findings,
    ],
)
def test_query_tolerates_invalid_utf8(spark, tmp_path, query):
    # The text is corrupted on purpose.
    invalid_utf8 = F.lit(b"caf\xe9 \xff\xfe token=abcdef \xe2\x82").cast("string")
    tables = {
        "documents": ("doc_id", "text"),
        "benchmark": ("item_id", "text"),
        "pages": ("page_id", "url", "html"),
    }
    for name, (key_column, *text_columns) in tables.items():
        spark.range(2).toDF(key_column).withColumns(
            dict.fromkeys(text_columns, invalid_utf8)
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {row[0] for row in query(spark, str(tmp_path)).collect()} == {0, 1}
