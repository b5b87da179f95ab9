"""Test the built-in queries on sample tables, reusing the operators' reference implementations."""

from __future__ import annotations

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tapewire.llm import queries, queries_sql
from tests.llm.corpus import collect_sorted, create_df
from tests.llm.test_mixing import assert_meets_targets
from tests.llm.test_quality import COUNT_COLUMNS, plain_counts
from tests.llm.test_secret_scan import SECRET_TYPES, pattern_spans
from tests.llm.test_simhash import brute_force_components, plain_fingerprint
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.llm.test_top_k import brute_force_top_k

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.skipif(
        "TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR names no sample tables"
    ),
]


def sample(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_column_by_key(
    column: str, table: str = "documents", scale: str = "sf0.01"
) -> dict:
    """Return a column's values, keyed and sorted by the table's first column."""
    arrow_table = pq.read_table(os.path.join(sample(scale), f"{table}.parquet"))
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def test_token_digests(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = [
        (
            doc_id,
            len(ids := tokenizer.encode(text).ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_column_by_key("text").items()
    ]
    assert collect_sorted(queries.compute_token_digests(spark, sample())) == expected


def test_source_mix(spark):
    assert_meets_targets(queries.source_mix(spark, sample()).collect())


def test_secret_findings(spark):
    rows = collect_sorted(queries.get_secret_findings(spark, sample()))
    for row, spans in zip(
        rows, map(pattern_spans, read_column_by_key("text").values()), strict=True
    ):
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_TYPES
        )
        assert row.base_sha256 == sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans)
        )
        assert bool(row.spans) == bool(spans)


def test_quality_verdicts_match_labels(spark):
    rows = collect_sorted(queries.get_quality_verdicts(spark, sample()))
    labels = read_column_by_key("quality", "labels")
    expected = [*map(plain_counts, read_column_by_key("text").values())]
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == expected
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        labeled_rows = [
            row
            for row in rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean([row.kept == label for row in labeled_rows]) >= min_recall


def test_language_prediction_accuracy_on_held_out_documents(spark):
    rows = queries.predict_languages(spark, sample()).collect()
    languages = read_column_by_key("lang")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_repeated_passages(spark):
    texts = read_column_by_key("text", scale="sf0.001")
    expected = brute_force_dedup(list(texts.values()), 400)
    rows = collect_sorted(queries.find_repeated_passages(spark, sample("sf0.001")))
    for row, text in zip(rows, texts.values(), strict=True):
        spans, kept_bytes = expected[text]
        assert row[1:] == (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )


def test_near_duplicates(spark):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in read_column_by_key("text", scale="sf0.001").items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints).items()
    ]
    assert (
        collect_sorted(queries.find_near_duplicates(spark, sample("sf0.001")))
        == expected
    )


def test_nearest_embeddings(spark):
    vectors = read_column_by_key("embedding", "embeddings")
    rows = [
        (vec_id, [int(1024 * x // 1) for x in vector])
        for vec_id, vector in vectors.items()
    ]
    actual = queries.find_nearest_embeddings(spark, sample()).collect()
    assert sorted(map(tuple, actual), key=repr) == brute_force_top_k(rows, 100, 10)


def test_nearest_embeddings_match_sql_on_edge_case_vectors(spark, tmp_path):
    vectors = list(read_column_by_key("embedding", "embeddings").values())
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [0.5, None],
        [np.nan],
        [np.inf],
        vectors[0],
        vectors[0][:5],
    ]
    rows = [
        *enumerate(vectors),
        *[(-100 * i, vector) for i, vector in enumerate(edge_cases, 1)],
    ]
    path = tmp_path / "embeddings.parquet"
    create_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(path)
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{path}/*.parquet").create_view("embeddings")
        expected = conn.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall()
    assert sorted(
        queries.find_nearest_embeddings(spark, str(tmp_path)).collect()
    ) == sorted(expected)
