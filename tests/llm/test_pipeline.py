"""End-to-end tests for the corpus pipeline. The low-quality text and the credential are synthetic."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.skipif(
        "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
    ),
]


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [generate_text(n, 300) for n in range(60)]
    text_with_secret = f"{generate_text('leak', 100)} password=hunter2hunter2 end"
    duplicates = [clean_texts[0], f"{clean_texts[1]}\n"]
    low_quality_texts = [generate_text("junk", 100).replace(" ", "$$$ "), "spam " * 100]
    texts = [
        *clean_texts,
        text_with_secret,
        *duplicates,
        *low_quality_texts,
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected_texts = [
        *clean_texts,
        text_with_secret.replace("password=hunter2hunter2", "[REDACTED]"),
    ]
    assert {row.doc_id: row.text for row in rows} == dict(enumerate(expected_texts))
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len(rows) == pytest.approx(1.5 * len(expected_texts), abs=2)
    assert all(
        row.n_chars == len(row.text) and row.n_tokens == len(row.ids) > 0
        for row in rows
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 3),
        ("simhash_near_dedup", 8),
        ("secret_scan", 11),
        ("source_mix", 12),
        ("bpe_encode", 11),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, rows_left):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 30_000),
        generate_text(2, 30_000),
    ]
    null_columns = {column: lit(None).cast("string") for column in ("lang", "source")}
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None] * len(texts)).withColumns(null_columns)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert len(result.collect()) == pytest.approx(
        rows_left, abs=3 if name == "source_mix" else 0
    )
    assert name == "bpe_encode" or result.dtypes == docs.dtypes


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
