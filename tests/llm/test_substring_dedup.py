"""Test suffix arrays and substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewire.llm.substring_dedup import remove_duplicate_substrings
from tapewire.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(texts: list[str | None], window: int) -> dict:
    """Map each text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in encoded for i in range(len(text) - window + 1)
    )
    results = {}
    for original, text in zip(texts, encoded):
        duplicate_mask = [False] * len(text)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[original] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def assert_matches_brute_force(docs_df, texts, window, **options):
    rows = remove_duplicate_substrings(docs_df, window, **options).collect()
    expected = brute_force_dedup(texts, window)
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (row.removed_spans, row.kept_bytes) == expected[row.text]


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab\0", max_size=60).map(str.encode),
        min_size=1,
    )
)
def test_suffix_arrays_sort_suffixes_per_text(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + i for i in sorted(range(len(text) + 1), key=lambda i: text[i:])
        ]
        offset += len(text) + 1
    assert build_suffix_arrays(texts).tolist() == expected


@pytest.mark.concurrent
def test_removes_duplicate_documents_passages_and_periodic_text(spark):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 4)
        ],
        *[
            f"{delimiter}{generate_text('exactly', 100)[:400]}{delimiter}"
            for delimiter in "<>"
        ],
        *[
            f"{delimiter}{generate_text('one short', 100)[:399]}{delimiter}"
            for delimiter in "<>"
        ],
        *[
            f"{delimiter}{generate_text('inside a character', 100)}{delimiter}"
            for delimiter in "éè"
        ],
        *[
            generate_text("halves", 100)[:300],
            generate_text("halves", 100)[300:500],
            generate_text("halves", 100),
        ],
        *["a" * 400, "b" * 401, "ha " * 4000, generate_text("twice", 90) * 2],
        *[long_text, long_text[261_000:263_500]],
        *[generate_text("copy", 1500)] * 3,
    ]
    assert_matches_brute_force(documents(spark, texts), texts, 400)


@pytest.mark.concurrent
@pytest.mark.parametrize("window", [1, 9, 30])
def test_sharded_buckets_match_brute_force(spark, window):
    rng = random.Random(window)
    original = rng.choices("abcé", k=150)
    texts = [
        "".join(rng.choice("ab") if rng.random() < 0.02 else c for c in original)
        for _ in range(120)
    ]
    assert_matches_brute_force(documents(spark, texts), texts, window, shard_bytes=100)


@pytest.mark.concurrent
def test_null_ids_duplicate_rows_and_clashing_columns(spark):
    shared = generate_text("shared", 20)
    texts = [
        generate_text(1, 20),
        generate_text(1, 20),
        generate_text(2, 20),
        f"x {shared}",
        f"{shared} y",
        None,
        None,
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[1, 1, 1, None, None, None, None])
    )
    assert_matches_brute_force(docs_df, texts, 40)


@pytest.mark.concurrent
def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
