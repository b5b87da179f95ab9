"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import os
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapewire.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)

TRICKY = [
    "it's they'll I'M 'd  two  spaces\n\n\ttabs \n",
    "<|endoftext|>",
    "a<|endoftext|><|endoftext|> b <|endoftext| >",
    "aaaaaaa ....... ======== 0000000 " + "ab" * 3000,
    "".join(random.Random(0).choices(string.ascii_lowercase, k=500_000)),
    "new letters: a\u088f's \U000323b0's 1\U00011de01",
]


@pytest.fixture(scope="module")
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path) -> bpe.Vocabulary:
    return bpe.Vocabulary(path)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("ae' st\n0.é", max_size=60), min_size=1, max_size=5)
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encodes_edge_case_and_long_texts(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 400_000), *TRICKY, *TRICKY]
    docs = with_clashing_columns(documents(spark, texts)).coalesce(1)
    rows = collect_sorted(bpe.encode(docs, vocabulary, round_trip=True))
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert {row.key for row in rows} == {"extra"}


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, vocabulary, library):
    id_sequences = [[], [50256, 64], [8582, 246], [222, 222, 64], [447, 64, 99_999]]
    df = create_df(
        spark,
        "doc_id long, ids array<long>",
        list(enumerate([*id_sequences, None, [64, None, -5, 2**40]])),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert [row.text for row in collect_sorted(bpe.decode(df, vocabulary))] == [
        *expected,
        "",
        "a",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
