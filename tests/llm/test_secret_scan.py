"""Test detected secret spans against Python regular expressions. All credentials here are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tapewire.llm import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS_KEY = "AKIA" + "MADEUPFORTEST000"
HIGH_ENTROPY_SECRET = "q7Xv2LmZ9kPw4RtY8bNc3HdJ6sGf"
SECRET_TYPES = ("assign", "access", "hex")


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = zip(
        SECRET_TYPES,
        (assignment_pattern, "AKIA[A-Z0-9]+", "[0-9a-f]+"),
        (2, 0, 0),
        (6, 20, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_use_code_point_offsets(spark):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "😀",
        "é",
        HEX_SECRET,
        HEX_SECRET[:23],
        ACCESS_KEY,
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        ACCESS_KEY[:19],
        f"é {HEX_SECRET}" * 3000,
        "a" * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(200)]
    rows = collect_sorted(
        secret_scan.find_secrets(with_clashing_columns(documents(spark, texts)))
    )
    actual = [
        [span for span in row.secrets if span.kind in SECRET_TYPES] for row in rows
    ]
    assert actual == [*map(pattern_spans, texts)]


@pytest.mark.parametrize("width", [20, 255])
def test_incremental_entropy_matches_brute_force(spark, width):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(string.hexdigits[: 1 + n % 22], k=width + n))
        for n in range(40)
    ]
    max_entropy = secret_scan.max_window_entropy(col("text"), string.hexdigits, width)
    windows_per_text = [
        [text[i : i + width] for i in range(len(text) - width + 1)] for text in texts
    ]
    expected = [max(map(entropy, windows)) for windows in windows_per_text]
    actual = [
        row.peak
        for row in collect_sorted(
            documents(spark, texts).withColumn("peak", max_entropy)
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    secrets = {
        f"é {HIGH_ENTROPY_SECRET}.": [("entropy_base64", 2, 30)],
        HEX_SECRET.upper(): [("entropy_hex", 0, 32)],
        "x" * 500 + HIGH_ENTROPY_SECRET: [("entropy_base64", 0, 528)],
    }
    non_secrets = [
        generate_text(0, 500),
        "Donaudampfschifffahrtsgesellschaftsjux",
        "AbstractSingletonProxyFactoryBean parseXMLHttpRequestBody",
        "docs/getting-started/quick_overview_v2 MAXIMUM_RETRY_BACKOFF_SECONDS",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3c4b5a",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
        "31415926535897932384626",
        "Word-" * 20_000,
    ]
    rows = collect_sorted(
        secret_scan.find_secrets(documents(spark, [*secrets, *non_secrets]))
    )
    assert [row.secrets for row in rows] == [
        *secrets.values(),
        *[[]] * len(non_secrets),
    ]
    assert (
        secret_scan.find_secrets(
            documents(spark, [f"{HIGH_ENTROPY_SECRET}EXAMPLE"]), allow_list=[]
        )
        .first()
        .secrets
    )


def test_redacts_only_secrets_without_udf_or_shuffle(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀 token = "{HEX_SECRET}.{HEX_SECRET}z" and {HIGH_ENTROPY_SECRET} é',
        ACCESS_KEY,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "docs"))
    redacted_df = secret_scan.redact_secrets(
        spark.read.parquet(str(tmp_path / "docs")), "#"
    )
    assert [row.text for row in collect_sorted(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        '😀 #" and # é',
        "#",
    ]
    assert not uses_python_udf(redacted_df) and "Exchange" not in get_physical_plan(
        redacted_df
    )


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []
