"""Test the URL filter's parsing, rule matching and held-out accuracy. All URLs are synthetic."""

from __future__ import annotations

import pytest

from tapewire.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import (
    collect_sorted,
    create_df,
    get_physical_plan,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]
LONG_PATH = "/" + "é" * 100_000


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/A?x=/1#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?q=/en/", "example.net", "", None, ALLOW),
        ("ftp://net/", "net", "/", "net/", BLOCK),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://Ä.example.com:80/de/", "Ä.example.com:80", "/de/", None, ALLOW),
        ("a://b/c://d\ne#f", "b", "/c://d\ne", None, ALLOW),
        (f"http://long.test{LONG_PATH}", "long.test", LONG_PATH, None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("example.net/en/", "", None, None)],
    ]
    pages_df = create_df(
        spark,
        "page_id long, url string",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df), UrlModel([0.0] * 8, -1.0), RULES
    )
    assert [
        (r.url, r.host, r.path, r.rule, r.verdict)
        for r in collect_sorted(classified_df, "page_id")
    ] == cases


def test_model_classifies_held_out_urls_without_udf_or_shuffle(spark, tmp_path):
    def make_labeled_url(n: int) -> tuple[str, bool]:
        word = ["casino", "pills", "library", "garden"][n % 4]
        host, path = (
            (f"{generate_text(n, 1)}-{word}", n)
            if n % 3
            else (generate_text(n, 1), word.upper())
        )
        return f"https://{host}.test/{path}", n % 4 < 2

    schema = "url string, blocked boolean"
    model = fit_url_model(
        create_df(
            spark,
            schema,
            [*map(make_labeled_url, range(200)), (None, True), ("x", None)],
        )
    )
    create_df(spark, schema, [*map(make_labeled_url, range(200, 300))]).write.parquet(
        str(tmp_path / "held_out")
    )
    classified_df = classify_urls(spark.read.parquet(str(tmp_path / "held_out")), model)
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
    assert not uses_python_udf(classified_df) and "Exchange" not in get_physical_plan(
        classified_df
    )


def test_empty_tables(spark):
    empty_df = create_df(spark, "url string, blocked boolean", [])
    model = fit_url_model(empty_df)
    assert classify_urls(empty_df, model).collect() == []
    prediction = classify_urls(
        create_df(spark, "url string", [("http://a.test/",)]), model
    ).first()
    assert (prediction.block_probability, prediction.verdict) == (0.5, ALLOW)
