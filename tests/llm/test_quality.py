"""Test text statistics against a Python reference and outlier detection on synthetic documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tapewire.llm import mcd, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
    split_words,
)

pytestmark = pytest.mark.concurrent

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_and_base_rules(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        generate_text(1, 60_000),
        "x\nx\r\nx\n \n \n",
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, 30 - delta)} {generate_text(2, 15)}"
        for delta in (0, 1)
    ]
    texts += ["".join(rng.choices("ab1\x01é😀#<   \t\n", k=150)) for _ in range(30)]
    rows = collect_sorted(
        quality.evaluate_quality(with_clashing_columns(documents(spark, texts)))
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        *map(plain_counts, texts)
    ]
    assert all(row.distance is None and row.kept != row.base_failed for row in rows)


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 300, 0], [300, 400, 0], [0, 0, 0]])
    clean = rng.multivariate_normal([100, -50, 7], covariance, 4000)
    contaminated = np.concatenate(
        [clean, rng.normal([160, -110, 7], [5, 5, 0], (1000, 3))]
    )
    rows = [
        (group, point)
        for group, points in enumerate([clean, contaminated, clean[:9]])
        for point in points.tolist()
    ]
    points_df = create_df(spark, "group long, point array<double>", rows)
    clean_estimate, contaminated_estimate = collect_sorted(
        mcd.fit_robust_estimates(points_df, 3, 0.75, 10), "group"
    )
    for estimate in (clean_estimate, contaminated_estimate):
        fitted_cov = np.linalg.inv(np.reshape(estimate.precision, (3, 3)))
        assert estimate.centre == pytest.approx([100, -50, 7], abs=2)
        assert (
            fitted_cov[0, 1] / fitted_cov[0, 0] == pytest.approx(0.75, abs=0.06)
            and 300 < fitted_cov[0, 0] < 600
        )


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " | ")

    clean = [(generate_text(n, 60 + 5 * n), "xx", "web") for n in range(200)]
    clean += [(generate_table_text(n), "xx", None) for n in range(55)]
    clean += [(generate_text(n, 80).upper(), None, "web") for n in range(55)]
    clean += [
        (generate_text("long", 20_000), "xx", "web"),
        (f"{generate_text(0, 90)} 5% & $3", "xx", "web"),
    ]
    clean += [(generate_text("rare", 80), "xx", "rare")] * 2
    low_quality = [
        (generate_table_text(-1), "xx", "web"),
        (generate_text(-2, 80).upper(), "xx", "web"),
        (generate_text(-3, 80).upper(), "xx", "rare"),
    ]
    low_quality += [(generate_text(-4, 80).replace(" ", "### "), "xx", "web")] * 2 + [
        (None, None, None)
    ]
    texts, langs, sources = zip(*clean, *low_quality)
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[None] * len(texts), langs=langs, sources=sources)
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(
        (row.text, row.lang, row.source) for row in filtered_df.collect()
    ) == Counter(clean)


@pytest.mark.parametrize(
    "endings",
    [[""] * 1000, [f" {n}" for n in range(101)]],
    ids=["most are copies", "a third are near copies"],
)
def test_low_quality_duplicates_do_not_skew_baseline(spark, endings):
    clean = [generate_text(n, 60 + 5 * n) for n in range(200)]
    low_quality = [
        generate_text(seed, 80).replace(" ", "### ") for seed in ("once", "often")
    ]
    texts = [*clean, low_quality[0], *[low_quality[1] + ending for ending in endings]]
    rows = collect_sorted(quality.evaluate_quality(documents(spark, texts)))
    assert [row.kept for row in rows] == [text in clean for text in texts]


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
