"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Labelled pages give the share of each token kind that falls inside the article. Words are scored by
that share, and tags by its logarithm (a penalty), scaled by the factor that performs best on the
same pages. One linear scan then finds the highest-scoring contiguous region (Pasternack and Roth,
WWW 2009). Extraction requires no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tapewire.llm.columns import null_to_empty
from tapewire.llm.html_tokens import BASE_TOKEN_KINDS, ZONES, Token, tokenize_html

_TAG_FACTORS = (1, 1.5, 2, 3, 4, 6)


def _get_token_count(token: Token) -> int:
    return token.words if token.text else 1


def _blocks(tokens: list[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the token range and whitespace-normalized text of each non-empty block."""
    boundaries = [i for i, token in enumerate(tokens) if token.ends_block]
    for start, stop in pairwise([-1, *boundaries, len(tokens)]):
        if text := " ".join(
            "".join(token.text for token in tokens[start + 1 : stop]).split()
        ):
            yield start + 1, stop, text


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the first `[start, stop)` range with the maximum sum, or an empty range if no sum is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, stop
        elif current_sum > best_sum:
            best_sum, best_range = current_sum, (start, stop)
    return best_range


def _score_tokens(tokens: list[Token], weights: Mapping[str, float]) -> Iterator[float]:
    return (weights[token.kind] * _get_token_count(token) for token in tokens)


def _extract_page_text(page: str, weights: Mapping[str, float]) -> str:
    tokens = tokenize_html(page)
    start, stop = find_max_subarray(_score_tokens(tokens, weights))
    return "\n".join(
        text
        for block_start, block_stop, text in _blocks(tokens)
        if block_start < stop and start < block_stop
    )


def _find_labelled_region(tokens: list[Token], label: str) -> range:
    """Return the token range whose blocks best match the lines of the label."""
    blocks = list(_blocks(tokens))
    label_lines = set(label.split("\n"))
    start, stop = find_max_subarray(
        len(text) * (1 if text in label_lines else -1) for *_, text in blocks
    )
    return range(blocks[start][0], blocks[stop - 1][1]) if stop else range(0)


def _aggregate_page_counts(
    labelled_df: DataFrame,
    count_fn: Callable[[list[Token], range], Iterable[tuple[str, int]]],
) -> Counter:
    """Sum by name the counts that `count_fn` yields for each page's tokens and labelled region.

    The totals are collected to the driver, so there should be few distinct names.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for page, label in zip(batch["html"], batch["text"]):
                tokens = tokenize_html(page.as_py())
                for name, count in count_fn(
                    tokens, _find_labelled_region(tokens, label.as_py())
                ):
                    totals[name] += count
        if totals:
            yield pa.record_batch(
                {"name": list(totals), "amount": list(totals.values())}
            )

    pages_df = labelled_df.select(
        *[make_valid_utf8(null_to_empty(name)).alias(name) for name in ("html", "text")]
    )
    return Counter(
        dict(
            pages_df.mapInArrow(count_partition, "name string, amount long")
            .groupBy("name")
            .sum()
            .collect()
        )
    )


def _compute_article_shares(labelled_df: DataFrame) -> dict[str, float]:
    """Compute each token kind's in-article share, smoothing rare kinds towards their zone's share."""

    def count_occurrences(
        tokens: list[Token], region: range
    ) -> Iterator[tuple[str, int]]:
        return (
            (f"{token.kind} {i in region}", _get_token_count(token))
            for i, token in enumerate(tokens)
        )

    counts = _aggregate_page_counts(labelled_df, count_occurrences)

    def estimate_share(kinds: list[str], prior: float) -> float:
        inside_count, outside_count = (
            sum(counts[f"{kind} {in_article}"] for kind in kinds)
            for in_article in (True, False)
        )
        return (inside_count + prior) / (inside_count + outside_count + 1)

    kinds_by_zone = [
        [f"{base_kind} {zone}" for base_kind in BASE_TOKEN_KINDS] for zone in ZONES
    ]
    return {
        kind: estimate_share([kind], estimate_share(kinds, 0.5))
        for kinds in kinds_by_zone
        for kind in kinds
    }


def fit_token_weights(labelled_df: DataFrame) -> dict[str, float]:
    """Fit weights for the few dozen token kinds from `html` and ground-truth `text` (one block per line).

    All labelled pages are used, and nulls are treated as empty strings.
    """
    shares = _compute_article_shares(labelled_df)
    candidates = {
        str(factor): {
            kind: share if "word" in kind else factor * math.log(share)
            for kind, share in shares.items()
        }
        for factor in _TAG_FACTORS
    }

    def count_word_errors(
        tokens: list[Token], region: range
    ) -> Iterator[tuple[str, int]]:
        for factor, weights in candidates.items():
            predicted_region = range(*find_max_subarray(_score_tokens(tokens, weights)))
            yield factor, sum(
                tokens[i].words for i in set(predicted_region) ^ set(region)
            )

    return candidates[
        min(
            candidates,
            key=_aggregate_page_counts(labelled_df, count_word_errors).__getitem__,
        )
    ]


def extract_main_text(pages_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Extract the article from each full `html` page into `text`, one block per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Unclosed and unmatched tags are tolerated, and
    ties between regions resolve to the first. An existing `text` column is overwritten; all other
    columns and duplicate rows are preserved.
    """

    @arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_page_text(page.as_py(), weights) for page in pages), pa.string()
        )

    return pages_df.withColumn(
        "text", extract_text_udf(make_valid_utf8(null_to_empty("html")))
    )
