"""Tests for source mixing targets, quotas and sampling, checked against pure-Python calculations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tapewire.llm.mixing import CorpusMix, MixConfig, assign_cyclic_weights
from tapewire.llm.splitting_tree import hypergeometric_quantile, split_quotas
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

SMALL_BLOCKS = MixConfig(block_words=16, shard_words=700)


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        allocated = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        } or shares
        targets, remaining_budget = targets | allocated, remaining_budget - sum(
            allocated.values()
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in allocated
        }
    return {source: float(target) for source, target in targets.items()}


def assert_meets_targets(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row["size"], 2 * row["size"])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_hypergeometric_quantile_is_exact(spark):
    def compute_exact_quantile(
        population: int, successes: int, draws: int, probability: float
    ) -> int:
        outcome_counts = (
            math.comb(successes, n) * math.comb(population - successes, draws - n)
            for n in range(draws + 1)
        )
        threshold = Fraction(probability) * math.comb(population, draws)
        return next(
            n
            for n, cumulative in enumerate(accumulate(outcome_counts))
            if cumulative > threshold
        )

    distributions = [
        (0, 0, 0),
        (1, 1, 1),
        (10, 10, 4),
        (10, 0, 4),
        (10, 7, 6),
        (50, 1, 25),
        (4000, 1500, 2000),
    ]
    cases = [
        (*params, probability)
        for params in distributions
        for probability in (1e-9, 0.13, 0.49, 0.77, 0.999999)
    ]
    df = create_df(spark, "total long, marked long, drawn long, chance double", cases)
    quantiles = df.select(hypergeometric_quantile(*map(col, df.columns)))
    assert [row[0] for row in quantiles.collect()] == [
        compute_exact_quantile(*case) for case in cases
    ]


@pytest.mark.parametrize(
    ("shards", "streams_per_tree", "trees"), [(1, 9, 1), (7, 9, 1), (70, 2, 3)]
)
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    spark, shards, streams_per_tree, trees
):
    quotas = {"hot": 50_000, "warm": 20_003, "rare": 3, "none": 0}
    quotas_df = create_df(spark, "stream string, quota long", list(quotas.items()))
    blocks_by_stream = defaultdict(list)
    shard_sizes = Counter()
    for shard, stream, first_block, count in split_quotas(
        quotas_df, shards, 0, streams_per_tree
    ).collect():
        blocks_by_stream[stream] += range(first_block, first_block + count)
        shard_sizes[shard] += count
        assert abs(count - quotas[stream] / shards) < 3 + 4 * math.sqrt(
            quotas[stream] / shards
        )
    assert all(
        sorted(blocks_by_stream[stream]) == list(range(quota))
        for stream, quota in quotas.items()
    )
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= trees
    )


def test_meets_targets_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 3_000),
        *[generate_text(n, 5 + n % 30) for n in range(300)],
    ]
    source_names = ["hot", "hot", "hot", "Z", "", None, "\uffff", "😀"]
    sources = ["wordless"] * 3 + [
        source_names[n % 8] if n % 50 else "tiny" for n in range(len(texts) - 3)
    ]
    docs = documents(spark, texts, sources=sources)
    baseline, repartitioned = (
        collect_sorted(
            CorpusMix(df, assign_cyclic_weights(df, (5, 2, 1)), SMALL_BLOCKS).accounts()
        )
        for df in (docs, docs.repartition(7))
    )
    assert [row["size"] for row in baseline] == [
        len(split_words(text)) for text in texts
    ]
    assert_meets_targets(baseline)
    assert baseline == repartitioned


def test_shards_match_allocations_and_are_shuffled(spark):
    ids = [*range(200), *[200] * 60, None]
    docs = documents(
        spark,
        [generate_text(n, 10) for n in ids],
        ids=ids,
        sources=["ab"[(n or 0) % 2] for n in ids],
    )
    docs = with_clashing_columns(docs)
    mix = CorpusMix(docs, assign_cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCKS)
    allocations = mix.accounts().collect()
    mixed_docs = mix.documents()
    assert len(allocations) == len(ids) and mixed_docs.columns == docs.columns
    assert_meets_targets(allocations)
    sharded_rows = mixed_docs.select("doc_id", spark_partition_id(), "source").collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(
        (row.doc_id, shard) for row in allocations for shard in row.shards
    )
    assert (
        sum(a.source != b.source for a, b in zip(sharded_rows, sharded_rows[1:]))
        > len(sharded_rows) / 5
    )


def test_excludes_unweighted_sources(spark):
    docs = documents(spark, ["a b c"] * 3, sources=["listed", "unlisted", "void"])
    weights = create_df(
        spark,
        "source string, weight double",
        [("listed", 1.0), ("void", None), ("absent", 9.0)],
    )
    assert [
        row.taken for row in collect_sorted(CorpusMix(docs, weights).accounts())
    ] == [6, 0, 0]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert CorpusMix(docs, assign_cyclic_weights(docs, (1,))).accounts().collect() == []
