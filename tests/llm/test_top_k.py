"""Test top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tapewire.llm import voronoi
from tapewire.llm.top_k import quantize_vector, top_k
from tests.llm.corpus import create_df, with_clashing_columns

pytestmark = pytest.mark.concurrent

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], query_modulus: int, k: int) -> list[tuple]:
    results = []
    for i, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % query_modulus == 0:
            candidates = rows[:i] + rows[i + 1 :]
            scored = [
                (vec_id, sum(a * b for a, b in zip(query, vector)))
                for vec_id, vector in candidates
            ]
            scored.sort(
                key=lambda match: (
                    -match[1],
                    math.inf if match[0] is None else match[0],
                )
            )
            results += [
                (query_id, rank, *match) for rank, match in enumerate(scored[:k], 1)
            ]
    return sorted(results, key=repr)


def collect_top_k(vectors_df, query_modulus: int, k: int, **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            top_k(
                vectors_df, col("vec_id") % query_modulus == 0, k, **options
            ).collect(),
        ),
        key=repr,
    )


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 1000 * np.eye(8, dtype=int)[rng.integers(8, size=count)] + rng.integers(
        -20, 20, (count, 8)
    )


@pytest.mark.parametrize(
    "matrix",
    [
        generate_clustered_vectors(600),
        np.random.default_rng(1).integers(-99, 99, (400, 6)) * np.arange(400)[:, None],
        np.random.default_rng(2).integers(-1, 2, (300, 3)),
        np.random.default_rng(3).integers(-3, 3, (100, 2)) + 2**30,
    ],
    ids=["clusters", "unequal norms", "ties", "beyond doubles"],
)
def test_blocking_and_pruning_match_brute_force(spark, matrix):
    rows = list(enumerate(matrix.tolist()))
    assert collect_top_k(
        create_df(spark, SCHEMA, rows), 5, 4, pivots=24, block_rows=16
    ) == brute_force_top_k(rows, 5, 4)


def test_group_search_radius_prunes_distant_clusters():
    vectors = generate_clustered_vectors(800)
    points = voronoi.augment_candidates(vectors, np.linalg.norm(vectors, axis=1).max())
    candidate_distances = voronoi.pairwise_distances(points, points[:40])
    query_distances = voronoi.pairwise_distances(
        voronoi.augment_queries(vectors[:1]), points[:40]
    )
    cell = voronoi.QueryCell(query_distances.argmin(), 1, query_distances.min())
    nearest_pivots = np.column_stack(
        [candidate_distances.argmin(axis=1), candidate_distances.min(axis=1)]
    )
    (group,) = voronoi.plan_groups(points[:40], [cell], nearest_pivots, 11, 1)
    assert 11 <= (candidate_distances[:, group.pivots] <= group.reach).sum() < 800 / 6


def test_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [3, 1]),
        (0, [3, 1]),
        (None, [3, 1]),
        (2, [0, 0]),
        (3, [-4]),
        (4, []),
        (-6, [1, 2, 3]),
    ]
    invalid_rows = [(8, None), (10, [1, None]), (12, [2**62, 1])]
    vectors_df = with_clashing_columns(
        create_df(spark, SCHEMA, valid_rows + invalid_rows)
    )
    assert collect_top_k(vectors_df, 2, 10) == brute_force_top_k(valid_rows, 2, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])], [(1, [1, 2]), (3, [2, 1])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert collect_top_k(create_df(spark, SCHEMA, rows), 2, 10) == []


def test_quantization_rounds_down_and_returns_null_for_invalid_values(spark):
    df = create_df(
        spark, "v array<float>", [([0.5, -0.0001, math.nan, math.inf, None, 1e30],)]
    )
    assert df.select(quantize_vector("v", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]
