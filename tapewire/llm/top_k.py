"""Exact top-k search by inner product, as a Voronoi nearest-neighbour join.

Queries and candidates are assigned to their nearest pivot. Bounded-size per-cell statistics give
each group of query cells a search radius, and a candidate is replicated only to the groups whose
radius covers it. Both sides of a group are split into blocks to spread skewed cells across tasks.
Each block computes a local top-k, and the results are merged.

Pruning depends on the data: clustered vectors are replicated to about one group each, and
unclustered vectors to all of them. The result is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tapewire.llm import voronoi
from tapewire.llm.arrays import lengths_to_offsets
from tapewire.operators.ordered import array_literal, top_n_per_group
from tapewire.runtime import checkpoint_to_shared_dir

# Maximum squared norms for which inner products are exact in a long and a double, respectively.
_LONG_RANGE, _DOUBLE_RANGE = 2.0**62, 2.0**52
_MIN_GROUPS = 4
# Each side is replicated once per block of the other, so use the largest size a task handles comfortably.
_BLOCK_BYTES = 16 * 2**20
_SCORES_PER_BATCH = 2**20
_MATCH_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null where x is null, non-finite or too large."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _LONG_RANGE, floor(scaled))

    return transform(vector, quantize)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _select_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return vectors.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        coalesce(is_query, lit(False)).alias("is_query"),
        squared_norm.alias("squared_norm"),
    ).where(col("squared_norm") <= _LONG_RANGE)


class _VectorSpace:
    """The maximum dimension and norm of the input vectors, and pivots sampled from them."""

    def __init__(self, df: DataFrame, pivots: int) -> None:
        width, max_squared_norm = df.agg(
            F.max(size("vector")), F.max("squared_norm")
        ).first()
        self.width = width or 0
        self.radius = math.sqrt(max_squared_norm or 0)
        sample_table = (
            df.orderBy(xxhash64("vec_id", "vector"))
            .limit(pivots)
            .select("vector")
            .toArrow()
        )
        sample = _to_matrix(sample_table["vector"].combine_chunks(), self.width)
        self.pivots = voronoi.augment_candidates(sample, self.radius)

    @property
    def row_bytes(self) -> int:
        """Size of a block row in bytes: one long per vector component, plus five metadata columns."""
        return 8 * (self.width + 5)

    def to_pivots(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        matrix = _to_matrix(vectors, self.width)
        if as_queries:
            return voronoi.pairwise_distances(
                voronoi.augment_queries(matrix), self.pivots
            )
        return voronoi.pairwise_distances(
            voronoi.augment_candidates(matrix, self.radius), self.pivots
        )

    def in_cells(self, df: DataFrame, as_queries: bool) -> DataFrame:
        """Add each row's nearest `pivot` and its `distance` from it."""

        @arrow_udf("struct<pivot: long, distance: double>")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = self.to_pivots(vectors, as_queries)
            columns = [distances.argmin(axis=1), distances.min(axis=1)]
            return pa.StructArray.from_arrays(columns, ["pivot", "distance"])

        return df.select("*", find_nearest_pivot("vector").alias("cell")).select(
            "row", "vec_id", "vector", "cell.*"
        )

    def routed(self, df: DataFrame, groups: list[voronoi.QueryGroup]) -> DataFrame:
        """Replicate each candidate to every `group` whose search radius covers it."""

        @arrow_udf("array<long>")
        def find_target_groups(vectors: pa.Array) -> pa.Array:
            distances = self.to_pivots(vectors, as_queries=False)
            in_range = np.zeros((len(vectors), len(groups)), bool)
            for group_id, group in enumerate(groups):
                in_range[:, group_id] = (distances[:, group.pivots] <= group.reach).any(
                    axis=1
                )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(in_range.sum(axis=1)), in_range.nonzero()[1]
            )

        return df.select(
            "row",
            "vec_id",
            "vector",
            explode(find_target_groups("vector")).alias("group"),
        )


def _top_k_in_block(
    queries: pa.Table, candidates: pa.Table, space: _VectorSpace, k: int
) -> Iterator[np.ndarray]:
    """Yield query indices, candidate indices and scores for each query's top `k` matches.

    Candidates must already be sorted in tie-break order.
    """
    exact_dtype = np.float64 if space.radius**2 <= _DOUBLE_RANGE else np.int64
    query_matrix = _to_matrix(queries["vector"].combine_chunks(), space.width).astype(
        exact_dtype
    )
    candidate_matrix = _to_matrix(
        candidates["vector"].combine_chunks(), space.width
    ).astype(exact_dtype)
    query_row_ids = queries["row"].to_numpy()
    candidate_row_ids = candidates["row"].to_numpy()
    kth = max(len(candidate_matrix) - k - 1, 0)
    batch_size = math.ceil(_SCORES_PER_BATCH / max(len(candidate_matrix), 1))
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, batch_size
    ):
        batch = slice(start, start + batch_size)
        scores = query_matrix[batch] @ candidate_matrix.T
        not_self = query_row_ids[batch, None] != candidate_row_ids
        cutoff = np.partition(scores, kth, axis=1)[:, kth, None]
        above = not_self & (scores > cutoff)
        tied = not_self & (scores == cutoff)
        remaining_slots = k - above.sum(axis=1, keepdims=True)
        rows, columns = (
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        ).nonzero()
        yield np.array([start + rows, columns, scores[rows, columns].astype(np.int64)])


def _lookup_by_index(values: list[int | None], index_col: str) -> Column:
    return get(array_literal(values, "array<long>"), col(index_col).cast("int"))


def _plan_query_groups(
    queries: DataFrame,
    candidates: DataFrame,
    space: _VectorSpace,
    k: int,
    block_rows: int,
) -> list:
    """Group query cells using bounded-size per-cell statistics from both sides of the join."""
    cell_stats = queries.groupBy("pivot").agg(count("*"), F.max("distance"))
    cells = [voronoi.QueryCell(*cell) for cell in cell_stats.collect()]
    # Take k + 1 because the nearest candidates may include the query itself.
    closest = top_n_per_group(candidates, ["pivot"], ["distance"], k + 1, "nth").select(
        "pivot", "distance"
    )
    group_size = min(block_rows, sum(cell.queries for cell in cells) // _MIN_GROUPS)
    return voronoi.plan_groups(
        space.pivots, cells, np.array(closest.collect()), k + 1, group_size
    )


def _replicate_to_blocks(
    df: DataFrame,
    block_col: str,
    other_block_col: str,
    block_counts: dict[str, list[int]],
) -> GroupedData:
    """Hash each row to one block on its side of the join and replicate it to every block on the other."""
    block_id = pmod(xxhash64("row"), _lookup_by_index(block_counts[block_col], "group"))
    other_block_ids = explode(
        sequence(lit(0), _lookup_by_index(block_counts[other_block_col], "group") - 1)
    )
    projected = df.select("row", "vec_id", "vector", "group")
    return (
        projected.withColumn(block_col, block_id)
        .withColumn(other_block_col, other_block_ids)
        .groupBy("group", *block_counts)
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, space: _VectorSpace, k: int
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    match_batches = [
        np.empty((3, 0), np.int64),
        *_top_k_in_block(queries, candidates, space, k),
    ]
    query_idx, candidate_idx, scores = np.concatenate(match_batches, axis=1)
    columns = [
        queries["row"].take(query_idx),
        queries["vec_id"].take(query_idx),
        candidates["vec_id"].take(candidate_idx),
    ]
    return pa.table([*columns, scores], ["query_row", "query_id", "vec_id", "score"])


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    pivots: int = 256,
    block_rows: int | None = None,
) -> DataFrame:
    """For each row matching `is_query`, find up to `k` other rows with the highest inner product.

    `vectors` must have `vec_id` and an integer `vector`; other columns are used only by `is_query`.
    Returns `query_id, rank, vec_id, score`. Ties are broken by ascending id, nulls last. A row is
    excluded if its vector is null, contains a null, or is so large that a product could overflow a
    long. Shorter vectors are zero-padded. Duplicate rows are treated as separate queries and
    candidates. The result is empty if there are no queries. `pivots` and `block_rows` affect only
    performance; by default a block holds as many rows as fit in 16 MiB.
    """
    valid_vectors = checkpoint_to_shared_dir(_select_valid_vectors(vectors, is_query))
    space = _VectorSpace(valid_vectors, pivots)
    block_rows = block_rows or math.ceil(_BLOCK_BYTES / space.row_bytes)
    queries = space.in_cells(valid_vectors.where("is_query"), as_queries=True)
    groups = _plan_query_groups(
        queries, space.in_cells(valid_vectors, as_queries=False), space, k, block_rows
    )
    group_by_pivot = {
        pivot: group_id
        for group_id, group in enumerate(groups)
        for pivot in group.pivots
    }
    queries = queries.withColumn(
        "group", _lookup_by_index([*map(group_by_pivot.get, range(pivots))], "pivot")
    )
    candidates = space.routed(valid_vectors, groups)

    candidate_counts = dict(candidates.groupBy("group").count().collect())
    block_counts = {
        "query_block": [max(group.queries // block_rows, 1) for group in groups],
        "candidate_block": [
            math.ceil(candidate_counts[group_id] / block_rows)
            for group_id in range(len(groups))
        ],
    }
    matches = (
        _replicate_to_blocks(queries, "query_block", "candidate_block", block_counts)
        .cogroup(
            _replicate_to_blocks(
                candidates, "candidate_block", "query_block", block_counts
            )
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, space, k
            ),
            _MATCH_SCHEMA,
        )
    )
    rank_order = [desc("score"), asc_nulls_last("vec_id")]
    ranked = top_n_per_group(matches, ["query_row"], rank_order, k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
