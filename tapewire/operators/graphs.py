"""Iterative graph algorithms, checkpointed to truncate lineage and preserve intermediate results."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tapewire.runtime import checkpoint_to_shared_dir

_CHECKPOINT_INTERVAL = 8


def _checkpoint_and_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, object]:
    df = checkpoint_to_shared_dir(df)
    return df, df.agg(agg_expr).first()[0]


def find_roots(forest: DataFrame) -> DataFrame:
    """Map every `node` to the root of its tree. A root is its own `parent`.

    Uses pointer jumping: each iteration replaces the parent with the grandparent, so it takes
    O(log depth) iterations.
    """
    changed = True
    while changed:
        grandparents = forest.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        updated = forest.join(grandparents, "parent").select(
            "node",
            (col("grandparent") != col("parent")).alias("moved"),
            col("grandparent").alias("parent"),
        )
        forest, changed = _checkpoint_and_aggregate(updated, bool_or("moved"))
    return forest.select("node", col("parent").alias("root"))


def find_reachable_nodes(edges: DataFrame, max_path_nodes: int) -> DataFrame:
    """Return nodes reachable via `next` from `reached` nodes, for paths of up to `max_path_nodes` nodes.

    Uses pointer jumping: each iteration marks the successors of reached nodes and then doubles
    every pointer's stride, so it takes O(log max_path_nodes) iterations.
    """
    node_updates = array(
        struct("node", col("beyond").alias("next"), "reached"),
        struct(col("next").alias("node"), lit(None).alias("next"), "reached"),
    )
    for _ in range((max_path_nodes - 1).bit_length()):
        edges = checkpoint_to_shared_dir(edges)
        successors = edges.select(
            col("node").alias("ahead"), col("next").alias("beyond")
        )
        # Terminal nodes join to themselves to avoid skew on a null join key.
        edges = (
            edges.join(successors, coalesce("next", "node") == col("ahead"))
            .select(inline(node_updates))
            .dropna(subset="node")
            .groupBy("node")
            .agg(F.max("next").alias("next"), F.max("reached").alias("reached"))
        )
    return edges.where("reached").select("node")


def _propagate_mass(masses: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Run one PageRank iteration, adding `mass_<step>`.

    Self-loops with a null `share` carry each node's previous mass columns forward.
    """
    previous_cols = [f"mass_{i}" for i in range(step)]
    incoming_mass = coalesce(F.sum(col("share") * col(previous_cols[-1])), lit(0.0))
    return (
        transitions.join(masses.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            *[
                F.max(when(isnull("share"), col(name))).alias(name)
                for name in previous_cols
            ],
            (1 + incoming_mass).alias(f"mass_{step}"),
        )
    )


def _extrapolate_mass(masses: DataFrame) -> tuple[Column, float]:
    """Return the best mass estimate from recent iterations and its relative residual.

    Reduced rank extrapolation weights the iterates to minimise the residual. The result is used
    only if it improves on the last iterate, so it never slows convergence.
    """
    iterates = [col(f"mass_{step}") for step in range(_CHECKPOINT_INTERVAL + 1)]
    deltas = [current - previous for previous, current in pairwise(iterates)]
    dot_products = (
        masses.agg(*[F.sum(a * b) for a in deltas for b in deltas]).fillna(0).first()
    )
    gram_matrix = np.reshape(dot_products, (len(deltas), -1))
    ridge = (1e-14 * gram_matrix.trace() or 1.0) * np.eye(len(deltas))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(deltas)))

    def weighted_average(columns: list[Column]) -> Column:
        return sum(
            weight * column
            for weight, column in zip((weights / weights.sum()).tolist(), columns)
        )

    residuals = [
        F.sum(F.abs(delta)) / F.sum(F.abs(iterates[-1]))
        for delta in (weighted_average(deltas), deltas[-1])
    ]
    rre_residual, last_residual = masses.agg(*residuals).fillna(0).first()
    return (
        (weighted_average(iterates[1:]), rre_residual)
        if rre_residual < last_residual
        else (iterates[-1], last_residual)
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute each distinct `node`'s weighted PageRank `score` from `source`, `target`, `weight` edges.

    Adding one unit of mass to every node and normalising at the end is equivalent to redistributing
    the score of dangling nodes. Each iteration is a join and an aggregation, so it scales to graphs
    of any size.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (col("weight") * damping / col("outgoing")).alias("share")
    weighted_edges = edges.join(out_weights, "source").select(
        "source", "target", transition_weight
    )
    transitions = checkpoint_to_shared_dir(
        weighted_edges.union(nodes.select("node", "node", lit(None)))
    )
    masses = transitions.where("share IS NULL").select(
        col("source").alias("node"), lit(1.0).alias("mass_0")
    )
    residual = math.inf
    while residual > tolerance:
        for step in range(1, _CHECKPOINT_INTERVAL + 1):
            masses = _propagate_mass(masses, transitions, step)
        masses = checkpoint_to_shared_dir(masses)
        estimate, residual = _extrapolate_mass(masses)
        masses = masses.select("node", estimate.alias("mass_0"))
    total_mass = masses.agg(F.sum("mass_0")).scalar()
    return masses.select("node", (col("mass_0") / total_mass).alias("score"))
