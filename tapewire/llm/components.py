"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, so adjacency lists are never materialized, and neither step
increases the edge count. The number of iterations grows with the log of a component's size, not
with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tapewire.llm.skew import skew_aware_join
from tapewire.runtime import checkpoint_to_shared_dir


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return skew_aware_join(edges_df, min_neighbours_df, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_aware_join(edges_df, _get_min_neighbours(edges_df), "high")
        .select(source_node, "least")
        .toDF("high", "low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.where("is_high = 1 AND degree > 1").isEmpty()


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, its component's minimum node. Edges must have `high` > `low`."""
    edges_df = checkpoint_to_shared_dir(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_to_shared_dir(
            _small_star(_large_star(edges_df)).distinct()
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))
