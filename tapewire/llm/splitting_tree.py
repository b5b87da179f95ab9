"""Allocate block quotas to shards, simulating a global shuffle using only counts.

Each tree node holds a range of shards and a block count per source. The lower half of the range
receives its exact share of the blocks, sampled without replacement, so its per-source counts follow
the multivariate hypergeometric distribution. This is sampled with one univariate draw per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from tapewire.llm.columns import let, struct

# Sampling ignores outcomes more than this many standard deviations, plus a fixed margin, from the
# mean. Their combined probability is below double precision.
_TAIL_CUTOFF = 12
_LEVELS_PER_SHUFFLE = 6


def seeded_uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seeds."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def hypergeometric_quantile(
    total: Column, successes: Column, draws: Column, probability: Column
) -> Column:
    """Return the quantile at `probability` of the number of `successes` seen in `draws` from `total` items."""
    mean = successes.cast("double") * draws / greatest(total, lit(1))
    max_deviation = _TAIL_CUTOFF * (
        sqrt(mean * (1 - successes / total) * (1 - draws / total)) + 2
    )
    min_outcome = greatest(
        lit(0), successes + draws - total, floor(mean - max_deviation)
    )
    max_outcome = least(successes, draws, ceil(mean + max_deviation))

    def accumulate_weights(outcomes: Column, threshold: Column) -> Column:
        """Sum the outcome weights and count the outcomes whose cumulative weight is at most `threshold`.

        Each weight is derived from the previous one. Weights and sums are stored in log space.
        """

        def add_outcome(state: Column, outcome: Column) -> Column:
            log_weight = state["weight"]
            log_sum = state["sum"]
            new_log_sum = greatest(log_weight, log_sum) + log1p(
                exp(-F.abs(log_weight - log_sum))
            )
            remaining_failures = total - successes - draws + outcome
            pmf_ratio = (
                (successes - outcome)
                / (outcome + 1)
                * (draws - outcome)
                / (remaining_failures + 1)
            )
            num_within_threshold = state["passed"] + (new_log_sum <= threshold).cast(
                "int"
            )
            return struct(
                weight=log_weight + log(pmf_ratio),
                sum=new_log_sum,
                passed=num_within_threshold,
            )

        initial_state = struct(weight=lit(0.0), sum=lit(float("-inf")), passed=lit(0))
        return aggregate(outcomes, initial_state, add_outcome)

    def find_quantile(outcomes: Column) -> Column:
        threshold = accumulate_weights(outcomes, lit(0.0))["sum"] + log(
            greatest(probability, lit(1e-300))
        )
        return least(
            outcomes[0]
            + let(
                threshold, lambda value: accumulate_weights(outcomes, value)["passed"]
            ),
            max_outcome,
        )

    return when(
        total > 0, let(sequence(min_outcome, max_outcome), find_quantile)
    ).otherwise(0)


def _split_node(seed: int) -> Column:
    """Return the two children of the node defined by the `shard`, `shards`, `blocks` and `quotas` columns."""
    first_shard, num_shards, num_blocks, quotas = map(
        col, ("shard", "shards", "blocks", "quotas")
    )
    lower_shards = expr("shards div 2")
    lower_blocks = expr(
        "blocks div shards * (shards div 2) + blocks % shards * (shards div 2) div shards"
    )

    def sample_quota(state: Column, quota: Column) -> Column:
        def update_state(lower_count: Column) -> Column:
            lower_counts = array_append(state["taken"], lower_count)
            return struct(
                total=state["total"] - quota["count"],
                wanted=state["wanted"] - lower_count,
                taken=lower_counts,
            )

        probability = seeded_uniform(
            lit(seed), quota["stream"], first_shard, num_shards
        )
        return let(
            hypergeometric_quantile(
                state["total"], quota["count"], state["wanted"], probability
            ),
            update_state,
        )

    def build_lower_quota(quota: Column, lower_count: Column) -> Column:
        return quota.withField("count", lower_count)

    def build_upper_quota(quota: Column, lower_count: Column) -> Column:
        return struct(
            stream=quota["stream"],
            first=quota["first"] + lower_count,
            count=quota["count"] - lower_count,
        )

    def build_children(lower_counts: Column) -> Column:
        child_quotas = (
            zip_with(quotas, lower_counts, builder)
            for builder in (build_lower_quota, build_upper_quota)
        )
        lower_quotas, upper_quotas = (
            F.filter(half, lambda quota: quota["count"] > 0) for half in child_quotas
        )
        upper_sizes = {
            "shards": num_shards - lower_shards,
            "blocks": num_blocks - lower_blocks,
        }
        return array(
            struct(
                shard=first_shard,
                shards=lower_shards,
                blocks=lower_blocks,
                quotas=lower_quotas,
            ),
            struct(
                shard=first_shard + lower_shards, **upper_sizes, quotas=upper_quotas
            ),
        )

    initial_state = struct(
        total=num_blocks, wanted=lower_blocks, taken=array().cast("array<long>")
    )
    return let(aggregate(quotas, initial_state, sample_quota)["taken"], build_children)


def split_quotas(
    quotas: DataFrame, num_shards: int, seed: int, streams_per_tree: int = 1024
) -> DataFrame:
    """Split each `stream`'s `quota` into disjoint ranges: `shard, stream, first, count`.

    Counts sum exactly to the quotas. Streams are hashed into trees of about `streams_per_tree`
    streams to bound node size. Within a tree, shard sizes differ by at most one block.
    """
    num_trees = quotas.count() // streams_per_tree + 1
    quota = struct(stream=col("stream"), first=lit(0).cast("long"), count=col("quota"))
    nodes = (
        quotas.groupBy(pmod(xxhash64("stream"), lit(num_trees)))
        .agg(
            F.sum("quota").alias("blocks"),
            sort_array(collect_list(quota)).alias("quotas"),
        )
        .withColumns(
            {"shard": lit(0).cast("long"), "shards": lit(num_shards).cast("long")}
        )
    )
    children = inline(_split_node(seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).where("blocks > 0")
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select(col("shard").cast("int"), inline("quotas")).where("count > 0")
