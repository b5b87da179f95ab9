"""Mix sources by target weight into shards that approximate a global shuffle.

Each source is a stream of documents in seeded random order, repeated as needed to reach its target
and split into blocks of equal word count. A document is assigned, unsplit, to the block containing
its midpoint. A splitting tree gives every shard an exact quota of each source's blocks. Shards
receive disjoint ranges of the permuted blocks and are then shuffled locally.

Assignments are computed on narrow rows from content hashes, using built-in SQL functions, so they
are deterministic across partitionings and retries. No source is ever shuffled to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from tapewire.llm.columns import words
from tapewire.llm.row_keys import deduplicate_with_row_key, row_key, unwrap_rows
from tapewire.llm.splitting_tree import split_quotas
from tapewire.operators.ordered import SLICE_COLUMN, with_running_aggregates
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_PRIME = 2**63 - 25
_ROWS_PER_SLICE = 1_000_000
_MIN_SLICES = 1024
_MIN_SHARDS = 8


@dataclass(frozen=True)
class MixConfig:
    # Target size of the mix as a multiple of the corpus size.
    budget: float = 1.5
    # Maximum number of times a document can be sampled.
    most_epochs: int = 2
    block_words: int = 2048
    shard_words: int = 8_000_000
    seed: int = 0


def _source_join_key() -> Column:
    """Build a non-null join key from `source`."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("stream")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning `weights` round-robin to sources sorted by code point, nulls last."""
    sources = (
        docs.select("source").distinct().repartitionByRange(asc_nulls_last("source"))
    )
    sliced = checkpoint_to_shared_dir(
        sources.withColumns(
            {"last": isnull("source"), SLICE_COLUMN: spark_partition_id()}
        )
    )
    indexed = with_running_aggregates(
        sliced,
        [],
        ["last", "source"],
        {"place": (F.sum, lit(1))},
        include_current=False,
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return indexed.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by `weight`, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(config.most_epochs)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(col("weight") * scale, cap))
        scale = next_scale


class CorpusMix:
    """A mix of `docs` (`doc_id`, `text`, `source`) sampled according to per-source `weights`.

    Sizes are word counts. A source's sampled size differs from its target by at most half its largest
    document. A null source is treated as its own source, missing weights default to 0, and duplicate
    weights are summed. Null texts and texts with no words have size 0 and are never sampled. Texts are
    never truncated, duplicate rows count as separate documents, and empty input gives empty output.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ) -> None:
        self._docs, self._recipe = docs, config
        size = F.size(words("text")).cast("long").alias("size")
        doc_sizes = docs.select(
            row_key(docs).alias("key"), "doc_id", "source", _source_join_key(), size
        )
        doc_sizes = checkpoint_to_shared_dir(
            doc_sizes.withColumn(SLICE_COLUMN, spark_partition_id())
        )
        # Number duplicates to make every row unique, without shuffling them to the same partition.
        rows = with_running_aggregates(
            doc_sizes, ["key"], ["key"], {"copy": (F.sum, lit(1))}
        )

        totals = doc_sizes.groupBy("stream").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weight = greatest("weight", lit(0.0))
        sources = totals.join(source_weights, "stream", "left").withColumn(
            "weight", weight
        )
        self._sources = _allocate_budget(checkpoint_to_shared_dir(sources), config)
        self._rows = checkpoint_to_shared_dir(self._in_stream_order(rows))

    def _in_stream_order(self, df: DataFrame) -> DataFrame:
        """Add source statistics and `before`, each row's word offset in its source's shuffled stream."""
        shuffle_key = xxhash64("key", "copy", lit(self._recipe.seed))
        n_slices = greatest(floor(col("rows") / _ROWS_PER_SLICE), lit(_MIN_SLICES))
        df = df.join(broadcast_if_small(self._sources), "stream")
        df = df.withColumns(
            {"draw": shuffle_key, SLICE_COLUMN: pmod(shuffle_key, n_slices)}
        )
        order_by = ["draw", "key", "copy"]
        return with_running_aggregates(
            df, ["stream"], order_by, {"before": (F.sum, "size")}, include_current=False
        )

    @cached_property
    def shards(self) -> int:
        total_words = self._sources.agg(F.sum("target")).first()[0] or 0
        return max(math.ceil(total_words / self._recipe.shard_words), _MIN_SHARDS)

    def _blocks(self) -> DataFrame:
        """Assign each `block` of each `stream` to a `shard`."""
        seed = self._recipe.seed
        quota = ceil(col("target") / self._recipe.block_words)
        quotas = self._sources.select("stream", quota.alias("quota"))
        ranges = split_quotas(quotas, self.shards, seed).join(quotas, "stream")
        permuted_index = col("turn").cast("decimal(17)") * _PRIME + xxhash64(
            "stream", lit(seed)
        )
        # Repartition before exploding, since a few ranges expand into many blocks.
        return (
            ranges.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard", "stream"
            )
            .withColumn(
                "turn", explode(sequence("first", col("first") + col("count") - 1))
            )
            .select(
                "stream",
                pmod(permuted_index, "quota").cast("long").alias("block"),
                "shard",
            )
        )

    def _draws(self) -> DataFrame:
        """Return one row per sampled occurrence of a document, with its `shard` and sort key, `order`."""
        epoch = explode(sequence(lit(0), lit(self._recipe.most_epochs - 1)))
        midpoint = col("epoch") * col("source_size") + col("before") + col("size") / 2
        return (
            self._rows.withColumn("epoch", epoch)
            .where((col("size") > 0) & (midpoint < col("target")))
            .withColumn("block", floor(midpoint / self._recipe.block_words))
            .join(self._blocks().hint("shuffle_hash"), ["stream", "block"])
            .select("key", "copy", "shard", xxhash64("draw", "epoch").alias("order"))
        )

    def accounts(self) -> DataFrame:
        """Return `doc_id, source, size, source_size, target`, `taken` (sampled words) and `shards` per input row."""
        assignments = (
            self._draws()
            .groupBy("key", "copy")
            .agg(sort_array(collect_list("shard")).alias("shards"))
        )
        shards = coalesce("shards", array())
        sampled_words = (col("size") * F.size(shards)).alias("taken")
        return self._rows.join(assignments, ["key", "copy"], "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words,
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the full input row for each sampled occurrence, with one shuffled shard per partition."""
        sampled = deduplicate_with_row_key(self._docs).join(self._draws(), "key")
        sharded = sampled.repartitionById(
            self.shards, col("shard")
        ).sortWithinPartitions("order")
        return unwrap_rows(sharded)
