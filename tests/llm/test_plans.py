"""Tests for physical plans, with auto-broadcast disabled so small tables are planned like large ones."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tapewire.llm.skew import skew_aware_join
from tapewire.llm.substring_dedup import remove_duplicate_substrings
from tapewire.runtime import overridden
from tests.llm.corpus import documents, get_physical_plan, generate_text

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_join_with_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "group", greatest("id", lit(25_000))
    )
    with overridden(spark, NO_BROADCAST_CONF):
        joined = skew_aware_join(skewed_df, skewed_df.groupBy("group").count(), "group")
        assert "skew=true" in get_final_plan(
            joined.groupBy("group", col("id") % 9).sum("count")
        )


def test_substring_dedup_shuffles_texts_once(spark, tmp_path):
    documents(spark, [generate_text(1, 200)] * 2).write.parquet(str(tmp_path / "docs"))
    with overridden(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(
            remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "docs")))
        )
    assert len(re.findall(r"- Exchange hashpartitioning\(coalesce\(unhex", plan)) == 1
