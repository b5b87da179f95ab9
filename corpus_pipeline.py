"""Pipeline that converts raw documents into shuffled shards of token ids.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Every stage except the last preserves its input columns. Each stage's output is written as Parquet
to the shared directory and read back, so losing an executor recomputes at most part of one stage.

All stages process texts of any length without truncation, pass extra columns through, and return
an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tapewire import build_session
from tapewire.llm import bpe, mixing, quality, secret_scan, simhash
from tapewire.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary, read_table
from tapewire.runtime import new_scratch_path


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    Null and empty texts are dropped as too short. A null `lang` or `source` is treated as a regular
    value, and duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id (nulls last) in each group.

    Null and empty texts count as duplicates of each other. One row is kept among identical or tied rows.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document's text.

    All rows are kept, including duplicates. `n_chars` is recomputed, and is null for null text.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each source's target weight, and shuffle them into shards.

    Null and empty texts are never sampled. A null source is treated as a distinct source, and
    duplicate rows as separate documents.
    """
    return mixing.CorpusMix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token `ids`, add `n_tokens`, and replace `text` with the decoded tokens.

    Null and empty texts have no tokens and decode to an empty string. All rows are kept, including
    duplicates. Existing columns named `ids`, `decoded` or `n_tokens` are overwritten.
    """
    encoded = bpe.encode(
        docs, load_default_vocabulary(), round_trip=True
    ).withColumnRenamed("decoded", "text")
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and encode a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
