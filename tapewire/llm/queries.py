"""Predefined reports, each applying one operator to a full table from a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tapewire.llm import (
    bpe,
    html_text,
    language_id,
    mixing,
    quality,
    secret_scan,
    simhash,
    url_filter,
)
from tapewire.llm.substring_dedup import remove_duplicate_substrings
from tapewire.llm.top_k import quantize_vector, top_k
from tapewire.sources import files

SOURCE_WEIGHTS = (5, 2, 1)

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is small and has too few files to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    file_sizes = files.data_file_sizes(spark, path)
    needs_repartition = sum(file_sizes) <= _ROW_GROUP_BYTES and parallelism / 2 >= len(
        file_sizes
    ) == len(df.inputFiles())
    return df.repartition(parallelism) if needs_repartition else df


def load_default_vocabulary() -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from `TOKENIZER_DIR`."""
    return bpe.Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def get_url_verdicts(
    pages: DataFrame, labelled_urls: DataFrame, rules: list[url_filter.UrlRule]
) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule unless the model decided."""
    classified = url_filter.classify_urls(
        pages, url_filter.fit_url_model(labelled_urls), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def extract_page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = html_text.extract_main_text(
        pages, html_text.fit_token_weights(labelled_pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, vocabulary: bpe.Vocabulary | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        docs, vocabulary or load_default_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    mix_stats = mixing.CorpusMix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).accounts()
    shards = concat_ws(",", col("shards").cast("array<string>")).alias("shards")
    return mix_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def get_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the pattern matches."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["stop"]),
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        _sha256(format_spans(filter_by_kind(*pattern_kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def get_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.fit_language_model(docs.where("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 400
) -> DataFrame:
    """Return how many bytes substring deduplication removes from each document, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_substrings(docs, window).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Search all embeddings for the top `k` matches of each one whose id is a multiple of `query_stride`."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize_vector("embedding", 1024)
    )
    return top_k(vectors, col("vec_id") % query_stride == 0, k)
