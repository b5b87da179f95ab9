"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ta ri mo ne sul ka vin do le pra is un ber go ath mi or ze".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003em\x1cfile\x85next\u2028line",
    "İstanbul STRASSE ß ÄÖ e\u0301 😀👩\u200d👩\u200d👧 日本語 \0 nul",
    "12345 ... !!!",
]

# Column names that the operators use internally.
CLASHING_NAMES = """key row size count start stop kept shard group ids score host distance fingerprint
a.b""".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    table = pa.Table.from_pylist(
        [dict(zip(empty_table.column_names, row)) for row in rows], empty_table.schema
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    *,
    ids: Sequence[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    num_docs = len(texts)
    lengths = [text and len(text) or 0 for text in texts]
    rows = zip(
        ids or range(num_docs),
        texts,
        langs or ["xx"] * num_docs,
        sources or ["web"] * num_docs,
        lengths,
    )
    return create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        list(rows),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
