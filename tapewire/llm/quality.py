"""Filter low-quality documents using two fixed rules and outlier detection by language and source.

Each text is reduced once to a few counts, whose transformed ratios form a feature vector. A document
is an outlier if its Mahalanobis distance from its group's minimum covariance determinant estimate
exceeds a threshold. Texts are deduplicated before fitting, and the estimate is robust as long as
outliers make up less than 40% of a group's distinct texts. Only built-in SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    to_json,
    transform,
    xxhash64,
)

from tapewire.llm import mcd
from tapewire.llm.columns import WORD_PATTERN, let, null_to_empty, words
from tapewire.llm.row_keys import wrap_with_row_key, row_key, unwrap_rows
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    fewest_words: int = 50
    most_repeated_percent: int = 50
    # MCD support fraction. The default tolerates a third of a group being near-duplicates.
    support: float = 0.6
    # Fraction of documents that would be kept if their features were normally distributed.
    confidence: float = 0.99999
    # Minimum distinct texts per group. Smaller sources fall back to their language's estimate,
    # and smaller languages skip outlier detection.
    fewest_peers: int = 50


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""

    def build_indexed_ngram(_: Column, i: Column) -> Column:
        return concat_ws(
            " ", *[get(all_words, i + offset) for offset in range(_WINDOW_WORDS)], i
        )

    def find_duplicates(sorted_entries: Column) -> Column:
        def filter_adjacent_matches(ngrams: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: (get(ngrams, i) == get(ngrams, i - 1))
                | (get(ngrams, i) == get(ngrams, i + 1)),
            )

        return let(
            transform(
                sorted_entries, lambda entry: substring_index(entry, " ", _WINDOW_WORDS)
            ),
            filter_adjacent_matches,
        )

    def get_word_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return sequence(start, start + (_WINDOW_WORDS - 1))

    indexed_ngrams = sort_array(
        transform(
            F.slice(all_words, _WINDOW_WORDS, size(all_words)), build_indexed_ngram
        )
    )
    return size(
        array_distinct(
            flatten(transform(let(indexed_ngrams, find_duplicates), get_word_positions))
        )
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are zero for null.

    `word_chars` counts code points in words, `n_lines` lines containing a word, `n_dup_lines` those
    that duplicate an earlier line, and `n_repeat_words` words covered by repeated trigrams.
    """
    text = null_to_empty(text)

    def build_counts(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda all_words: let(
            nonblank_lines, lambda lines: build_counts(all_words, lines)
        ),
    )


def _build_features() -> list[Column]:
    """Build approximately normal ratio features, scaled so one unit is negligible variation in clean prose.

    Length is deliberately excluded: an unusually long document isn't necessarily low quality.
    """

    def arcsine_transform(numerator: str, denominator: str, smoothing: int) -> Column:
        return asin(sqrt(col(numerator) / (col(denominator) + smoothing)))

    return [
        log((col("word_chars") + 1) / (col("n_words") + 1)) / 0.08,
        arcsine_transform("n_symbols", "word_chars", 1) / 0.04,
        arcsine_transform("n_capitals", "word_chars", 1) / 0.06,
        arcsine_transform("n_dup_lines", "n_lines", 5) / 0.12,
        arcsine_transform("n_repeat_words", "n_words", 1) / 0.12,
    ]


def _with_quality_verdicts(
    docs: DataFrame, id_col: Column, rules: QualityRules
) -> DataFrame:
    group_keys = {
        "source_peers": xxhash64(to_json(array("lang", "source"))),
        "language_peers": xxhash64(to_json(array("lang"))),
    }
    doc_stats = docs.select(
        id_col,
        *[key.alias(name) for name, key in group_keys.items()],
        xxhash64("text").alias("content"),
        text_statistics("text").alias("counts"),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeated_percent * col(
        "n_words"
    )
    features = _build_features()
    df = checkpoint_to_shared_dir(
        doc_stats.select("*", "counts.*")
        .drop("counts")
        .withColumn(
            "base_failed", (col("n_words") < rules.fewest_words) | too_repetitive
        )
        .withColumn("point", array(*features))
    )
    group_members = df.where("NOT base_failed").withColumn(
        "group", explode(array(*group_keys))
    )
    points = checkpoint_to_shared_dir(
        group_members.select("group", "content", "point").distinct().drop("content")
    )
    estimates = mcd.fit_robust_estimates(
        points, len(features), rules.support, rules.fewest_peers
    )
    estimates = mcd.joinable(estimates, estimates.count())

    df = df.withColumn("distance", lit(None))
    for group_col in group_keys:
        df = (
            df.join(estimates.withColumnRenamed("group", group_col), group_col, "left")
            .withColumn(
                "distance",
                coalesce(
                    "distance", sqrt(mcd.squared_mahalanobis_distance(len(features)))
                ),
            )
            .drop(group_col, "centre", "precision")
        )
    is_inlier = (
        col("distance")
        <= mcd.chi_square_quantile(rules.confidence, len(features)) ** 0.5
    )
    should_keep = ~col("base_failed") & coalesce(is_inlier, lit(True))
    return df.drop("content", "point").withColumn("kept", should_keep)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics` counts, `base_failed`, robust `distance` and `kept` flag.

    Texts that are too short (including null and empty) or too repetitive fail the base rules and are
    excluded from fitting. A null `lang` or `source` is grouped like any other value. If a document's
    groups are too small, its distance is null and only the base rules apply. Texts are never
    truncated. Duplicate texts and rows each get an output row with the same verdict, but count once
    in their group's estimate. Other columns are ignored, and empty input gives empty output.
    """
    return _with_quality_verdicts(docs, col("doc_id"), rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    rejected_keys = checkpoint_to_shared_dir(
        _with_quality_verdicts(docs, row_key(docs).alias("key"), rules)
        .where("NOT kept")
        .select("key")
    )
    return unwrap_rows(
        wrap_with_row_key(docs).join(
            broadcast_if_small(rejected_keys.distinct()), "key", "left_anti"
        )
    )
