"""Remove long substrings that occur more than once in a corpus, using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, so windows are first partitioned
so that identical windows land in the same bucket:

1. Every window has an anchor determined only by its bytes. Windows whose anchor occurs once in the
   corpus are unique and are filtered out.
2. A repeated anchor is assigned to the bucket of one of its locations. Adjacent anchors usually map
   to the same location, so a duplicated passage is processed as a few long segments.
3. Identical segments are deduplicated and counted, so each is sorted only once. Buckets that are
   still large, such as those of common passages, are split into shards.
4. Each shard gets a suffix array, in which identical windows are adjacent. The shards of a split
   bucket then merge their distinct windows by 128-bit digest.

Texts are shuffled once, and every step that needs them reuses that shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    least,
    lit,
    md5,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tapewire.llm.anchors import RUN_SCHEMA, anchor_runs
from tapewire.llm.columns import map_range_gaps, let, merge_ranges, to_utf8_bytes
from tapewire.llm.repeated_windows import (
    SHARD_BYTES,
    OCCURRENCE_SCHEMA,
    window_sightings,
)
from tapewire.llm.row_keys import wrap_with_row_key, row_key, unwrap_rows
from tapewire.llm.skew import skew_aware_join

# A bucket corresponds to this many window starts in one text. A segment holds at most twice as many.
_REGION_SIZE = 2048
_REGION_BITS = 20


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, each with its anchor's `bucket`."""
    runs = texts.mapInArrow(partial(anchor_runs, window=window), RUN_SCHEMA)
    region_id = shiftleft(xxhash64("key"), _REGION_BITS) + floor(
        col("start") / _REGION_SIZE
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), F.min(region_id).alias("bucket")
    )
    return skew_aware_join(runs, anchors.where("total > 1"), "anchor")


def _merge_runs_into_segments(runs: DataFrame) -> DataFrame:
    """Merge each text's adjacent same-bucket runs into bounded-length segments: `key, bucket, start, stop`."""
    merged_runs = merge_ranges(
        sort_array(collect_set(struct("start", "stop", "bucket"))),
        lambda run, next_run: (run["stop"] == next_run["start"])
        & (run["bucket"] == next_run["bucket"]),
    )
    segment_starts = sequence("start", col("stop") - 1, lit(2 * _REGION_SIZE))
    return (
        runs.groupBy("key")
        .agg(merged_runs.alias("fused"))
        .select("key", inline("fused"))
        .select("key", "bucket", "stop", explode(segment_starts).alias("start"))
        .withColumn("stop", least("stop", col("start") + 2 * _REGION_SIZE))
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Add the `bytes` of each segment, reading each text once regardless of its segment count."""
    segments_by_key = segments.groupBy("key").agg(
        collect_list(struct(*segments.columns)).alias("listed")
    )

    def add_bytes(text: Column, segment: Column) -> Column:
        length = segment["stop"] - segment["start"] + (window - 1)
        return segment.withField("bytes", substring(text, segment["start"] + 1, length))

    segments_with_bytes = let(
        col("bytes"),
        lambda text: transform("listed", lambda segment: add_bytes(text, segment)),
    )
    return texts.join(segments_by_key.hint("shuffle_hash"), "key").select(
        inline(segments_with_bytes)
    )


def _deduplicate_and_shard_segments(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return one location per segment hash (`stretch`), with its `copies`, `shard`, and bucket's `shards` count."""
    distinct_segments = (
        segments.groupBy("bucket", "stretch")
        .agg(
            F.count("*").alias("copies"),
            F.min(struct("key", "start", "stop")).alias("place"),
        )
        .select("bucket", "stretch", "copies", "place.*")
    )
    bucket_bytes = F.sum(col("stop") - col("start") + window)
    shard_counts = distinct_segments.groupBy("bucket").agg(
        ceil(bucket_bytes / shard_bytes).alias("shards")
    )
    shard_id = xxhash64("bucket", pmod(xxhash64("stretch"), "shards"))
    return (
        skew_aware_join(distinct_segments, shard_counts, "bucket")
        .withColumn("shard", shard_id)
        .drop("bucket")
    )


def _find_repeated_ranges(sharded_segments: DataFrame, window: int) -> DataFrame:
    """Return the disjoint `ranges` of repeated window starts for each segment hash (`stretch`)."""
    # Duplicate input rows emit their segments' bytes once per copy, so deduplicate them here.
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("stretch")
    )
    return (
        sharded_segments.select("shard", "stretch", "shards", "copies", "bytes")
        .repartition("shard")
        .withColumn("nth", row_number)
        .where("nth = 1")
        .sortWithinPartitions("shard", "stretch")
        .mapInArrow(partial(window_sightings, window=window), OCCURRENCE_SCHEMA)
        .withColumn("times", F.sum("times").over(Window.partitionBy("content")))
        .where("times > 1 AND start < stop")
        .groupBy("stretch")
        .agg(collect_list(struct("start", "stop")).alias("ranges"))
    )


def _compute_removed_spans(
    segments: DataFrame, repeated_ranges: DataFrame, window: int
) -> DataFrame:
    """Return the maximal byte spans covered by repeated windows, for each `key` that has any."""
    covered_span = struct(
        (col("start") + col("range.start")).alias("start"),
        (col("start") + col("range.stop") + (window - 1)).alias("stop"),
    )
    spans = merge_ranges(
        sort_array(collect_set(covered_span)),
        lambda span, next_span: next_span["start"] <= span["stop"],
    )
    return (
        skew_aware_join(segments, repeated_ranges, "stretch")
        .select("key", "start", explode("ranges").alias("range"))
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def _remove_byte_spans(text: Column, spans: Column) -> Column:
    parts = map_range_gaps(
        spans,
        F.length(text),
        lambda start, count: substring(text, start, count).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each `text` every substring of `window` UTF-8 bytes that also occurs elsewhere in the corpus.

    Adds `removed_spans`, the maximal removed spans as byte offsets `[start, stop)`, and
    `kept_bytes`, which is binary because a span boundary may split a character. Existing columns
    with those names are replaced; all others are preserved, including nulls.

    Every occurrence is removed, including the first, so duplicate rows all lose their text. Matches
    may overlap but never cross document boundaries. Null texts are treated as empty, texts shorter
    than the window are unchanged, texts of any length are searched in full, and empty input
    produces empty output.
    """
    if not 0 < window <= SHARD_BYTES:
        raise ValueError(f"window must be between 1 and {SHARD_BYTES} bytes")

    def select_text_bytes(df: DataFrame) -> DataFrame:
        return df.select("key", to_utf8_bytes("row.text").alias("bytes"))

    # Repartitioning by the key expression prevents column pruning, so all consumers reuse one exchange.
    partitioned_docs = wrap_with_row_key(docs.repartition(row_key(docs)))
    segments = _with_segment_bytes(
        _merge_runs_into_segments(
            _find_shared_runs(select_text_bytes(wrap_with_row_key(docs)), window)
        ),
        select_text_bytes(partitioned_docs),
        window,
    )
    segments = segments.withColumn("stretch", unhex(md5("bytes"))).drop("bytes")
    sharded_segments = _with_segment_bytes(
        _deduplicate_and_shard_segments(segments, window, shard_bytes),
        select_text_bytes(partitioned_docs),
        window,
    )
    removed_spans = _compute_removed_spans(
        segments, _find_repeated_ranges(sharded_segments, window), window
    )
    spans = coalesce("spans", array())
    return unwrap_rows(
        partitioned_docs.join(removed_spans.hint("shuffle_hash"), "key", "left"),
        removed_spans=spans,
        kept_bytes=let(
            to_utf8_bytes("row.text"), lambda text: _remove_byte_spans(text, spans)
        ),
    )
