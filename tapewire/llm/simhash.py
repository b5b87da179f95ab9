"""Group near-duplicate documents whose SimHash fingerprints are within a small Hamming distance.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are
bucketed by Golay-code keys with no false negatives, then verified by exact Hamming distance. Hot
buckets are split into tiles that are joined pairwise, and each task emits a spanning forest of its
verified pairs instead of the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tapewire.llm import golay
from tapewire.llm.columns import to_utf8_bytes
from tapewire.llm.components import find_connected_components
from tapewire.llm.row_keys import deduplicate_with_row_key, row_key, unwrap_rows
from tapewire.llm.skew import skew_aware_join
from tapewire.runtime import checkpoint_to_shared_dir

_HASH_SEED = 42
TILE_SIZE = 1024


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles count each time. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(to_utf8_bytes(text))


def _explode_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.compute_bucket_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"bucket": keys, "fingerprint": fingerprints})


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_chunks = [np.empty((2, 0), np.int64)]
        for tile_pair in zip(batch["members"], batch["others"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            differing_bits = (left[:, None] ^ right).view(np.uint64)
            rows, columns = (np.bitwise_count(differing_bits) <= max_distance).nonzero()
            edges = np.array([left[rows], right[columns]])
            edge_chunks.append(
                _build_spanning_forest(edges)
                if len(rows) > len(left) + len(right)
                else edges
            )
        high, low = _build_spanning_forest(np.concatenate(edge_chunks, axis=1))
        yield pa.record_batch({"high": high, "low": low})


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `(high, low)` edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have a long `fingerprint` column with no duplicates.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    bucket_keys = fingerprints.select("fingerprint").mapInArrow(
        _explode_bucket_keys, "bucket long, fingerprint long"
    )
    candidate_buckets = bucket_keys.groupBy("bucket").count().where("count > 1")
    tile_id = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_size))
    tiles = (
        skew_aware_join(bucket_keys, candidate_buckets, "bucket")
        .groupBy("bucket", tile_id.alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    replicated_tiles = tiles.select(
        "bucket",
        explode(sequence(lit(0), "tile")).alias("tile"),
        col("members").alias("others"),
    )
    return (
        tiles.join(replicated_tiles, ["bucket", "tile"])
        .select("members", "others")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "high long, low long",
        )
    )


def _with_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its group's minimum `sort_key` as `leader`."""
    distinct_fingerprints = checkpoint_to_shared_dir(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    roots = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(F.min("leader").alias("leader"))
    return skew_aware_join(components.drop("leader"), representatives, "root")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, long `fingerprint`, and `component_id` (the minimum ID in its group).

    Texts are never truncated. Null texts and texts without words have fingerprint 0 and are matched
    like any other. Duplicate rows are preserved, and a shared ID does not connect documents. A group
    whose IDs are all null has a null `component_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = checkpoint_to_shared_dir(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    groups = _with_group_representatives(fingerprints, col("doc_id"), max_distance)
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group as defined by `find_near_duplicate_groups`.

    The row with the minimum `doc_id` is kept, with nulls sorted last. Ties are broken by content hash.
    """
    fingerprint_column = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = docs.select("doc_id", row_key(docs).alias("key"), fingerprint_column)
    groups = _with_group_representatives(
        fingerprints, struct(isnull("doc_id"), "doc_id", "key"), max_distance
    )
    representative_keys = groups.where("fingerprint = root").select("leader.key")
    return unwrap_rows(
        deduplicate_with_row_key(docs).join(representative_keys, "key", "left_semi")
    )
