"""Test SimHash fingerprints, Golay bucket keys and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tapewire.llm import golay, simhash
from tapewire.llm.components import find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
    split_words,
)

pytestmark = pytest.mark.concurrent


def plain_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    roots = {node: node for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def test_fingerprints_within_hamming_distance_three_share_bucket_key():
    patterns = [bits for weight in range(4) for bits in combinations(range(64), weight)]
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in patterns], np.uint64
    ).view(np.int64)
    for batch in np.array_split(errors, 10):
        originals = np.random.default_rng(len(batch)).integers(
            -(2**63), 2**63, len(batch)
        )
        keys = defaultdict(set)
        for key, fingerprint in zip(
            *map(
                np.ndarray.tolist,
                golay.compute_bucket_keys(np.append(originals, originals ^ batch)),
            )
        ):
            keys[fingerprint].add(key)
        assert all(
            keys[original] & keys[original ^ error]
            for original, error in zip(originals, batch)
        )


def test_unrelated_fingerprints_rarely_share_bucket_key():
    keys, _ = golay.compute_bucket_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 40 * 20_000 and len(keys) - len(set(keys.tolist())) < 50


@pytest.mark.parametrize("distance", [1, 3])
def test_components_match_brute_force_for_skewed_buckets_and_long_chains(
    spark, distance
):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        for _ in range(250)
    }
    chain = [-rng.getrandbits(63)]
    for _ in range(60):
        chain.append(
            chain[-1] ^ sum(1 << bit for bit in rng.sample(range(63), distance))
        )
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in {*cluster, *chain}]
    )
    components_df = find_connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, tile_size=8)
    )
    expected = brute_force_components(
        {value: value for value in {*cluster, *chain}}, distance
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_groups_match_brute_force(spark):
    originals = [generate_text(n, 700) for n in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *[f"{text} more" for text in originals],
        originals[0].upper(),
    ]
    texts.append(generate_text("long", 40_000))
    rows = collect_sorted(
        simhash.find_near_duplicate_groups(
            with_clashing_columns(documents(spark, texts))
        )
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == brute_force_components(
        fingerprints
    )


def test_null_and_duplicate_ids_do_not_merge_groups(spark):
    texts = [generate_text(n, 50) for n in (1, 1, 2, 3, 3, 4, 2)]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[7, 7, 7, None, 9, None, 3])
    )
    groups = (
        simhash.find_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [(7, 7), (7, 7), (7, 3), (None, 9), (9, 9), (None, None), (3, 3)]
    assert sorted(map(tuple, groups), key=repr) == sorted(expected, key=repr)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_docs = [(texts[0], 7), (texts[2], 3), (texts[3], 9), (texts[5], None)]
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted(expected_docs)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_edges(create_df(spark, "fingerprint long", []), 4)
