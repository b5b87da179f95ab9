"""Fuzzy hashing of 64-bit fingerprints with the perfect Golay (23, 12) code.

Every 23-bit word decodes to the 12-bit index of the unique codeword within Hamming distance 3.
Decoding the word's one-bit neighbours as well gives either one or six indices. Two words within
distance 2 share at least one of these: the index of an intermediate word.

A fingerprint is split into two 23-bit segments and a tail of two 9-bit halves. If three bits differ
and none is in the tail, one segment has at most one of them. Otherwise the segments have at most
two: both in one segment, or one in each with the third in one half of the tail. Each case has a key
layout of 30 to 35 bits, so fingerprints within distance 3 always share a key, and few others do.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tapewire.llm.arrays import lengths_to_offsets, ranges

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# Bit offset and width of each fingerprint segment.
_BIT_SEGMENTS = ((0, 23), (23, 23), (46, 9), (55, 9))
# Number of bit errors a key tolerates in each segment; None means the segment is ignored.
_KEY_LAYOUTS = (
    (1, None, 0, 0),
    (None, 1, 0, 0),
    (0, 2, None, None),
    (2, 0, None, None),
    (1, 1, 0, None),
    (1, 1, None, 0),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Return the 2,048 error patterns of up to three bits, indexed by their unique syndromes."""
    patterns = [
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    ]
    error_masks = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return error_masks[_compute_syndromes(error_masks).argsort()]


_ERRORS_BY_SYNDROME = _build_syndrome_table()
_BIT_FLIP_MASKS = np.array([0, *[1 << bit for bit in range(_LENGTH)]])


def find_nearby_codeword_indices(
    words: np.ndarray, max_errors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of codeword indices per word, and the indices flattened in word order.

    Words that differ in at most `max_errors` bits (1 or 2) have an index in common.
    """
    neighbours = words[:, None] ^ _BIT_FLIP_MASKS
    indices = (
        neighbours
        ^ _ERRORS_BY_SYNDROME[
            _compute_syndromes(words)[:, None] ^ _compute_syndromes(_BIT_FLIP_MASKS)
        ]
    ) >> _CHECK_BITS
    if max_errors == 1:
        # Words one bit apart both emit the smaller of their own indices, so larger ones can be dropped.
        indices = np.minimum(indices, indices[:, :1])
    indices.sort(axis=1)
    is_distinct = np.diff(indices, axis=1, prepend=-1) > 0
    return is_distinct.sum(axis=1), indices[is_distinct]


def compute_bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of bucket keys and their int64 fingerprints, about 37 keys per fingerprint."""
    layout_results = []
    for layout_id, layout in enumerate(_KEY_LAYOUTS):
        row_indices = np.arange(len(fingerprints))
        keys = np.zeros_like(fingerprints)
        for (shift, width), max_errors in zip(_BIT_SEGMENTS, layout):
            segment = fingerprints >> shift & ((1 << width) - 1)
            if max_errors == 0:
                keys = keys << width | segment[row_indices]
            elif max_errors is not None:
                counts, indices = find_nearby_codeword_indices(segment, max_errors)
                starts = lengths_to_offsets(counts)[row_indices]
                counts = counts[row_indices]
                keys = (
                    keys.repeat(counts) << (_LENGTH - _CHECK_BITS)
                    | indices[ranges(starts, counts)]
                )
                row_indices = row_indices.repeat(counts)
        layout_results.append(
            [keys * len(_KEY_LAYOUTS) + layout_id, fingerprints[row_indices]]
        )
    # From here on, `row_indices` holds the fingerprints themselves rather than their positions.
    keys, row_indices = np.concatenate(layout_results, axis=1)
    return keys, row_indices
