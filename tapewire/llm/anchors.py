"""Anchor hashes, always shared by identical byte windows and usually by adjacent ones.

A window's anchor is the minimum hash of its substrings of about a third of its length (winnowing).
A text of n bytes has about 3n / window anchors, and a window whose anchor occurs once in the whole
corpus cannot have a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tapewire.llm.arrays import batch_by_size, find_run_starts

RUN_SCHEMA = "key binary, anchor long, start int, stop int, occurrences int"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 24
_WINDOWS_PER_CHUNK = 1 << 18
_RUNS_PER_BATCH = 50_000


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by combining the hashes of shorter substrings."""
    span = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(text) - span + 1, f"<u{span}", text, strides=1)
        * _HASH_MULTIPLIER
    )
    while span < length:
        step = min(span, length - span)
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * _HASH_MULTIPLIER + hashes[
            step:
        ]
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _iter_anchor_runs(text: bytes, window: int) -> Iterator[np.ndarray]:
    """Yield the anchor, start, stop and occurrence count of each run of windows, one chunk at a time."""
    substring_length = max(window // 3, 1)
    for chunk_start in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_substrings(
            text[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1],
            substring_length,
        )
        sort_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(sort_keys, window - substring_length + 1)
        starts = find_run_starts(min_keys)
        anchors = hashes[min_keys[starts] % (1 << _POSITION_BITS)].view(np.int64)
        # Periodic text repeats the same anchor, so merge consecutive repeats into one run.
        boundaries = np.append(find_run_starts(anchors), len(anchors))
        offsets = chunk_start + np.append(starts, len(min_keys))[boundaries]
        yield np.array(
            [
                anchors[boundaries[:-1]],
                offsets[:-1],
                offsets[1:],
                boundaries[1:] - boundaries[:-1],
            ]
        )


def anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group each (`key`, `bytes`) row's window offsets into `[start, stop)` runs that share an anchor."""
    keyed_runs = (
        (key.as_py(), runs)
        for batch in batches
        for key, text in zip(batch["key"], batch["bytes"])
        for runs in _iter_anchor_runs(text.as_py(), window)
    )
    for run_batch in batch_by_size(
        keyed_runs, lambda item: item[1].shape[1], _RUNS_PER_BATCH
    ):
        keys, runs = zip(*run_batch)
        key_indices = np.arange(len(keys)).repeat([chunk.shape[1] for chunk in runs])
        anchors, *int_columns = np.concatenate(runs, axis=1)
        yield pa.record_batch(
            [
                pa.array(keys).take(key_indices),
                anchors,
                *[column.astype(np.int32) for column in int_columns],
            ],
            ["key", "anchor", "start", "stop", "occurrences"],
        )
