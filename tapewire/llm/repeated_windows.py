"""Find duplicate windows within text shards by comparing adjacent entries of each shard's suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tapewire.llm.arrays import lengths_to_offsets, batch_by_size
from tapewire.llm.suffix_array import build_suffix_arrays

# Suffix sorting is fastest with a few hundred texts per batch, and uses about 35 bytes per input byte.
SHARD_BYTES = 12_000
_BYTES_PER_BATCH = 3_000_000
_WINDOWS_PER_CHUNK = 16_384

OCCURRENCE_SCHEMA = "content binary, times int, stretch binary, start int, stop int"


def _equals_previous(text: bytes, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the `starts` whose window has the same bytes as the previous entry's window."""
    windows = sliding_window_view(np.frombuffer(text, np.uint8), window)
    is_equal = np.zeros(len(starts), bool)
    last_bytes = windows[starts, -1]
    candidates = (last_bytes[1:] == last_bytes[:-1]).nonzero()[0] + 1
    for chunk in np.array_split(candidates, len(candidates) // _WINDOWS_PER_CHUNK + 1):
        is_equal[chunk] = (windows[starts[chunk]] == windows[starts[chunk - 1]]).all(
            axis=1
        )
    return is_equal


def _hash_windows(text: bytes, starts: np.ndarray, window: int) -> pa.Array:
    chunks = np.array_split(starts, len(starts) // _WINDOWS_PER_CHUNK + 1)
    digest_chunks = (
        [xxhash.xxh3_128_digest(text[pos : pos + window]) for pos in chunk.tolist()]
        for chunk in chunks
    )
    return pa.concat_arrays([pa.array(chunk, pa.binary()) for chunk in digest_chunks])


class _SegmentSuffixIndex:
    """An index over groups of concatenated segments that compares each group's windows in suffix order."""

    def __init__(self, segment_groups: list[list[dict]], window: int) -> None:
        segments = list(chain.from_iterable(segment_groups))
        # Every segment is followed by one padding position, like the one `build_suffix_arrays` adds per text.
        texts = [
            b"\0".join(segment["bytes"] for segment in group)
            for group in segment_groups
        ]
        sizes = np.array([len(segment["bytes"]) + 1 for segment in segments])
        self.window = window
        self.text = b"\0".join(texts)
        self.bases = lengths_to_offsets(sizes)
        self.names = pa.array([segment["stretch"] for segment in segments])

        def build_window_mask(flags: list[bool]) -> np.ndarray:
            lengths = np.column_stack([sizes - window, np.full_like(sizes, window)])
            return np.column_stack([flags, np.zeros_like(flags)]).repeat(
                lengths.ravel()
            )

        order = build_suffix_arrays(texts)
        order = order[build_window_mask([True] * len(segments))[order]]
        is_duplicate = _equals_previous(self.text, order, window)
        self.repeated = build_window_mask(
            [segment["copies"] > 1 for segment in segments]
        )
        self.repeated[order[is_duplicate | np.roll(is_duplicate, -1)]] = True
        distinct_starts = order[~is_duplicate]
        in_split_bucket = build_window_mask(
            [segment["shards"] > 1 for segment in segments]
        )
        self.unsettled = np.sort(distinct_starts[in_split_bucket[distinct_starts]])

    def _sightings(
        self, content_keys: pa.Array | None, count: int, starts, stops
    ) -> pa.RecordBatch:
        segment_indices = self.bases.searchsorted(starts, "right") - 1
        segment_ids = self.names.take(segment_indices)
        offsets = self.bases[segment_indices]
        return pa.record_batch(
            {
                "content": segment_ids if content_keys is None else content_keys,
                "times": np.full(len(starts), count, np.int32),
                "stretch": segment_ids,
                "start": (starts - offsets).astype(np.int32),
                "stop": (stops - offsets).astype(np.int32),
            }
        )

    def sightings(self) -> Iterator[pa.RecordBatch]:
        """Yield the distinct windows that may also occur in other shards, then the repeated ranges."""
        digests = _hash_windows(
            self.text, self.unsettled, self.window
        ).dictionary_encode()
        digest_ids = digests.indices.to_numpy()
        _, first_indices, counts = np.unique(
            digest_ids, return_index=True, return_counts=True
        )
        self.repeated[self.unsettled[counts[digest_ids] > 1]] = True
        for offset in range(0, len(first_indices), _WINDOWS_PER_CHUNK):
            chunk = slice(offset, offset + _WINDOWS_PER_CHUNK)
            starts = self.unsettled[first_indices[chunk]]
            yield self._sightings(
                digests.dictionary[chunk], 1, starts, starts + ~self.repeated[starts]
            )
        boundaries = np.diff(self.repeated, prepend=False).nonzero()[0]
        yield self._sightings(None, 2, boundaries[::2], boundaries[1::2])


def window_sightings(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in distinct segments. Input rows must be grouped by shard.

    The windows starting in `[start, stop)` of the segment identified by `stretch` are repeated if
    `times`, summed by `content` across all tasks, is at least two. Ranges confirmed locally are
    emitted with `times` set to two. A split bucket also emits each distinct window once, keyed by
    its digest, with an empty range if the row is only needed to detect duplicates in other shards.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    shards = (list(shard) for _, shard in groupby(rows, itemgetter("shard")))

    def count_bytes(segments: list[dict]) -> int:
        return sum(len(segment["bytes"]) for segment in segments)

    segment_groups = (
        list(chain.from_iterable(group))
        for group in batch_by_size(shards, count_bytes, SHARD_BYTES // 2)
    )
    for group_batch in batch_by_size(segment_groups, count_bytes, _BYTES_PER_BATCH):
        yield from _SegmentSuffixIndex(group_batch, window).sightings()
