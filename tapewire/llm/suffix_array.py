"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase visits suffix groups in descending order. Each suffix in a group points to its
previous smaller suffix, which has its known prefix extended and moves to a new, higher group of
suffixes with that prefix. Each final group holds the suffixes that share their longest Lyndon prefix.
The second phase follows the same pointers in ascending order and fills each group from the front.

Both phases are sequential within a text, so the sort is vectorized across texts: each NumPy
operation advances all of them.
"""

from __future__ import annotations

import numpy as np

from tapewire.llm.arrays import lengths_to_offsets, ranges, find_run_starts


class _SuffixGroups:
    """Ordered groups of suffixes. Each group is a range of slots, identified by its first slot."""

    def __init__(self, texts: list[bytes], offsets: np.ndarray) -> None:
        """Group each text's suffixes by first byte, with the empty suffix ordered first."""
        self.suffix_in, self.slot_of, self.group_of, self.end_of = np.empty(
            (4, offsets[-1]), np.int32
        )
        for text, offset in zip(texts, offsets):
            symbols = np.append(np.frombuffer(text, np.uint8), np.int16(-1))
            order = symbols.argsort(kind="stable")
            group_starts = find_run_starts(symbols[order])
            sizes = np.diff(group_starts, append=len(order))
            slots = offset + np.arange(len(order))
            self.suffix_in[slots], self.slot_of[offset + order] = offset + order, slots
            self.group_of[offset + order] = (offset + group_starts).repeat(sizes)
            self.end_of[offset + group_starts] = offset + group_starts + sizes

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move suffixes to the end of their groups and split them into one new group per level."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | levels
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        base = self.end_of[old_groups] - old_groups.searchsorted(old_groups, "right")
        slots = base + np.arange(len(keys))
        old_group_ends = base + old_groups.searchsorted(old_groups)

        free_slots = self.slot_of[suffixes].astype(np.intp)
        self.suffix_in[free_slots] = -1
        displaced = self.suffix_in[slots]
        displaced = displaced[displaced >= 0]
        free_slots = free_slots[free_slots < old_group_ends]
        self.suffix_in[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.suffix_in[slots], self.slot_of[suffixes] = suffixes, slots

        new_groups = base + keys.searchsorted(keys)
        self.group_of[suffixes] = new_groups
        self.end_of[old_groups] = old_group_ends
        self.end_of[new_groups] = slots + 1


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's previous smaller suffix.

    Unvisited suffixes form a linked list in text order. The suffix preceding a run of the highest
    group's members is smaller than they are, and its prefix is extended by theirs once per member.
    """
    positions = np.arange(offsets[-1], dtype=np.int32)
    prev_suffix = np.roll(positions, 1)
    next_suffix = positions + 1
    low, high = offsets[:-1], offsets[1:] - 1
    while (is_active := high > low).any():
        low, high = low[is_active], high[is_active]
        group_starts = groups.group_of[groups.suffix_in[high]].astype(np.intp)
        members = np.sort(
            groups.suffix_in[ranges(group_starts, high - group_starts + 1)]
        ).astype(np.intp)

        predecessors = prev_suffix[members].astype(np.intp)
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        prev_smaller = predecessors[boundaries[:-1]]
        run_lengths = boundaries[1:] - boundaries[:-1]
        successors = next_suffix[members[boundaries[1:] - 1]]
        next_suffix[prev_smaller], prev_suffix[successors] = successors, prev_smaller
        prev_suffix[members] = prev_smaller.repeat(run_lengths)

        groups.promote(prev_smaller, run_lengths)
        high = group_starts - 1
    return prev_suffix


def _order_within_groups(
    group_of: np.ndarray, prev_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Fill the suffix array in one scan, inserting the suffixes whose Lyndon prefix ends at the current one."""
    scan_slots = offsets[:-1]
    last_positions = offsets[1:] - 1
    order = np.empty_like(group_of)
    next_free_slot = np.arange(len(group_of), dtype=np.int32)
    is_pending = np.ones(len(order), bool)
    order[scan_slots], is_pending[last_positions] = last_positions, False
    cursor = last_positions - 1
    num_pending = len(order) - len(last_positions)
    while num_pending:
        active_texts = is_pending[cursor].nonzero()[0]
        suffixes = cursor[active_texts]
        groups = group_of[suffixes].astype(np.intp)
        slots = next_free_slot[groups]
        order[slots], next_free_slot[groups], is_pending[suffixes] = (
            suffixes,
            slots + 1,
            False,
        )
        cursor[active_texts] = prev_smaller[suffixes]
        num_pending -= len(active_texts)

        chain_continues = is_pending[cursor]
        scan_slots = np.minimum(scan_slots + ~chain_continues, last_positions)
        cursor = np.where(chain_continues, cursor, order[scan_slots] - 1)
    return order


def build_suffix_arrays(texts: list[bytes]) -> np.ndarray:
    """Return the concatenated suffix arrays of `texts`, each starting with the empty suffix.

    Positions are global offsets across all texts, with one extra position at the end of each text.
    """
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    groups = _SuffixGroups(texts, offsets)
    prev_smaller = _group_by_lyndon_prefix(groups, offsets)
    return _order_within_groups(groups.group_of, prev_smaller, offsets)
