"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

Phase 1 groups suffixes by their longest Lyndon prefix. Phase 2 induces the order within each group
from the suffixes already placed. Both phases are sequential within a text, so the work is
vectorized across texts: every array operation advances all the texts in a task.
"""

from __future__ import annotations

import numpy as np

from gradehouse.llm import arrays

_ALPHABET_SIZE = 257


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each ``data[offsets[i]:offsets[i + 1]]``, indexing ``data``."""
    # End each text with a sentinel smaller than any byte. It also stops the next text's pointers.
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    text_ids = np.arange(len(offsets) - 1, dtype=np.int32).repeat(np.diff(offsets))
    is_sentinel = symbols == 0

    groups = _SuffixGroups(text_ids.astype(np.int64) * _ALPHABET_SIZE + symbols)
    previous_smaller = _group_by_lyndon_prefix(groups, offsets, is_sentinel)
    order = _induce_suffix_order(
        groups.of_suffix, previous_smaller, offsets, is_sentinel
    )
    return (order - text_ids)[~is_sentinel[order]]


class _SuffixGroups:
    """Ordered groups of suffixes, each identified by the first rank it occupies.

    Members are stored in position order. A suffix that changes group is appended again, and its
    stale entry is skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        num_suffixes = len(keys)
        sizes = np.bincount(keys)
        group_ids = arrays.counts_to_offsets(sizes)[:-1]
        self.of_suffix = np.empty(num_suffixes, np.int32)
        self.ending_at = np.empty(num_suffixes, np.int32)
        self._size = np.empty(num_suffixes, np.int32)
        self._list_start = np.empty(num_suffixes, np.int32)
        self._list_length = np.empty(num_suffixes, np.int32)
        self._lists = np.empty(2 * num_suffixes, np.int32)
        self._listed = 0
        sorted_suffixes = np.sort(keys << 32 | np.arange(num_suffixes)) & 0xFFFFFFFF
        self._open(group_ids[sizes > 0], sizes[sizes > 0], sorted_suffixes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        lengths = self._list_length[group_ids]
        entries = self._lists[
            arrays.concat_ranges(self._list_start[group_ids], lengths)
        ].astype(np.intp)
        return entries[self.of_suffix[entries] == group_ids.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups directly above their current one, ordered by ``repeats``."""
        keys = self.of_suffix[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, sizes = arrays.find_runs(keys)
        old_ids = keys[run_starts] >> 32
        first_runs, split_counts = arrays.find_runs(old_ids)
        old_ids = old_ids[first_runs]

        remaining_sizes = self._size[old_ids] - np.add.reduceat(sizes, first_runs)
        self._size[old_ids] = remaining_sizes
        is_nonempty = remaining_sizes > 0
        self.ending_at[(old_ids + remaining_sizes - 1)[is_nonempty]] = old_ids[
            is_nonempty
        ]
        new_ids = (old_ids + remaining_sizes - run_starts[first_runs]).repeat(
            split_counts
        ) + run_starts
        self._open(new_ids, sizes, suffixes[order])

    def _open(
        self, group_ids: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self.of_suffix[members] = group_ids.repeat(sizes)
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._size[group_ids] = self._list_length[group_ids] = sizes
        self._list_start[group_ids] = sizes.cumsum() - sizes + self._listed
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, offsets: np.ndarray, is_sentinel: np.ndarray
) -> np.ndarray:
    """Refine ``groups`` in descending order and return each suffix's previous-smaller pointer.

    The pointer targets the nearest suffix to the left in a lower group, whose prefix is extended by
    the current suffix's prefix. Unprocessed suffixes form a doubly linked list, so the target is a
    list neighbour.
    """
    predecessors = np.arange(-1, len(is_sentinel) - 1, dtype=np.int32)
    successors = predecessors + 2
    ranks, min_ranks = offsets[1:] - 1, offsets[:-1]
    while (is_active := ranks > min_ranks).any():
        group_ids = groups.ending_at[ranks[is_active]].astype(np.intp)
        ranks = group_ids - 1
        min_ranks = min_ranks[is_active]

        suffixes = groups.members(group_ids)
        left = predecessors[suffixes].astype(np.intp)
        run_starts, repeats = arrays.runs_from_breaks(
            left[1:] != suffixes[:-1], len(suffixes)
        )
        left = left[run_starts]
        right = successors[suffixes[run_starts + repeats - 1]]
        predecessors[suffixes] = left.repeat(repeats)
        successors[left], predecessors[right] = right, left

        is_extended = ~is_sentinel[left]
        groups.promote(left[is_extended], repeats[is_extended])
    return predecessors


def _induce_suffix_order(
    suffix_groups: np.ndarray,
    previous_smaller: np.ndarray,
    offsets: np.ndarray,
    is_sentinel: np.ndarray,
) -> np.ndarray:
    """Scan ranks in ascending order, placing suffixes whose Lyndon prefix ends at the current one."""
    order = np.zeros(len(is_sentinel), np.int32)
    next_rank = np.arange(len(is_sentinel), dtype=np.int32)
    is_placed = is_sentinel.copy()
    ranks, max_ranks = offsets[:-1].copy(), offsets[1:] - 1
    order[ranks] = max_ranks
    pointers = max_ranks - 1
    while len(ranks):
        should_advance = is_placed[pointers]
        ranks += should_advance
        if (is_finished := ranks >= max_ranks).any():
            ranks, max_ranks, pointers, should_advance = (
                state[~is_finished]
                for state in (ranks, max_ranks, pointers, should_advance)
            )
        np.copyto(pointers, order[ranks] - 1, where=should_advance)

        pending = (~is_placed[pointers]).nonzero()[0]
        suffixes = pointers[pending]
        group_ids = suffix_groups[suffixes].astype(np.intp)
        free_ranks = next_rank[group_ids]
        order[free_ranks], next_rank[group_ids], is_placed[suffixes] = (
            suffixes,
            free_ranks + 1,
            True,
        )
        pointers[pending] = previous_smaller[suffixes]
    return order
