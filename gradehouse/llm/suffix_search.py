"""A word-level suffix array for one shard, with vectorized binary search over query phrases."""

from __future__ import annotations

import numpy as np

from gradehouse.llm import arrays

END = 0


class SuffixIndex:
    """Suffix array over ``tokens``, sorted by at least the first ``depth`` tokens of each suffix.

    Token ids are positive. The ``END`` sentinel terminates each text; no suffix starts at it or
    extends past it. A precomputed ``order`` is used without validation.
    """

    def __init__(
        self, tokens: np.ndarray, depth: float, order: np.ndarray | None = None
    ):
        self._tokens = tokens
        self.order = _build_suffix_array(tokens, depth) if order is None else order

    def longest(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest prefix match length for each ``query[start:start + length]``."""
        return self._bisect(query, starts, lengths, past_equals=False)[1]

    def ranks(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``order`` range of suffixes starting with each ``query[start:start + length]``."""
        return tuple(
            self._bisect(query, starts, lengths, past_equals)[0]
            for past_equals in (False, True)
        )

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equals: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's insertion point and its longest common prefix (LCP) length.

        The LCP is the larger of those with the two suffixes adjacent to the insertion point.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        lcp_low = np.zeros_like(starts)
        lcp_high = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix_starts = self.order[mid]
            query_starts = starts[active]
            query_lengths = lengths[active]
            # Skip the prefix that matches both bounds, since it matches every suffix between them.
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            matching = np.arange(len(active))
            while len(matching):
                offsets = lcp[matching]
                is_match = (
                    self._tokens[suffix_starts[matching] + offsets]
                    == query[query_starts[matching] + offsets]
                )
                matching = matching[is_match & (offsets < query_lengths[matching])]
                lcp[matching] += 1

            go_right = self._tokens[suffix_starts + lcp] < query[query_starts + lcp]
            go_right[lcp == query_lengths] = past_equals
            right, left = active[go_right], active[~go_right]
            low[right], lcp_low[right] = mid[go_right] + 1, lcp[go_right]
            high[left], lcp_high[left] = mid[~go_right], lcp[~go_right]
        return low, np.maximum(lcp_low, lcp_high)


def _build_suffix_array(tokens: np.ndarray, depth: float) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    num_tokens = len(tokens)
    order = np.flatnonzero(tokens != END)
    starts, counts = arrays.find_runs(order - np.arange(len(order)))
    suffix_lengths = np.zeros(num_tokens, np.int64)
    suffix_lengths[order] = (starts + counts).repeat(counts) - np.arange(len(order))

    token_bits = max(1, int(tokens.max()).bit_length())
    position_bits = num_tokens.bit_length()
    prefix_len = max(1, (64 - position_bits) // token_bits)
    keys = np.zeros(len(order), np.int64)
    for offset in range(prefix_len):
        keys = keys << token_bits | tokens.take(order + offset, mode="clip")
    key_bits = prefix_len * token_bits
    tied = np.arange(len(order))
    ranks = np.zeros(num_tokens, np.int64)
    while True:
        keys, sort_indices = arrays.sort_with_indices(
            keys.view(np.uint64) << 64 - key_bits
        )
        order[tied] = positions = order[tied][sort_indices]
        run_starts, counts = arrays.find_runs(keys)
        ranks[positions] = (tied[run_starts] + 1).repeat(counts)
        tied = tied[
            (
                (counts > 1) & (suffix_lengths[positions[run_starts]] >= prefix_len)
            ).repeat(counts)
        ]
        if prefix_len >= depth or not len(tied):
            return order
        positions = order[tied]
        keys = ranks[positions] << position_bits | ranks[positions + prefix_len]
        key_bits = 2 * position_bits
        prefix_len = 2 * prefix_len
