"""Per-shard compressed bitmap index from token id pairs to the documents that contain them.

A *slot* is a document's zero-based index in its shard, and a *link* is one occurrence of a pair.
A pair's bit *plane* 0 has a bit set for each document that contains it. Each higher plane ``p``
stores bit ``p - 1`` of the number of additional occurrences, so most pairs only need plane 0.
Planes are split into 64-bit words, and only non-zero words are stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradehouse.llm import arrays

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS

# A word's address packs its plane and its index within that plane into SLOT_BITS bits.
_WORD_INDEX_BITS = SLOT_BITS - 6
_WORDS_PER_CHUNK = 1 << 15


class SparseBitmaps(NamedTuple):
    """Non-zero bitmap ``words`` keyed by pair and address. Merged bitmaps are sorted by key."""

    keys: np.ndarray
    words: np.ndarray

    @classmethod
    def of_links(cls, pairs: np.ndarray, slots: np.ndarray) -> SparseBitmaps:
        """Build unmerged bitmaps from the pair and document slot of each occurrence."""
        occurrences = np.sort(pairs << SLOT_BITS | slots)
        run_starts, counts = arrays.find_runs(occurrences)
        pair_slots = occurrences[run_starts]
        extra_counts = counts - 1
        planes = [_build_bit_plane(0, pair_slots)]
        while extra_counts.any():
            pair_slots = pair_slots[extra_counts > 0]
            extra_counts = extra_counts[extra_counts > 0]
            planes.append(
                _build_bit_plane(len(planes), pair_slots[extra_counts & 1 == 1])
            )
            extra_counts >>= 1
        return cls(*map(np.concatenate, zip(*planes)))

    @classmethod
    def merged(cls, parts: Sequence[SparseBitmaps]) -> SparseBitmaps:
        """Merge ``parts`` with a bitwise OR per pair and plane."""
        keys, words = map(np.concatenate, zip(*parts))
        order = keys.argsort(kind="stable")
        return _bitwise_or_by_key(keys[order], words[order])

    @classmethod
    def of_postings(cls, postings: pa.Table | pa.RecordBatch) -> SparseBitmaps:
        """Deserialize bitmaps from the output of :meth:`postings`."""
        addresses, offsets = arrays.flatten_bytes(postings["addresses"])
        pairs = postings["pair"].to_numpy().repeat(np.diff(offsets) // 2)
        words, _ = arrays.flatten_bytes(postings["words"])
        return cls(
            pairs << SLOT_BITS | addresses.view(np.uint16), words.view(np.uint64)
        )

    def postings(self) -> dict[str, pa.Array | np.ndarray]:
        """Serialize merged bitmaps to one row per pair, with document and occurrence counts."""
        run_starts, _ = arrays.find_runs(self.pairs)
        offsets = np.append(run_starts, len(self.keys))
        popcounts = np.bitwise_count(self.words)
        return {
            "pair": self.pairs[run_starts],
            "documents": np.diff(
                arrays.counts_to_offsets(popcounts * (self.planes == 0))[offsets]
            ),
            "links": np.diff(
                arrays.counts_to_offsets(popcounts * self.multiplicities)[offsets]
            ),
            "addresses": arrays.build_binary_column(
                self.keys.astype(np.uint16), offsets
            ),
            "words": arrays.build_binary_column(self.words, offsets),
        }

    def sums_over_links(self, pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum each row of ``weights`` over the pair occurrences in each slot.

        ``pairs`` must be sorted, and ``weights`` must have one column per pair.
        """
        word_weights = weights[:, pairs.searchsorted(self.pairs)] * self.multiplicities
        base_slots = (self.keys & (1 << _WORD_INDEX_BITS) - 1) << 6
        sums = np.zeros((len(weights), SLOTS), np.int64)
        for start in range(0, len(self.words), _WORDS_PER_CHUNK):
            chunk_bytes = self.words[start : start + _WORDS_PER_CHUNK].view(np.uint8)
            set_bits = np.flatnonzero(
                np.unpackbits(chunk_bytes, bitorder="little").view(bool)
            )
            word_indices = start + (set_bits >> 6)
            slots = base_slots[word_indices] + (set_bits & 63)
            for row_sums, row_weights in zip(sums, word_weights):
                np.add.at(row_sums, slots, row_weights[word_indices])
        return sums

    @property
    def pairs(self) -> np.ndarray:
        return self.keys >> SLOT_BITS

    @property
    def planes(self) -> np.ndarray:
        return (self.keys & SLOTS - 1) >> _WORD_INDEX_BITS

    @property
    def multiplicities(self) -> np.ndarray:
        """The number of occurrences that a set bit represents in each word."""
        return 1 << np.maximum(self.planes - 1, 0)


def _build_bit_plane(plane: int, pair_slots: np.ndarray) -> SparseBitmaps:
    """Build one bit plane for all pairs from sorted, packed (pair, slot) values."""
    slots = pair_slots & SLOTS - 1
    keys = pair_slots - slots | plane << _WORD_INDEX_BITS | slots >> 6
    return _bitwise_or_by_key(keys, np.uint64(1) << (slots & 63).astype(np.uint64))


def _bitwise_or_by_key(keys: np.ndarray, words: np.ndarray) -> SparseBitmaps:
    run_starts, _ = arrays.find_runs(keys)
    return SparseBitmaps(keys[run_starts], np.bitwise_or.reduceat(words, run_starts))
