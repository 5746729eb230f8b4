"""Executor-side, byte-level alignment of two tokenizations of a batch of texts.

Token boundaries shared by both tokenizations split a text into *groups*. A *link* is a pair of
tokens, one from each tokenization, whose byte ranges overlap. If neither tokenizer merges across
word boundaries, each distinct word is encoded and aligned only once, and a text's alignment is the
concatenation of its word alignments.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradehouse.llm import arrays
from gradehouse.llm.vocabularies import WHITESPACE_LEAD_BYTES, Vocabulary

ID_BITS = 22
COUNTS = "n_a", "n_b", "n_groups"

_REMEMBERED_BYTES = 32 << 20
_MAY_BE_BLANK = np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))


class AlignmentResult(NamedTuple):
    """Per-text ``COUNTS`` and ``groups`` columns, plus each link's packed ids and text index."""

    columns: dict[str, pa.Array | np.ndarray]
    pairs: np.ndarray
    holders: np.ndarray


class Aligner:
    """Aligns two tokenizations of each text, using a size-bounded cache of word alignments."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self._sides = [
            (vocab.new_encoder(), vocab.spellings) for vocab in (first, second)
        ]
        self._by_word = first.keeps_words_apart and second.keeps_words_apart
        self._forget()

    def __call__(self, batch: pa.Array) -> AlignmentResult:
        words, bounds = self._words(batch)
        dict_encoded = words.dictionary_encode()
        cache_rows = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]

        def sum_per_text(name: str) -> np.ndarray:
            values = self._known[name].to_numpy(zero_copy_only=False)[cache_rows]
            return np.diff(arrays.counts_to_offsets(values)[bounds])

        is_lossless = sum_per_text("is_altered") == 0
        word_counts = np.diff(bounds)
        cache_rows, bounds = cache_rows[
            is_lossless.repeat(word_counts)
        ], arrays.counts_to_offsets(word_counts * is_lossless)
        columns = {name: sum_per_text(name) for name in COUNTS}
        columns["groups"] = _join_strings(
            self._known["groups"].take(cache_rows), bounds, ";"
        )
        pairs = self._known["pairs"].take(cache_rows).flatten().to_numpy()
        return AlignmentResult(
            columns, pairs, np.arange(len(batch)).repeat(sum_per_text("n_links"))
        )

    def _words(self, batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space and split before each word's leading space."""
        data, bounds = arrays.flatten_bytes(batch)
        sizes = np.diff(bounds)
        data = np.insert(data, bounds[:-1][sizes > 0], ord(" "))
        bounds = arrays.counts_to_offsets(sizes + (sizes > 0))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = data == ord(" ")
            is_boundary[1:-2] = (
                is_space[1:-1] & ~is_space[:-2] & ~_MAY_BE_BLANK[data[2:]]
            )
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        return arrays.build_binary_column(
            data, word_offsets
        ), word_offsets.searchsorted(bounds)

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._known = self._align(pa.array([], pa.binary()))

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct word, aligning and caching any new words first."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_to_row = self._rows
        row_iter = (
            word_to_row.setdefault(word, len(word_to_row))
            for word in words.to_numpy(False)
        )
        cache_rows = np.fromiter(row_iter, np.int64, len(words))
        new_alignments = self._align(words.filter(cache_rows >= len(self._known)))
        self._known = pa.concat_batches([self._known, new_alignments])
        return cache_rows

    def _align(self, words: pa.Array) -> pa.RecordBatch:
        """Return one row per word. Words that fail either tokenizer's round trip get no tokens."""
        strings = [word.decode(errors="replace") for word in words.to_numpy(False)]
        encoded = [
            pa.array(encode(strings), pa.list_(pa.int64())) for encode, _ in self._sides
        ]
        is_altered = np.zeros(len(words), bool)
        for id_lists, (_, token_bytes) in zip(encoded, self._sides):
            decoded = _join_strings(
                token_bytes.take(id_lists.flatten()), id_lists.offsets, b""
            )
            is_altered |= pc.not_equal(decoded, words).to_numpy(False)

        token_ids = [id_lists.filter(~is_altered).flatten() for id_lists in encoded]
        token_ends = [
            arrays.flatten_bytes(token_bytes.take(ids))[1][1:]
            for ids, (_, token_bytes) in zip(token_ids, self._sides)
        ]
        word_ends = arrays.counts_to_offsets(
            pc.binary_length(words).to_numpy() * ~is_altered
        )
        group_ends = np.intersect1d(*token_ends, assume_unique=True)
        link_ends = np.union1d(*token_ends)
        ids_a, ids_b = (
            ids.to_numpy()[ends.searchsorted(link_ends)]
            for ids, ends in zip(token_ids, token_ends)
        )
        group_offsets = np.append(0, group_ends)
        group_id_strings = (
            _join_strings(
                ids.cast(pa.string()), ends.searchsorted(group_offsets, "right"), ","
            )
            for ids, ends in zip(token_ids, token_ends)
        )
        bounds = {
            name: ends.searchsorted(word_ends, "right")
            for name, ends in zip(
                [*COUNTS, "n_links"], [*token_ends, group_ends, link_ends]
            )
        }
        groups = pc.binary_join_element_wise(*group_id_strings, "|")
        return pa.record_batch(
            {
                **{name: np.diff(offsets) for name, offsets in bounds.items()},
                "is_altered": is_altered,
                "word": words,
                "groups": _join_strings(groups, bounds["n_groups"], ";"),
                "pairs": pa.LargeListArray.from_arrays(
                    bounds["n_links"], ids_a << ID_BITS | ids_b
                ),
            }
        )


def _join_strings(
    values: pa.Array, bounds: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(np.asarray(bounds, np.int64), values)
    return pc.binary_join(lists, separator)
