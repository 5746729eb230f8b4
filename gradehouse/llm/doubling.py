"""Passage-level deduplication across documents using prefix doubling.

Following Karp, Miller and Rosenberg (1972), the hash (``name``) of a word window is derived from
the hashes of its two halves, and only windows shared by several documents are extended. With the
defaults the levels are 4, 8, 13, 26, 52, ... words, until no candidates remain; the halves of a
13-word window overlap.

Documents are hash-partitioned into blocks of bounded size. At each level a block sends one query
per distinct candidate, hash buckets of bounded size respond, and the block keeps the shared
candidates. This limits skew: a passage found in a third of all documents costs its bucket only one
entry per block. Queries and responses are shuffled as packed binary without positions; a block
recomputes the same ordering when it processes the responses.

A repeat is longest when measured from its first word, where its copies are preceded by different
words. From the deciding level (``length == window``) on, candidates are therefore thinned to the
windows that start a repeat and the non-overlapping windows that follow them. This finds the same
lengths using one in 13 of a duplicated text's windows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from gradehouse.llm import arrays
from gradehouse.llm.arrays import GOLDEN_GAMMA, SPANS_TYPE, TokenizedBatch
from gradehouse.llm.corpus import CheckpointManager, compute_shard_count, select_texts

_SHARED, _SEEN_EARLIER, _OPENS = 1, 2, 4
_BYTES_PER_WORD = 6

# Below the deciding level a hash collision only retains an extra candidate, so 32 bits are enough.
_APPROX_QUERY_DTYPE = np.dtype([("name", np.uint32)])
_EXACT_QUERY_DTYPE = np.dtype([("name", np.uint64), ("doc_id", np.int64)])
_DECIDING_QUERY_DTYPE = np.dtype([*_EXACT_QUERY_DTYPE.descr, ("lead", np.uint64)])

_MESSAGE_SCHEMA = "bucket long, block long, packed binary"
_STATE_FIELDS = (
    "doc_ids",
    "bounds",
    "longest",
    "places",
    "names",
    "cut_starts",
    "cut_stops",
)
_STATE_SCHEMA = "block long, candidates long, " + ", ".join(
    f"{name} binary" for name in _STATE_FIELDS
)
_RESULT_SCHEMA = f"doc_id long, text string, removed {SPANS_TYPE}, n_words long, n_removed long, longest_repeat long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    first_level: int = 4,
    last_level: int | None = None,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, the remaining ``text``, the ``removed`` ranges
    of word positions, ``n_words`` before removal, ``n_removed`` and ``longest_repeat``. The latter
    is the highest level at which the document repeats an earlier one, or 0. Set ``last_level`` to
    ``window`` to skip the levels that are only needed to compute it.

    Windows are matched against the original input. Null text is treated as empty. Rows with equal
    ids are not deduplicated against each other, and null ids sort last. A very long text is never
    split across blocks.
    """
    if min(window, first_level) < 1:
        raise ValueError("window and first_level must be at least 1")
    spark = docs.sparkSession
    docs = select_texts(docs)
    (total_bytes,) = docs.agg(F.sum(octet_length("text") + _BYTES_PER_WORD)).first()
    version = xxhash64("doc_id", "text")
    block_id = pmod(version, lit(compute_shard_count(spark, total_bytes, block_bytes)))
    blocks = docs.withColumns({"version": version, "block": block_id}).groupBy("block")

    with CheckpointManager(spark) as checkpoint:
        state, n_candidates = None, (total_bytes or 0) // _BYTES_PER_WORD
        # Nearly all windows below the first level repeat, so querying them would prune very little.
        length = min(first_level, window)
        prev_length = length - length // 2
        for iteration in count():
            n_buckets = compute_shard_count(
                spark, n_candidates, max(1, block_bytes // _BYTES_PER_WORD)
            )
            level = _DoublingLevel(
                prev_length, length, window, n_buckets, reads_text=iteration == 0
            )
            prev_state, state = state, checkpoint(
                level.run(state.groupBy("block") if iteration else blocks)
            )
            if iteration:
                checkpoint.release(prev_state)
            (n_candidates,) = state.agg(F.sum("candidates")).first()
            prev_length, length = length, level.next_length
            if not n_candidates or length > max(window, last_level or length):
                break
        spans_df = checkpoint.keep(
            state.select("block", "longest", "cut_starts", "cut_stops"), "passages"
        )
    return blocks.cogroup(spans_df.groupBy("block")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _BlockState:
    """Per-block state: documents, candidate windows and the results of the levels so far.

    ``places`` holds the candidates' word positions in the block, with a gap after each document so
    that no window crosses a document boundary. ``names`` holds their hashes.
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    longest: np.ndarray
    places: np.ndarray
    names: np.ndarray
    cut_starts: np.ndarray
    cut_stops: np.ndarray

    @classmethod
    def from_texts(cls, rows: pa.Table, length: int) -> _BlockState:
        """Build the initial state, with every window of ``length`` words as a candidate."""
        rows = _sort_documents(rows)
        counts, hashes = [], []
        for batch in arrays.split_batches(rows.to_batches()):
            words = TokenizedBatch(batch["text"])
            counts.append(words.counts)
            hashes.append(
                arrays.fast_mix_inplace(arrays.rolling_hashes(words.hashes(), length))
            )
        counts = np.concatenate(counts)
        bounds = arrays.counts_to_offsets(counts + 1)
        n_windows = np.maximum(counts - length + 1, 0)
        positions = arrays.concat_ranges(bounds[:-1], n_windows)
        window_hashes = np.concatenate(hashes).take(
            arrays.concat_ranges(counts.cumsum() - counts, n_windows)
        )
        doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        empty = np.empty(0, np.int64)
        return cls(
            doc_ids,
            bounds,
            np.zeros_like(doc_ids),
            positions,
            window_hashes,
            empty,
            empty,
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> _BlockState:
        block = cls(**{name: _unpack_int64_array(row, name) for name in _STATE_FIELDS})
        return replace(
            block, places=block.places.cumsum(), names=block.names.view(np.uint64)
        )

    def columns(self) -> dict[str, pa.Array]:
        fields = vars(self) | {"places": np.diff(self.places, prepend=0)}
        return {
            name: arrays.build_binary_column(values, [0, len(values)])
            for name, values in fields.items()
        }

    def halves(self, distance: int, is_thinned: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of candidates that are ``distance`` words apart.

        Before thinning, every position between such a pair is also a candidate.
        """
        if is_thinned:
            targets = self.places + distance
            tails = np.searchsorted(self.places, targets)
            heads = np.flatnonzero(self.places.take(tails, mode="clip") == targets)
            return heads, tails[heads]
        shifted = self.places[distance:]
        heads = np.flatnonzero(shifted - self.places[: len(shifted)] == distance)
        return heads, heads + distance

    def extended(
        self, heads: np.ndarray, tails: np.ndarray
    ) -> tuple[_BlockState, np.ndarray]:
        """Combine halves into longer candidates; return the new state and their routing hashes."""
        head = self.names.take(heads)
        tail = self.names.take(tails)
        hashes = arrays.fast_mix_inplace(head * GOLDEN_GAMMA + tail)
        return (
            replace(self, places=self.places.take(heads), names=hashes),
            tail * GOLDEN_GAMMA - head,
        )

    def only(self, selection: np.ndarray) -> _BlockState:
        return replace(self, places=self.places[selection], names=self.names[selection])

    def leads(self) -> np.ndarray:
        """Return, per candidate, the hash of the candidate one word earlier, or 0 if there is none."""
        leads = np.zeros_like(self.names)
        np.copyto(leads[1:], self.names[:-1], where=np.diff(self.places) == 1)
        return leads

    def thinned(self, repeat_starts: np.ndarray, length: int) -> _BlockState:
        """Keep every ``length``-th candidate from each of ``repeat_starts`` up to the next gap."""
        indices = np.arange(len(self.places))
        run_starts, counts = arrays.find_runs(self.places - indices)
        run_offsets = run_starts.repeat(counts)
        stride_ids = run_offsets + (indices - run_offsets) % length
        start_indices = np.searchsorted(self.places, repeat_starts)
        earliest = np.full_like(indices, len(indices))
        np.minimum.at(earliest, stride_ids[start_indices], start_indices)
        return self.only(indices >= earliest[stride_ids])

    def per_candidate(self, doc_values: np.ndarray) -> np.ndarray:
        return doc_values.repeat(np.diff(np.searchsorted(self.places, self.bounds)))


@dataclass(frozen=True)
class _CandidateRuns:
    """A block's candidates sorted into query ``order``, with equal hashes grouped into runs."""

    order: np.ndarray
    routes: np.ndarray
    names: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _DoublingLevel:
    """One doubling iteration, which extends candidates from ``shorter`` to ``length`` words."""

    shorter: int
    length: int
    window: int
    buckets: int
    reads_text: bool

    @property
    def next_length(self) -> int:
        return 2 * self.length if self.is_exact else min(2 * self.length, self.window)

    @property
    def is_exact(self) -> bool:
        return self.length >= self.window

    @property
    def is_deciding(self) -> bool:
        return self.length == self.window

    @property
    def question(self) -> np.dtype:
        if self.is_deciding:
            return _DECIDING_QUERY_DTYPE
        return _EXACT_QUERY_DTYPE if self.is_exact else _APPROX_QUERY_DTYPE

    def run(self, blocks: GroupedData) -> DataFrame:
        queries = blocks.applyInArrow(
            lambda rows: self._ask(rows), _MESSAGE_SCHEMA
        ).groupBy("bucket")
        responses_df = queries.applyInArrow(
            lambda rows: self._answer(rows), _MESSAGE_SCHEMA
        )
        return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            lambda rows, responses: self._keep_survivors(rows, responses), _STATE_SCHEMA
        )

    def _candidates(self, rows: pa.Table) -> tuple[_BlockState, _CandidateRuns]:
        block = (
            _BlockState.from_texts(rows, self.shorter)
            if self.reads_text
            else _BlockState.from_row(rows)
        )
        halves = block.halves(
            self.length - self.shorter, is_thinned=self.length > self.window
        )
        block, routing_hashes = block.extended(*halves)
        routing_hashes, order = arrays.sort_with_indices(routing_hashes)
        hashes = block.names.take(order)
        return block, _CandidateRuns(
            order, routing_hashes, hashes, *arrays.find_runs(hashes)
        )

    def _ask(self, rows: pa.Table) -> pa.Table:
        block, runs = self._candidates(rows)
        queries = np.empty(len(runs.firsts), self.question)
        queries["name"] = runs.names.take(runs.firsts)
        if self.is_exact:
            # Documents are sorted by id, so the first entry of a run has its smallest doc_id.
            queries["doc_id"] = block.per_candidate(block.doc_ids)[
                runs.order[runs.firsts]
            ]
        if self.is_deciding:
            queries["lead"] = _common_lead_per_run(
                block.leads().take(runs.order), runs.firsts
            )
        # Bucket by the separate routing hash, so that more buckets mean fewer hash collisions.
        buckets = (runs.routes.take(runs.firsts) >> 32) * self.buckets >> 32
        starts, _ = arrays.find_runs(buckets)
        return pa.table(
            {
                "bucket": buckets[starts].view(np.int64),
                "block": pa.repeat(rows["block"][0], len(starts)),
                "packed": arrays.build_binary_column(
                    queries, np.append(starts, len(queries))
                ),
            }
        )

    def _answer(self, rows: pa.Table) -> pa.Table:
        packed, bounds = arrays.flatten_bytes(rows["packed"])
        queries = packed.view(self.question)
        hashes, order = arrays.sort_with_indices(queries["name"] * GOLDEN_GAMMA)
        equals_prev = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
        shared = np.flatnonzero(equals_prev[1:] | equals_prev[:-1])
        order = order[shared]
        flags = np.zeros(len(queries), np.uint8)
        flags[order] = _SHARED
        if self.is_exact:
            run_starts, counts = arrays.find_runs(hashes[shared])
            doc_ids = queries["doc_id"][order]
            is_later = doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(counts)
            flags[order[is_later]] |= _SEEN_EARLIER
            if self.is_deciding:
                leads = queries["lead"].copy()
                leads[order] = _common_lead_per_run(leads[order], run_starts).repeat(
                    counts
                )
                flags[leads == 0] |= _OPENS
        responses = arrays.build_binary_column(flags, bounds // self.question.itemsize)
        return pa.table(
            {"bucket": rows["bucket"], "block": rows["block"], "packed": responses}
        )

    def _keep_survivors(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block, runs = self._candidates(rows)
        flags, _ = arrays.flatten_bytes(responses.sort_by("bucket")["packed"])
        repeated = np.flatnonzero((flags & _SHARED > 0) | (runs.counts > 1))
        flags = flags[repeated]
        counts = runs.counts[repeated]
        members = runs.order[arrays.concat_ranges(runs.firsts[repeated], counts)]
        doc_ids = block.per_candidate(block.doc_ids)[members]
        offsets = arrays.counts_to_offsets(counts)
        first_ids = doc_ids[offsets[:-1]]
        last_ids = doc_ids[offsets[1:] - 1]

        if self.is_exact:
            is_later = doc_ids > first_ids.repeat(counts)
            is_later |= (flags & _SEEN_EARLIER > 0).repeat(counts)
            block = self._with_findings(block, block.places[np.sort(members[is_later])])
        is_shared = (flags & _SHARED > 0) | (first_ids < last_ids)
        pruned = block.only(np.sort(members[is_shared.repeat(counts)]))
        if self.is_deciding:
            starts_repeat = is_shared & (flags & _OPENS > 0)
            pruned = pruned.thinned(
                block.places[members[starts_repeat.repeat(counts)]], self.length
            )
        heads, _ = pruned.halves(
            self.next_length - self.length, is_thinned=self.is_exact
        )
        return pa.table(
            {"block": rows["block"][:1], "candidates": [len(heads)]} | pruned.columns()
        )

    def _with_findings(
        self, block: _BlockState, repeat_positions: np.ndarray
    ) -> _BlockState:
        has_repeat = np.diff(np.searchsorted(repeat_positions, block.bounds)) > 0
        longest = np.where(has_repeat, self.length, block.longest)
        if self.length > self.window:
            return replace(block, longest=longest)
        starts, stops = arrays.merged(repeat_positions, repeat_positions + self.length)
        return replace(block, longest=longest, cut_starts=starts, cut_stops=stops)


def _common_lead_per_run(leads: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return, per run, the lead (predecessor hash) common to all members, or 0 if they differ."""
    min_leads = np.minimum.reduceat(leads, run_starts)
    return np.where(min_leads == np.maximum.reduceat(leads, run_starts), min_leads, 0)


def _sort_documents(rows: pa.Table) -> pa.Table:
    """Sort a block's documents into an order that is deterministic across shuffles and retries."""
    return rows.sort_by([("doc_id", "ascending"), ("version", "ascending")])


def _unpack_int64_array(row: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(row[column][0].as_py(), np.int64)


def _remove_spans(rows: pa.Table, found: pa.Table) -> pa.Table:
    rows = _sort_documents(rows)
    words = TokenizedBatch(rows["text"])
    _, bounds = words.spaced()
    starts = _unpack_int64_array(found, "cut_starts")
    stops = _unpack_int64_array(found, "cut_stops")
    doc_indices = np.searchsorted(bounds, starts, "right") - 1

    # Remove each passage with its trailing whitespace, so the surrounding words keep theirs.
    start_bytes = words.starts[starts - doc_indices]
    next_word_starts = np.append(words.starts, len(words.data))[stops - doc_indices]
    sizes = (
        np.minimum(next_word_starts, words.byte_bounds[doc_indices + 1]) - start_bytes
    )
    split_points = np.column_stack((start_bytes, start_bytes + sizes)).ravel()
    output_bytes = np.concatenate(np.split(words.data, split_points)[::2])

    span_offsets = np.searchsorted(starts, bounds)
    output_bounds = words.byte_bounds - arrays.counts_to_offsets(sizes)[span_offsets]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": arrays.build_binary_column(output_bytes, output_bounds).view(
                pa.string()
            ),
            "removed": arrays.build_span_lists(starts, stops, bounds),
            "n_words": words.counts,
            "n_removed": np.diff(
                arrays.counts_to_offsets(stops - starts)[span_offsets]
            ),
            "longest_repeat": _unpack_int64_array(found, "longest"),
        }
    )
