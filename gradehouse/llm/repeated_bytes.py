"""Exact substring deduplication using suffix arrays.

The rule follows Lee et al. (2022). A corpus-wide suffix array does not fit on one machine, so the
data is first partitioned to co-locate equal substrings. Each substring of ``length`` bytes has an
*anchor* (a minimizer): the smallest hash among its k-grams, for some shorter k. Consecutive
substrings with the same anchor form a *piece*. Equal substrings have equal anchors, so a suffix
array over one anchor's distinct pieces finds all of their duplicates, and an anchor with a single
piece needs no suffix array.

A skewed anchor with too many distinct pieces, such as one at the edge of a passage shared by
millions of documents, is not sorted. Its pieces are split again using longer k-grams until every
group is small.

Each stage outputs the *unique* substrings rather than the duplicates. These have exactly one
position each, so no stage has to join its results back to every copy of a text.

Repeated word passages are found with the same algorithm, after encoding each word as a short hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gradehouse.llm import arrays
from gradehouse.llm.corpus import (
    ROW_KEY,
    CheckpointManager,
    row_key,
    compute_shard_count,
    select_texts,
)
from gradehouse.llm.lyndon import build_suffix_arrays
from gradehouse.operators.salting import salted_join

_SEGMENT_KEY = [*ROW_KEY, "origin"]
_PIECES_SCHEMA = "doc long, version long, origin long, start long, stop long, anchor long, digest long"
_RANGES_SCHEMA = "doc long, version long, start long, stop long"

_ANCHOR_SHRINK_FACTOR = 6
_WORD_CODE_DTYPE = np.dtype("<u2")
_COMPARISON_BATCH_SIZE = 1 << 12


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    *,
    passage_words: int | None = None,
    group_bytes: int = 16 << 10,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every UTF-8 substring of ``length`` bytes that occurs more than once, even nearby.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` before removal, the maximal
    ``removed`` byte ranges and the ``kept`` bytes. ``kept`` is binary because a removal may split a
    character. Duplicates are detected on the original input and never span documents, and all
    occurrences are removed, including the first. Null text is treated as empty. Ids are ignored, so
    duplicate rows count as copies of each other. A very long text is split into pieces by a single
    task, and those pieces are then sorted like any others.

    If ``passage_words`` is set, ``passages`` lists the maximal word ranges covered by duplicated
    n-grams of that many words, ignoring whitespace differences. This reports duplicates that are
    too short to be removed, and does not affect removal. Words are compared by 16-bit hashes, so a
    collision (1 in 65,536) can lengthen a passage, but there are no false negatives.

    Each suffix array covers at most ``group_bytes``, and a task builds ``shard_bytes`` at a time.
    """
    if length < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("length and passage_words must be at least 1")
    docs = select_texts(docs).select(
        "doc_id", *row_key(), col("text").cast("binary").alias("bytes")
    )
    docs_with_runs = docs.join(
        _find_unique_runs(docs, length, group_bytes, shard_bytes), ROW_KEY, "left"
    )
    if passage_words is None:
        return _remove_repeated_spans(docs_with_runs, length)
    passages = _find_repeated_passages(docs, passage_words, group_bytes, shard_bytes)
    passages_col = coalesce("passages", array()).alias("passages")
    # Sort-merge join: passages grow with the corpus, and the texts are already partitioned by key.
    return _remove_repeated_spans(
        docs_with_runs.join(passages.hint("merge"), ROW_KEY, "left"),
        length,
        passages_col,
    )


def _find_repeated_passages(
    docs: DataFrame, min_words: int, group_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find duplicated ranges of at least ``min_words`` words for each distinct row that has any."""
    code_size = _WORD_CODE_DTYPE.itemsize

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.TokenizedBatch(batch["bytes"])
            codes = arrays.build_binary_column(
                words.hashes().astype(_WORD_CODE_DTYPE), words.bounds
            )
            yield batch.select(ROW_KEY).append_column("bytes", codes)

    def to_word_span(span: Column) -> Column:
        start = ceil(span["start"] / code_size)
        stop = floor(span["stop"] / code_size)
        return struct(start.alias("start"), stop.alias("stop"))

    keyed_docs = docs.select(*ROW_KEY, "bytes")
    word_spans = transform(_complement_spans("spans"), to_word_span)
    passages = F.filter(
        word_spans, lambda span: span["stop"] - span["start"] >= min_words
    )
    with CheckpointManager(docs.sparkSession) as checkpoint:
        encoded_docs = checkpoint(
            keyed_docs.mapInArrow(encode_words, keyed_docs.schema)
        )
        unique_runs = _find_unique_runs(
            encoded_docs, min_words * code_size, group_bytes, shard_bytes
        )
        doc_sizes = encoded_docs.select(
            *ROW_KEY, F.length("bytes").cast("long").alias("n_bytes")
        ).distinct()
        doc_spans = doc_sizes.join(unique_runs, ROW_KEY, "left").withColumn(
            "spans", _unique_spans(min_words * code_size)
        )
        doc_passages = checkpoint.keep(
            doc_spans.select(*ROW_KEY, passages.alias("passages")), "passages"
        )
    return doc_passages.filter(F.size("passages") > 0)


def _find_unique_runs(
    docs: DataFrame, length: int, group_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find each row's runs of offsets at which a unique substring of ``length`` bytes starts."""
    segments = docs.filter(F.length("bytes") >= length).select(
        *ROW_KEY, lit(0).cast("long").alias("origin"), "bytes"
    )
    unique_dfs, sortable_dfs = [], []
    with CheckpointManager(docs.sparkSession) as checkpoint:
        for window_size in _iter_anchor_window_sizes(length):
            pieces = _group_pieces_by_anchor(checkpoint, segments, length, window_size)
            unique_dfs.append(
                pieces.filter(isnull("group_bytes")).select(*ROW_KEY, "start", "stop")
            )

            candidates = checkpoint(
                _attach_segment_bytes(
                    pieces.dropna(subset="group_bytes"), segments, length
                )
            )
            is_oversized = (col("group_bytes") > group_bytes) & lit(window_size > 1)
            sortable_dfs.append(candidates.filter(~is_oversized))

            # Emit duplicated pieces twice so the next pass still sees their substrings as repeated.
            segments = candidates.filter(is_oversized).select(
                *ROW_KEY,
                col("start").alias("origin"),
                explode(array_repeat("bytes", 1 + col("copied").cast("int"))).alias(
                    "bytes"
                ),
            )
            if segments.isEmpty():
                break
        unique_dfs.append(
            _find_unique_ranges_by_suffix_array(
                reduce(DataFrame.union, sortable_dfs), length, shard_bytes
            )
        )
        return checkpoint.keep(
            _merge_adjacent_ranges(reduce(DataFrame.union, unique_dfs)),
            "unique-strings",
        )


def _iter_anchor_window_sizes(length: int) -> Iterator[int]:
    """Yield the minimizer window size for each pass, ending with 1 (the whole substring's hash)."""
    window_size = length * 4 // 5
    while window_size > 1:
        yield window_size
        window_size //= _ANCHOR_SHRINK_FACTOR
    yield 1


def _group_pieces_by_anchor(
    checkpoint: CheckpointManager, segments: DataFrame, length: int, window_size: int
) -> DataFrame:
    """Deduplicate pieces, keeping those that may contain a unique substring or rule one out.

    ``start:stop`` is the range of substring start offsets in one occurrence of the piece.
    ``group_bytes`` is null if no other piece has the same anchor.
    """

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 1 << 17):
            yield _build_segment_batch(batch, length, window_size)

    first_occurrence = (
        first(name).alias(name) for name in (*_SEGMENT_KEY, "start", "stop")
    )
    distinct_pieces = checkpoint(
        segments.mapInArrow(split_into_pieces, _PIECES_SCHEMA)
        .groupBy("anchor", "digest")
        .agg((count("*") > 1).alias("copied"), *first_occurrence)
        .drop("digest")
    )
    anchor_groups = checkpoint(
        distinct_pieces.groupBy("anchor")
        .agg(
            count("*").alias("count"),
            F.sum(col("stop") - col("start") + length - 1).alias("group_bytes"),
            every("copied").alias("settled"),
        )
        .filter((col("count") > 1) & ~col("settled"))
    )
    group_sizes = anchor_groups.select("anchor", "group_bytes")
    pieces = salted_join(
        distinct_pieces, group_sizes, ["anchor"], "left", anchor_groups
    )
    pieces = checkpoint(pieces.filter(isnotnull("group_bytes") | ~col("copied")))
    checkpoint.release(distinct_pieces)
    return pieces


def _build_segment_batch(
    segments: pa.RecordBatch, length: int, window_size: int
) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    hashes = _substring_hashes(data, length - window_size + 1)
    anchors, width = hashes, 1
    while width < window_size:
        shift = min(width, window_size - width)
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
        width = width + shift

    # A piece also ends when the anchor's first occurrence leaves the window. The anchor is then at
    # a different offset in each of the piece's substrings, so no two of them are equal.
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        anchors == hashes[: len(anchors)]
    )[:-1]
    substring_stops = offsets[1:] - length + 1
    is_boundary[offsets[:-1]] = is_boundary[substring_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < substring_stops[segment_indices]
    starts, stops, segment_indices = (
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
        segment_indices[in_bounds],
    )

    key_columns = {
        name: segments[name].to_numpy()[segment_indices] for name in _SEGMENT_KEY
    }
    shift = key_columns["origin"] - offsets[segment_indices]
    piece_columns = {
        "start": starts + shift,
        "stop": stops + shift,
        "anchor": arrays.mix(anchors[starts] + window_size).view(np.int64),
        "digest": arrays.hash_byte_ranges(data, starts, stops + length - 1).view(
            np.int64
        ),
    }
    return pa.record_batch(key_columns | piece_columns)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte window by combining its halves. Collisions are harmless."""
    hashes, width = data * arrays.GOLDEN_GAMMA, 1
    for multiplier in (
        arrays.mix(np.arange(1, 1 + (length - 1).bit_length(), dtype=np.uint64)) | 1
    ):
        shift = min(width, length - width)
        combined = hashes[:-shift] * multiplier
        combined += hashes[shift:]
        hashes, width = combined, width + shift
    return hashes


def _attach_segment_bytes(
    pieces: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    start_pos = col("start") - col("origin") + 1
    size = col("stop") - col("start") + length - 1
    piece_bytes = col("bytes").substr(start_pos.cast("int"), size.cast("int"))
    return (
        pieces.join(segments, _SEGMENT_KEY).withColumn("bytes", piece_bytes).distinct()
    )


def _find_unique_ranges_by_suffix_array(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Find the offset ranges of unique substrings using one suffix array per anchor."""
    # A shard needs as many iterations as its largest group, so bucket the groups by size.
    pieces = pieces.withColumn("tier", ceil(log(4.0, "group_bytes")))
    num_shards = lit(1)
    for tier, total_bytes in (
        pieces.groupBy("tier").agg(F.sum(F.length("bytes"))).collect()
    ):
        tier_shards = compute_shard_count(pieces.sparkSession, total_bytes, shard_bytes)
        num_shards = when(col("tier") == tier, tier_shards).otherwise(num_shards)
    return (
        pieces.withColumn("shard", pmod("anchor", num_shards))
        .drop("origin", "group_bytes")
        .groupBy("tier", "shard")
        .applyInArrow(
            lambda shard: _find_unique_substrings(shard, length), _RANGES_SCHEMA
        )
    )


def _find_unique_substrings(pieces: pa.Table, length: int) -> pa.Table:
    pieces = pieces.sort_by("anchor")
    data, offsets = arrays.flatten_bytes(pieces["bytes"])
    run_starts, _ = arrays.find_runs(pieces["anchor"].to_numpy())
    suffix_array = build_suffix_arrays(data, np.append(offsets[run_starts], len(data)))

    is_unique = np.zeros(len(data), bool)
    is_unique[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffix_array = suffix_array[is_unique[suffix_array]]
    substrings = sliding_window_view(data, length)
    for batch_start in range(0, len(suffix_array), _COMPARISON_BATCH_SIZE):
        positions = suffix_array[batch_start : batch_start + _COMPARISON_BATCH_SIZE + 1]
        neighbours = substrings[positions]
        is_duplicate = (neighbours[1:] == neighbours[:-1]).all(axis=1)
        is_unique[positions[1:][is_duplicate]] = is_unique[
            positions[:-1][is_duplicate]
        ] = False

    piece_indices = np.arange(len(pieces)).repeat(np.diff(offsets))
    positions = np.flatnonzero(is_unique & ~pieces["copied"].to_numpy()[piece_indices])
    run_starts, run_lengths = arrays.find_runs(
        positions + piece_indices[positions] - np.arange(len(positions))
    )
    piece_indices = piece_indices[positions[run_starts]]
    starts = (
        positions[run_starts]
        - offsets[piece_indices]
        + pieces["start"].to_numpy()[piece_indices]
    )
    key_columns = {name: pieces[name].to_numpy()[piece_indices] for name in ROW_KEY}
    return pa.table(key_columns | {"start": starts, "stop": starts + run_lengths})


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's disjoint ranges where adjacent, returning ``starts`` and ``stops``."""
    starts = collect_list("start")
    stops = collect_list("stop")
    return ranges.groupBy(*ROW_KEY).agg(
        sort_array(array_except(starts, stops)).alias("starts"),
        sort_array(array_except(stops, starts)).alias("stops"),
    )


def _build_spans(starts: Column, stops: Column) -> Column:
    spans = zip_with(
        starts, stops, lambda a, b: struct(a.alias("start"), b.alias("stop"))
    )
    return F.filter(spans, lambda span: span["start"] < span["stop"])


def _unique_spans(length: int) -> Column:
    """Return the byte ranges in ``[0, n_bytes)`` that are covered only by unique substrings."""
    zero = lit(0).cast("long")
    size = col("n_bytes")
    span_starts = transform(
        "starts", lambda pos: when(pos > 0, pos + length - 1).otherwise(zero)
    )
    span_stops = transform(
        "stops", lambda pos: when(pos + length <= size, pos).otherwise(size)
    )
    return when(size < length, _build_spans(array(zero), array(size))).otherwise(
        coalesce(_build_spans(span_starts, span_stops), array())
    )


def _complement_spans(spans_col: str) -> Column:
    """Return the byte ranges in ``[0, n_bytes)`` outside the sorted spans in ``spans_col``."""
    starts = array_prepend(f"{spans_col}.stop", lit(0).cast("long"))
    return _build_spans(starts, array_append(f"{spans_col}.start", col("n_bytes")))


def _remove_repeated_spans(
    docs: DataFrame, length: int, *extra_cols: Column
) -> DataFrame:
    """Keep the bytes that are covered only by unique substrings."""
    kept_parts = transform(
        "spans",
        lambda span: col("bytes")
        .substr(
            (span["start"] + 1).cast("int"), (span["stop"] - span["start"]).cast("int")
        )
        .cast("string"),
    )
    return (
        docs.withColumn("n_bytes", F.length("bytes").cast("long"))
        .withColumn("spans", _unique_spans(length))
        .select(
            "doc_id",
            "n_bytes",
            _complement_spans("spans").alias("removed"),
            array_join(kept_parts, "").cast("binary").alias("kept"),
            *extra_cols,
        )
    )
