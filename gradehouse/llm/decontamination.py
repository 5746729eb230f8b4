"""Benchmark contamination detection using suffix arrays over the training documents.

Each task indexes its documents one shard at a time and binary-searches for every suffix of every
benchmark item, giving the longest exact match and its positions. A suffix is skipped if its leading
words contain a bigram that is absent from the shard. The search never shuffles documents.

The benchmark is broadcast in size-limited blocks. If there is more than one, the suffix arrays are
checkpointed and searched once per block, so the corpus is indexed only once.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
A benchmark has ``item_id`` and ``text`` columns. Ids are compared as strings, rows sharing an id
form one item, and a null id becomes the empty string. Null text is treated as empty on both sides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gradehouse.llm import arrays
from gradehouse.llm.arrays import SPANS_TYPE, TokenizedBatch
from gradehouse.llm.corpus import (
    ROW_KEY,
    CheckpointManager,
    wrap_rows,
    row_key,
    select_texts,
)
from gradehouse.llm.id_bitmaps import attach_verdicts
from gradehouse.llm.shard_index import (
    STORAGE_OPTIONS,
    SHARD_SCHEMA,
    ShardIndex,
    encode_words,
    remap_tokens,
    tokenize_words,
)
from gradehouse.llm.suffix_search import END, SuffixIndex

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_HITS_SCHEMA = (
    f"doc_id long, doc long, version long, n_words long, hits {SPANS_TYPE}, items array<string>,"
    " longest_words long, longest_start long"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start long, n_words long, doc_id long, doc_start long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where documents match ``window`` consecutive words of an item, or all of a shorter one.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, the merged ``hits`` as ranges of
    word positions, the number of words they cover as ``n_hit``, the sorted ids of the matched
    ``items``, and ``contaminated``. ``longest_words`` (0 if none) and ``longest_start`` describe the
    longest exact match with any item that starts at a matching window; ties go to the earliest.
    Null and duplicate ids get no special treatment, and long text is searched in full.
    """
    n_hit = aggregate(
        "hits", lit(0).cast("long"), lambda acc, hit: acc + hit.stop - hit.start
    )
    return _find_hits(docs, benchmark, window, block_bytes).select(
        "doc_id",
        "n_words",
        "hits",
        n_hit.alias("n_hit"),
        "items",
        (size("hits") > 0).alias("contaminated"),
        "longest_words",
        "longest_start",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag.

    If the benchmark fits in one block, rows are searched and filtered in a single pass.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    if other_blocks:
        hits_df = _find_hits(docs, benchmark, window, block_bytes)
        flagged_df = attach_verdicts(
            wrap_rows(docs), hits_df.withColumn("verdict", size("hits") > 0)
        )
        return flagged_df.filter(col("verdict") == 0).select("row.*")
    broadcast = _broadcast_block(first_block)

    @arrow_udf("boolean")
    def is_contaminated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = _BenchmarkBlock(broadcast.value)
        record_batches = (pa.record_batch({"text": batch}) for batch in batches)
        for batch in arrays.split_batches(record_batches, SHARD_BYTES):
            yield pa.array(_ShardSearch(block.index_of(batch), block).is_hit(window))

    return docs.filter(~is_contaminated(coalesce("text", lit(""))))


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each benchmark suffix's longest exact match in the corpus, of at least ``min_words``.

    Returns ``item_id``, the suffix's ``item_start``, the match's ``n_words``, and the ``doc_id`` and
    ``doc_start`` of its first occurrence. Positions are 0-based word offsets; null ids sort first.
    """
    with CheckpointManager(docs.sparkSession) as checkpoint:
        block_results = _search_benchmark_blocks(
            checkpoint,
            docs,
            benchmark,
            block_bytes,
            lambda shard: shard.longest(min_words),
            _LONGEST_MATCH_SCHEMA,
        )
        best_match = F.min(
            struct((-col("n_words")).alias("shortfall"), "doc_id", "doc_start")
        )
        by_suffix = reduce(DataFrame.union, block_results).groupBy(
            "item_id", "item_start"
        )
        return checkpoint.keep(
            by_suffix.agg(
                F.max("n_words").alias("n_words"),
                best_match["doc_id"].alias("doc_id"),
                best_match["doc_start"].alias("doc_start"),
            ),
            "longest-matches",
        )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    with CheckpointManager(docs.sparkSession) as checkpoint:
        block_results = _search_benchmark_blocks(
            checkpoint,
            docs,
            benchmark,
            block_bytes,
            lambda shard: shard.hits(window),
            _HITS_SCHEMA,
        )
        return checkpoint.keep(
            (
                _merge_passes(block_results)
                if len(block_results) > 1
                else block_results[0]
            ),
            "contamination",
        )


def _merge_passes(passes: list[DataFrame]) -> DataFrame:
    """Merge the hits and items of all passes onto the rows of the first pass."""
    contaminated_df = reduce(DataFrame.union, passes).filter(size("hits") > 0)
    hit_positions = flatten(
        transform("hits", lambda hit: sequence(hit.start, hit.stop - 1))
    )
    match_order = struct(-col("longest_words"), "longest_start")
    merged_df = contaminated_df.groupBy(*ROW_KEY).agg(
        sort_array(flatten(collect_set(hit_positions))).alias("words"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        F.max("longest_words").alias("longest_words"),
        min_by("longest_start", match_order).alias("longest_start"),
    )
    next_positions = transform("words", lambda position: position + 1)
    hits = arrays_zip(
        array_except("words", next_positions).alias("start"),
        array_except(next_positions, "words").alias("stop"),
    )
    joined_df = (
        passes[0].select("doc_id", *ROW_KEY, "n_words").join(merged_df, ROW_KEY, "left")
    )
    return (
        joined_df.fillna({"longest_words": 0})
        .withColumns(
            {"hits": coalesce(hits, array()), "items": coalesce("items", array())}
        )
        .drop("words")
    )


def _search_benchmark_blocks(
    checkpoint: CheckpointManager,
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    search_fn: Callable[[_ShardSearch], pa.RecordBatch],
    schema: str,
) -> list[DataFrame]:
    """Apply ``search_fn`` to every shard and return one checkpointed table per benchmark block."""
    corpus = select_texts(docs).select("doc_id", *row_key(), "text")
    blocks = _split_benchmark(benchmark, block_bytes)
    if is_preindexed := len(blocks) > 1:
        corpus = checkpoint(
            corpus.mapInArrow(_serialize_shard_indexes, SHARD_SCHEMA), STORAGE_OPTIONS
        )

    def search_block(items: DataFrame) -> DataFrame:
        broadcast = _broadcast_block(items)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = _BenchmarkBlock(broadcast.value)
            if is_preindexed:
                shards = ShardIndex.restored(batches)
            else:
                shards = map(block.index_of, _iter_shards(batches))
            return (search_fn(_ShardSearch(shard, block)) for shard in shards)

        result_df = checkpoint(corpus.mapInArrow(search_partition, schema))
        broadcast.unpersist()
        return result_df

    return list(map(search_block, blocks))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, SHARD_BYTES):
        yield batch.sort_by("doc_id", null_placement="at_start")


def _serialize_shard_indexes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (ShardIndex.of(shard).stored() for shard in _iter_shards(batches))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark and hash-partition it into blocks of about ``block_bytes``."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text").fillna("").distinct()
    )
    (total_bytes,) = items.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_block(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow())


class _BenchmarkBlock:
    """A tokenized benchmark block, with one entry per item suffix."""

    def __init__(self, items: pa.Table):
        words = tokenize_words(items["text"])
        self.ids = pc.unique(items["item_id"]).sort()
        self.starts, row_offsets = words.spaced()
        self.vocabulary = pc.unique(words.hashes())
        self.tokens = encode_words(words, self.vocabulary)
        row_indices = words.holders()
        self.items = pc.index_in(items["item_id"], self.ids).to_numpy()[row_indices]
        self.item_starts = self.starts - row_offsets[row_indices]
        self.item_lengths = words.counts[row_indices]
        self.lengths = self.item_lengths - self.item_starts
        self._depth = words.counts.max(initial=0)

    @cached_property
    def index(self) -> SuffixIndex:
        return SuffixIndex(self.tokens, self._depth)

    def index_of(self, docs: pa.RecordBatch) -> ShardIndex:
        """Index ``docs``, limited to this block's vocabulary and maximum item length."""
        return ShardIndex.of(docs, self.vocabulary, self._depth)


class _ShardSearch:
    """Searches one shard's suffix array for the suffixes of one benchmark block."""

    def __init__(self, shard: ShardIndex, block: _BenchmarkBlock):
        self._shard, self._tests = shard, block
        self._docs = shard.keys
        self._bounds = shard.bounds
        self._index = shard.suffixes
        unknown_token = len(shard.vocabulary) + 1
        self._asked = remap_tokens(
            block.tokens, block.vocabulary, shard.vocabulary, unknown_token
        )

    def longest(self, min_words: int) -> pa.RecordBatch:
        block = self._tests
        suffixes, lengths = self._matches(
            np.full_like(block.lengths, max(1, min_words))
        )
        ranks = self._index.ranks(self._asked, block.starts[suffixes], lengths)
        ranges, range_indices = np.unique(
            np.column_stack(ranks), axis=0, return_inverse=True
        )
        first_positions = [self._index.order[low:high].min() for low, high in ranges]
        positions = np.array(first_positions, np.int64)[range_indices]
        doc_indices = self._holders(positions)
        return pa.record_batch(
            {
                "item_id": block.ids.take(block.items[suffixes]),
                "item_start": block.item_starts[suffixes],
                "n_words": lengths,
                "doc_id": self._docs["doc_id"].take(doc_indices),
                "doc_start": positions - self._bounds[doc_indices],
            }
        )

    def is_hit(self, window: int) -> np.ndarray:
        positions = self._occurrences(window)[2]
        return (
            np.bincount(self._holders(positions), minlength=len(self._bounds) - 1) > 0
        )

    def hits(self, window: int) -> pa.RecordBatch:
        block = self._tests
        suffixes, suffix_ngrams, positions, ngram_ids, lengths = self._occurrences(
            window
        )
        starts, stops = arrays.merged(positions, positions + lengths)
        ngrams_by_doc = _collect_distinct_by_group(
            self._holders(positions), ngram_ids, len(self._docs)
        )
        items_by_ngram = _collect_distinct_by_group(
            suffix_ngrams, block.items[suffixes], suffix_ngrams.max(initial=0) + 1
        )
        items_by_doc = [
            np.unique(
                np.concatenate(
                    [items_by_ngram[ngram] for ngram in doc_ngrams] or [doc_ngrams]
                )
            )
            for doc_ngrams in ngrams_by_doc
        ]
        item_offsets = arrays.counts_to_offsets(list(map(len, items_by_doc))).astype(
            np.int32
        )
        hit_columns = {
            "n_words": np.diff(self._bounds) - 1,
            "hits": arrays.build_span_lists(starts, stops, self._bounds),
            "items": pa.ListArray.from_arrays(
                item_offsets, block.ids.take(np.concatenate(items_by_doc))
            ),
            **self._longest_quotations(positions),
        }
        return pa.record_batch(
            {name: self._docs[name] for name in ("doc_id", *ROW_KEY)} | hit_columns
        )

    def _matches(self, min_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes whose longest match reaches ``min_lengths``, and the match lengths."""
        block = self._tests
        suffixes = np.flatnonzero(block.lengths >= min_lengths)
        starts = block.starts[suffixes]
        suffixes = suffixes[
            self._shard.may_hold(self._asked, starts, min_lengths[suffixes])
        ]
        lengths = self._index.longest(
            self._asked, block.starts[suffixes], block.lengths[suffixes]
        )
        is_long_enough = lengths >= min_lengths[suffixes]
        return suffixes[is_long_enough], lengths[is_long_enough]

    def _occurrences(self, window: int) -> tuple[np.ndarray, ...]:
        """Find all occurrences of the block's n-grams in the shard.

        Returns the matching suffixes and their n-gram ids, then the position, n-gram id and length
        of each occurrence. An occurrence is listed once, however many items contain its n-gram.
        """
        block = self._tests
        lengths = np.minimum(block.item_lengths, window)
        suffixes, _ = self._matches(lengths)
        lengths = lengths[suffixes]
        low, high = self._index.ranks(self._asked, block.starts[suffixes], lengths)
        _, first_indices, suffix_ngrams, _ = np.unique_all(low * (window + 1) + lengths)
        counts = (high - low)[first_indices]
        positions = self._index.order[arrays.concat_ranges(low[first_indices], counts)]
        ngram_ids = np.arange(len(first_indices)).repeat(counts)
        return (
            suffixes,
            suffix_ngrams,
            positions,
            ngram_ids,
            lengths[first_indices][ngram_ids],
        )

    def _longest_quotations(
        self, positions: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Extend each hit as far as it matches any item, and return the longest per document."""
        max_lengths, starts = np.zeros((2, len(self._docs)), np.int64)
        if len(positions):
            shard, block = self._shard, self._tests
            tokens = remap_tokens(shard.tokens, shard.vocabulary, block.vocabulary, END)
            ends = np.flatnonzero(tokens == END)
            remaining_words = ends[ends.searchsorted(positions)] - positions
            lengths = block.index.longest(tokens, positions, remaining_words)
            doc_indices = self._holders(positions)
            order = np.lexsort((positions, -lengths, doc_indices))
            best = order[arrays.find_runs(doc_indices[order])[0]]
            max_lengths[doc_indices[best]] = lengths[best]
            starts[doc_indices[best]] = (
                positions[best] - self._bounds[doc_indices[best]]
            )
        return {
            "longest_words": max_lengths,
            "longest_start": pa.array(starts, mask=max_lengths == 0),
        }

    def _holders(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1


def _collect_distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Return the distinct values in each of ``n_groups`` groups."""
    pairs = np.unique(group_ids << 32 | values)
    return np.split(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(1, n_groups) << 32)
    )
