"""Align the tokens of two tokenizers, per document and across a corpus.

Alignments are used to transfer labels, logits or embeddings between models with different
vocabularies. A single pass aligns the texts (:mod:`gradehouse.llm.aligner`) and builds an inverted
index from token id pairs to document bitmaps (:mod:`gradehouse.llm.pair_bitmaps`). Pair counts are
popcounts of those bitmaps, and the same postings map the counts back to the documents.

Texts and individual links are never shuffled. Even a pair that occurs in every document produces
only one row per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    isnotnull,
    lit,
    shiftright,
    split,
    split_part,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradehouse.llm import arrays
from gradehouse.llm.aligner import COUNTS, ID_BITS, Aligner
from gradehouse.llm.corpus import CheckpointManager, select_texts
from gradehouse.llm.pair_bitmaps import SLOTS, SparseBitmaps
from gradehouse.llm.vocabularies import Vocabulary

SCORE_COLUMNS = "n_links", "n_best", "count_sum"

_SLOT_KEY = ["shard", "slot"]
_DOCUMENT_FIELDS = {
    **dict.fromkeys(["slot", "doc_id", *COUNTS], pa.int64()),
    "groups": pa.string(),
}
_POSTING_FIELDS = {
    **dict.fromkeys(["pair", "documents", "links"], pa.int64()),
    **dict.fromkeys(["addresses", "words"], pa.binary()),
}
_COMBINED_SCHEMA = pa.schema(
    {"shard": pa.int64(), **_DOCUMENT_FIELDS, **_POSTING_FIELDS}
)


@dataclass(frozen=True)
class AlignmentIndex:
    """The materialized ``alignments``, ``postings`` and per-pair ``totals`` of a corpus."""

    alignments: DataFrame
    postings: DataFrame
    totals: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return the ``documents`` and ``links`` counts for each linked id pair ``a``, ``b``.

        ``is_best`` marks the pairs with the highest document count for each ``a``, including ties.
        """
        a = shiftright("pair", ID_BITS)
        b = col("pair") % (1 << ID_BITS)
        return self.totals.select(
            a.alias("a"), b.alias("b"), "documents", "links", "is_best"
        )

    def scored_documents(self) -> DataFrame:
        """Return each document with its alignment scores.

        The columns are ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and
        ``SCORE_COLUMNS``. ``n_best`` counts how many of the document's ``n_links`` are best pairs.
        ``count_sum`` sums the document frequency of each link's pair, so low values indicate
        unusual alignments.
        """
        weights = self.postings.select("shard", "pair").join(
            self.totals.drop("links"), "pair"
        )
        bitmaps = self.postings.select("shard", "pair", "addresses", "words")
        # Both sides derive from the same table, so re-alias the columns to avoid ambiguity.
        left, right = (
            df.toDF(*df.columns).groupBy("shard") for df in (bitmaps, weights)
        )
        cogrouped = left.cogroup(right)
        schema = ", ".join(f"{name} long" for name in (*_SLOT_KEY, *SCORE_COLUMNS))
        with CheckpointManager(self.postings.sparkSession) as checkpoint:
            scores = checkpoint.keep(
                cogrouped.applyInArrow(_score_shard, schema), "alignment-scores"
            )
        # Scores have one row per document, so avoid a broadcast join even if their files are small.
        scored = self.alignments.join(scores.hint("merge"), _SLOT_KEY, "left")
        return scored.drop(*_SLOT_KEY).fillna(0, list(SCORE_COLUMNS))


def index_alignments(
    docs: DataFrame,
    first: Vocabulary,
    second: Vocabulary,
    *,
    stored: Callable[[Column], Column] = lambda groups: groups,
    slice_bytes: int = 2 << 20,
    shard_words: int = 1 << 20,
) -> AlignmentIndex:
    """Tokenize each text with both vocabularies, align the tokens and index the links.

    Each text is prefixed with a space before encoding. Its ``groups`` have the format
    ``a1,a2|b1;a3|b2,b3``; see :func:`parse_groups`. They can be several times the size of the
    text, so use ``stored`` to reduce them before they are written. Each task aligns
    ``slice_bytes`` at a time and starts a new shard after ``shard_words`` bitmap words.

    A text gets no tokens, zero counts and empty ``groups`` if it is null or empty, or if either
    tokenization does not round-trip exactly. Long texts are aligned in full using linear memory.
    Every row counts as a document, including duplicates and rows with a null id. Other columns
    are ignored.
    """
    if max(len(first.spellings), len(second.spellings)) > 1 << ID_BITS:
        raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same task attempt writes both documents and postings, so their slots are consistent.
        shard_ids = count(TaskContext.get().partitionId() << 32)
        aligner = Aligner(first, second)
        shard_id, next_slot, bitmaps = next(shard_ids), 0, []
        for batch in arrays.split_batches(batches, slice_bytes):
            if (
                next_slot + len(batch) > SLOTS
                or sum(len(bitmap.words) for bitmap in bitmaps) >= shard_words
            ):
                yield _rows(shard_id, SparseBitmaps.merged(bitmaps).postings())
                shard_id, next_slot, bitmaps = next(shard_ids), 0, []
            columns, pairs, doc_indices = aligner(batch["text"])
            bitmaps.append(SparseBitmaps.of_links(pairs, next_slot + doc_indices))
            slots = next_slot + np.arange(len(batch))
            next_slot = next_slot + len(batch)
            yield _rows(shard_id, {"slot": slots, "doc_id": batch["doc_id"], **columns})
        if bitmaps:
            yield _rows(shard_id, SparseBitmaps.merged(bitmaps).postings())

    indexed = select_texts(docs).mapInArrow(
        index_partition, from_arrow_schema(_COMBINED_SCHEMA)
    )
    with CheckpointManager(docs.sparkSession) as checkpoint:
        combined = checkpoint.keep(
            indexed.withColumn("groups", stored(col("groups"))), "alignments"
        )
        postings = combined.where(isnotnull("pair")).select("shard", *_POSTING_FIELDS)
        sums = (F.sum(name).alias(name) for name in ("documents", "links"))
        max_documents = F.max("documents").over(
            Window.partitionBy(shiftright("pair", ID_BITS))
        )
        totals = postings.groupBy("pair").agg(*sums)
        totals = checkpoint.keep(
            totals.withColumn("is_best", col("documents") == max_documents),
            "token-pairs",
        )
    alignments = combined.where(isnotnull("slot")).select("shard", *_DOCUMENT_FIELDS)
    return AlignmentIndex(alignments, postings, totals)


def parse_groups(groups: Column) -> Column:
    """Parse ``groups`` into an array of structs whose ``a`` and ``b`` ids cover the same span."""

    def parse_ids(group: Column, part_num: int) -> Column:
        return split(split_part(group, lit("|"), lit(part_num)), ",").cast("array<int>")

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, 2).alias("b")
        ),
    )


def _rows(shard_id: int, columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """Build a batch of a shard's document or posting rows, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    columns = {"shard": np.full(num_rows, shard_id), **columns}
    all_columns = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _COMBINED_SCHEMA
    ]
    return pa.record_batch(all_columns, schema=_COMBINED_SCHEMA)


def _score_shard(
    key: tuple[pa.Scalar, ...], postings: pa.Table, weights: pa.Table
) -> pa.Table:
    weights = weights.sort_by("pair")
    pairs, is_best, doc_counts = (
        weights[name].to_numpy() for name in ("pair", "is_best", "documents")
    )
    link_weights = np.array([np.ones_like(doc_counts), is_best, doc_counts], np.int64)
    sums = SparseBitmaps.of_postings(postings).sums_over_links(pairs, link_weights)
    slots = np.flatnonzero(sums[0])
    key_columns = {"shard": np.full_like(slots, key[0].as_py()), "slot": slots}
    return pa.table(key_columns | dict(zip(SCORE_COLUMNS, sums[:, slots])))
