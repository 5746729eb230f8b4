"""Near-duplicate clustering: ProbMinHash, LSH banding, exact verification, connected components.

Buckets are neither capped nor expanded into all pairs:

1. Texts with identical shingles collapse into one *node*, and each node is verified against one
   pivot per bucket. This resolves every bucket whose non-pivot members end up in one cluster.
2. Nodes in unresolved buckets are re-indexed by their rarest shingles, which separates those that
   only share boilerplate, and are verified against the most central node for each shingle.
3. The remaining candidates share an indexed shingle but are in different clusters. They are pruned
   with exact bounds from weights and parity bitmaps (Sandes et al., 2020), and the few that pass
   are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gradehouse.llm import arrays
from gradehouse.llm.corpus import (
    ROW_KEY,
    CheckpointManager,
    wrap_rows,
    row_key,
    select_texts,
)
from gradehouse.llm.id_bitmaps import prefilter_by_ids, attach_verdicts
from gradehouse.llm.linkage import find_connected_components
from gradehouse.llm.probminhash import (
    WeightedShingleSets,
    compute_band_hashes,
    probability_jaccard,
    compute_signatures,
)
from gradehouse.operators.salting import salted_join

_FLOAT_TOLERANCE = 1e-9
_NODES_PER_TILE = 1_000
_PARITY_WORDS = 4
_BAG_KEY = ["bag", "signature"]
_DROP, _KEEP, _KEEP_ONE = range(3)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for pairs exactly at the threshold is 6 in 100,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def max_slack(self) -> float:
        """Upper bound on the sum of two matching texts' unshared-to-shared weight ratios."""
        return 1 / self.threshold - 1 + _FLOAT_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (cluster id) for each row of ``docs``.

    A cluster is a connected component of near-duplicate documents, labelled with its minimum id.
    Null and blank texts are duplicates of each other. Rows that share an id may merge the clusters
    of their texts. A row with a null id creates no edges and has a null ``class_id``. Long texts
    are sketched and compared without truncation.
    """
    return _compute_clusters(docs, similarity).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with the minimum id. Null-id rows are deduplicated by exact text."""
    key_counts = (
        _compute_clusters(docs, similarity)
        .groupBy(*ROW_KEY, "doc_id", "class_id")
        .count()
    )
    representatives = key_counts.filter(col("doc_id") == col("class_id")).groupBy("doc")
    representatives = representatives.agg(
        F.min("version").alias("version"), lit(True).alias("is_first")
    )
    should_keep = isnull("doc_id") | col("is_first")
    is_duplicated = col("count") > 1
    verdict = (
        when(should_keep & is_duplicated, _KEEP_ONE)
        .when(should_keep, _KEEP)
        .otherwise(_DROP)
    )
    verdicts = key_counts.join(representatives, ROW_KEY, "left").withColumn(
        "verdict", verdict
    )

    rows = attach_verdicts(wrap_rows(docs), verdicts)
    unique_rows = rows.filter(col("verdict") == _KEEP).select("row.*")
    if key_counts.filter(is_duplicated).isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("doc"))
    duplicate_rows = rows.filter(col("verdict") == _KEEP_ONE).withColumn(
        "repeat", row_number
    )
    return unique_rows.union(duplicate_rows.filter(col("repeat") == 1).select("row.*"))


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = select_texts(docs)
    with CheckpointManager(docs.sparkSession) as checkpoint:
        sketches = checkpoint(_compute_sketches(docs, similarity))
        nodes = checkpoint(
            sketches.dropna(subset="doc_id")
            .groupBy(*_BAG_KEY, "buckets")
            .agg(F.min("doc_id").alias("node"), count("*").alias("count"))
        )
        members = _find_shared_buckets(
            checkpoint, nodes.select("node", explode("buckets").alias("bucket"))
        )
        candidate_ids = checkpoint(members.select("node").distinct())
        candidates = prefilter_by_ids(
            checkpoint, docs.toDF("node", "text"), candidate_ids, "node"
        )
        candidates = candidates.join(candidate_ids, "node")
        clusters = _BucketClusterer(
            checkpoint, checkpoint(candidates.distinct()), similarity
        ).classes(members)

        bag_clusters = _with_cluster_id(nodes.select(*_BAG_KEY, "node"), clusters)
        rows = salted_join(
            sketches.drop("buckets"), bag_clusters, _BAG_KEY, "left", nodes
        )
        cluster_id = when(isnotnull("doc_id"), col("class")).alias("class_id")
        return checkpoint.keep(
            rows.select("doc_id", *ROW_KEY, cluster_id), "near-duplicates"
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_bands = similarity.bands

    def sketch_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, 1 << 19, max_rows=256):
            shingle_sets = WeightedShingleSets.of(
                batch["text"], similarity.shingle_words
            )
            band_hashes = compute_band_hashes(
                compute_signatures(shingle_sets, num_bands * similarity.band_rows),
                num_bands,
            )
            offsets = np.arange(0, band_hashes.size + 1, num_bands, dtype=np.int32)
            buckets = pa.ListArray.from_arrays(
                offsets, band_hashes.ravel().view(np.int64)
            )
            fingerprints = shingle_sets.sums(
                shingle_sets.shingles.view(np.int64) * shingle_sets.weights
            )
            keys = batch.drop_columns("text")
            yield keys.append_column("bag", pa.array(fingerprints)).append_column(
                "buckets", buckets
            )

    schema = "doc_id long, doc long, version long, bag long, buckets array<long>"
    sketches = docs.select("doc_id", *row_key(), "text").mapInArrow(
        sketch_batches, schema
    )
    return sketches.withColumn("signature", xxhash64("buckets"))


def _find_shared_buckets(
    checkpoint: CheckpointManager, members: DataFrame
) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``pivot`` and ``count``."""
    pivots = checkpoint(
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    return checkpoint(salted_join(members, pivots, ["bucket"], "inner", pivots))


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each ``node``'s cluster id as ``class``. Nodes without edges are singleton clusters."""
    return df.join(clusters, "node", "left").withColumn(
        "class", coalesce("class", "node")
    )


def _parity_sketch() -> Column:
    """Summarize the shingles a node shares with any other node, for :func:`_slack_lower_bound`."""
    node_window = Window.partitionBy("node")
    shingle = col("shingle")
    shared_weight = least(F.sum("share").over(node_window), lit(1.0))
    bit_index = pmod(shingle, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    word_index = pmod(shiftright(shingle, 6), lit(_PARITY_WORDS))
    parity_words = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    )
    return struct(
        (1 / shared_weight - 1).alias("private"),
        (F.min("share").over(node_window) / shared_weight**2).alias("per_shingle"),
        array(*(word.over(node_window) for word in parity_words)).alias("parity"),
    )


def _slack_lower_bound(left: Column, right: Column) -> Column:
    """Bound two nodes' slack from below: each differing parity bit implies an unshared shingle."""
    xor_words = (
        left["parity"][i].bitwiseXOR(right["parity"][i]) for i in range(_PARITY_WORDS)
    )
    hamming_distance = sum(map(bit_count, xor_words))
    min_shingle_cost = least(left["per_shingle"], right["per_shingle"])
    return left["private"] + right["private"] + hamming_distance * min_shingle_cost


class _BucketClusterer:
    """Builds clusters from LSH buckets, given the ``text`` of each ``node`` in them."""

    def __init__(
        self,
        checkpoint: CheckpointManager,
        node_texts: DataFrame,
        similarity: SimilarityConfig,
    ):
        self._step = checkpoint
        self._texts = node_texts
        self._similarity = similarity

    def classes(self, members: DataFrame) -> DataFrame:
        non_pivots = members.filter(col("node") != col("pivot"))
        clusters = find_connected_components(self._step, self._verified(non_pivots))
        non_pivots = _with_cluster_id(non_pivots.filter(col("count") > 2), clusters)
        unresolved_buckets = self._step(
            non_pivots.groupBy("bucket", "count")
            .agg((F.min("class") < F.max("class")).alias("is_mixed"))
            .filter("is_mixed")
        )
        if not unresolved_buckets.count():
            return clusters

        unresolved_members = salted_join(
            non_pivots, unresolved_buckets, ["bucket"], "left_semi", unresolved_buckets
        )
        shingle_index = self._under_rare_shingles(
            unresolved_members.select("node", "class").distinct()
        )
        clusters = self._joined_by(
            shingle_index.filter(col("class") != col("pivot_class")), clusters
        )
        return self._joined_by(
            self._pairs_across_classes(shingle_index, clusters), clusters
        )

    def _joined_by(self, pairs: DataFrame, clusters: DataFrame) -> DataFrame:
        edges = self._verified(pairs)
        return (
            find_connected_components(self._step, clusters.union(edges))
            if edges.count()
            else clusters
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return distinct (``pivot``, ``node``) pairs whose exact similarity meets the threshold."""
        shingle_words = self._similarity.shingle_words
        threshold = self._similarity.threshold

        def verify_batches(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches):
                pivot_sets, node_sets = WeightedShingleSets.of(
                    batch["pivot_text"], shingle_words
                ), WeightedShingleSets.of(batch["text"], shingle_words)
                scores = [
                    probability_jaccard(pivot_sets[i], node_sets[i])
                    for i in range(len(batch))
                ]
                is_match = np.array(scores) >= threshold - _FLOAT_TOLERANCE
                yield batch.select(["pivot", "node"]).filter(is_match)

        pairs = self._step(pairs.select("pivot", "node").distinct())
        if not pairs.count():
            return pairs
        pivot_texts = self._texts.toDF("pivot", "pivot_text")
        with_pivot_text = salted_join(
            pairs, pivot_texts, ["pivot"], "inner", pairs.groupBy("pivot").count()
        )
        # Join on node last so that a skewed pivot's pairs are verified across many partitions.
        text_pairs = with_pivot_text.join(self._texts, "node")
        return self._step(
            text_pairs.mapInArrow(verify_batches, "pivot long, node long")
        )

    def _under_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Index each node by every ``shingle`` that could be the rarest shared with a near-duplicate.

        This is prefix filtering: all rarer shingles would then be unshared, and ``slack`` is their
        weight divided by that of the rest. A shingle's ``pivot`` is its minimum-slack node, which
        has no row of its own. Shingles that occur in exactly the same nodes, such as those of one
        passage, share one index key.
        """
        max_slack = self._similarity.max_slack
        shingle_weights = self._step(self._shingle_shares(nodes))
        shared_shingles = self._step(
            shingle_weights.groupBy("shingle")
            .agg(count("*").alias("count"), bit_xor(xxhash64("node")).alias("holders"))
            .filter(col("count") > 1)
        )
        # The window frame includes ties, so shingles with the same node set get the same slack.
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "holders")
        slack = greatest(1 / F.sum("share").over(frequency_window) - 1, lit(0.0))
        entries = self._step(
            salted_join(
                shingle_weights, shared_shingles, ["shingle"], "inner", shared_shingles
            )
            .withColumns({"slack": slack, "outline": _parity_sketch()})
            .select(
                col("holders").alias("shingle"), "node", "class", "slack", "outline"
            )
            .filter(col("slack") <= max_slack)
            .distinct()
        )
        min_slack_entry = F.min(struct("slack", "node", "class")).alias("central")
        pivots = self._step(
            entries.groupBy("shingle").agg(min_slack_entry, count("*").alias("count"))
        )
        return self._step(
            salted_join(entries, pivots, ["shingle"], "inner", pivots)
            .filter(col("node") != col("central.node"))
            .filter(col("slack") + col("central.slack") <= max_slack)
            .withColumns(
                {"pivot": col("central.node"), "pivot_class": col("central.class")}
            )
            .drop("central", "count")
        )

    def _shingle_shares(self, nodes: DataFrame) -> DataFrame:
        shingle_words = self._similarity.shingle_words

        def explode_shingles(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches):
                shingle_sets = WeightedShingleSets.of(batch["text"], shingle_words)
                row_indices = shingle_sets.holders()
                normalized_weights = (
                    shingle_sets.weights
                    / shingle_sets.sums(shingle_sets.weights)[row_indices]
                )
                keys = batch.select(["node", "class"]).take(row_indices).columns
                columns = [
                    *keys,
                    shingle_sets.shingles.view(np.int64),
                    normalized_weights,
                ]
                yield pa.record_batch(columns, ["node", "class", "shingle", "share"])

        schema = "node long, class long, shingle long, share double"
        return self._texts.join(nodes, "node").mapInArrow(explode_shingles, schema)

    def _pairs_across_classes(
        self, shingle_index: DataFrame, clusters: DataFrame
    ) -> DataFrame:
        """Return candidate pairs that share an indexed shingle and could still merge two clusters.

        Every such pair has a node outside the shingle's largest cluster, so only those nodes probe
        the index.
        """
        entries = _with_cluster_id(
            shingle_index.select("shingle", "node", "slack", "outline"), clusters
        )
        multi_cluster_shingles = self._step(
            entries.groupBy("shingle", "class")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "class")).alias("largest"),
                F.sum("count").alias("count"),
            )
            .filter(col("largest.count") < col("count"))
        )
        entries = salted_join(
            entries,
            multi_cluster_shingles,
            ["shingle"],
            "inner",
            multi_cluster_shingles,
        )
        num_tiles = ceil(col("count") / _NODES_PER_TILE)
        entry = struct("node", "class", "slack", "outline")
        tiled_entries = entries.select(
            "shingle",
            pmod(xxhash64("node"), num_tiles).alias("tile"),
            entry.alias("partner"),
        )
        probes = entries.filter(col("class") != col("largest.class")).select(
            "shingle",
            explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
            entry.alias("own"),
        )
        node_cols = ("own.node", "partner.node")
        max_slack = self._similarity.max_slack
        return (
            probes.join(tiled_entries, ["shingle", "tile"])
            .filter(col("own.class") != col("partner.class"))
            .filter(col("own.slack") + col("partner.slack") <= max_slack)
            .filter(
                _slack_lower_bound(col("own.outline"), col("partner.outline"))
                <= max_slack
            )
            .select(
                least(*node_cols).alias("pivot"), greatest(*node_cols).alias("node")
            )
        )
