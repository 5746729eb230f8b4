"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the node with the smallest hash in its neighbourhood.
The graph shrinks by a constant fraction per iteration regardless of topology, so a chain of n
edges takes about log n iterations rather than n, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gradehouse.runtime import Staging, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``a``, ``b``) to another node.

    Each component is identified by one of its nodes.
    """
    with Staging(input_edges.sparkSession) as stage:
        edges = stage(_normalize_edges(input_edges))
        mappings = []
        while not mappings or not edges.isEmpty():
            targets = stage(_find_merge_targets(edges, seed=len(mappings)))
            edges = stage(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", targets), "b", targets)
                )
            )
            mappings.append(targets)

        # Compose the mappings in reverse, smallest first, so that only the final join is large.
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components)
        return materialize(components, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("component").alias("merged"))
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("merged", column)
    )
    return relabelled.select(*df.columns)
