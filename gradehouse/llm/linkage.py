"""Connected components of linked documents, each labelled with its minimum id.

Edges are first contracted within shards of bounded size. This removes most edges of a dense
component, and gives the final result when all edges fit in one shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from gradehouse.llm.corpus import CheckpointManager
from gradehouse.operators.components import connected_components
from gradehouse.operators.salting import salted_join

SHARD_LINKS = 1_000_000


def find_connected_components(
    checkpoint: CheckpointManager, links: DataFrame
) -> DataFrame:
    """Return ``node`` and ``class`` (component id) for every id in the two columns of ``links``."""
    links = links.toDF("a", "b")
    num_shards = max(1, math.ceil(links.count() / SHARD_LINKS))
    sharded = links.withColumn("shard", pmod(xxhash64("a", "b"), lit(num_shards)))
    contracted = checkpoint(
        sharded.groupBy("shard").applyInArrow(_contract_edges, "node long, class long")
    )
    if num_shards == 1:
        return contracted

    components = connected_components(contracted.toDF("a", "b"))
    by_component = components.groupBy("component")
    labels = checkpoint(
        by_component.agg(F.min("node").alias("class"), count("*").alias("count"))
    )
    labelled = salted_join(components, labels, ["component"], "inner", labels)
    return checkpoint(labelled.select("node", "class"))


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each node to its component's minimum id using hooking and pointer jumping."""
    nodes, edges = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return pa.table({"node": nodes, "class": nodes[roots]})
