"""Test clustering against a pure-Python k-means reference that uses exact integer arithmetic."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gradehouse.llm.centroids import Quantizer, PairwiseBisectors, cluster_embeddings
from tests.llm.corpora import bag

SMALL_GRID = Quantizer(dimensions=3, scale=4)


def nearest_centroid(point, centroids):
    distances = (
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    )
    distance, cluster = min(
        (distance, index) for index, distance in enumerate(distances)
    )
    return cluster, distance


def brute_force(rows, k, iterations, quantizer):
    def sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if len(vector or ()) == quantizer.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    quantized = [
        (vec_id, tuple(math.floor(Fraction(x) * quantizer.scale) for x in vector))
        for vec_id, vector in sorted(valid_rows, key=sort_key)
    ]
    centroids = [point for _, point in quantized[:k]]
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for _, point in quantized:
            clusters[nearest_centroid(point, centroids)[0]].append(point)
        centroids = [
            tuple(sum(axis) // len(cluster) for axis in zip(*cluster)) or old_centroid
            for cluster, old_centroid in zip(clusters, centroids)
        ]
    return tuple(centroids), [
        (vec_id, *nearest_centroid(point, centroids)) for vec_id, point in quantized
    ]


def embeddings(spark, rows):
    table = pa.table(
        {
            "vec_id": pa.array([row[0] for row in rows], pa.int64()),
            "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
        }
    )
    conflicting_cols = (
        lit("x").alias(name) for name in ("cluster", "distance", "cell", "a.b")
    )
    return spark.createDataFrame(table).select("*", *conflicting_cols)


POINTS = st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=12)


@given(POINTS, POINTS)
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(
    points, centroids
):
    bisectors = PairwiseBisectors(np.array(centroids))

    assignments = bisectors.winners(np.array(points))

    distances = bisectors.distances(np.array(points), assignments)
    assert list(zip(assignments, distances)) == [
        nearest_centroid(point, centroids) for point in points
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_matches_brute_force_with_malformed_and_duplicate_rows(spark, partitions):
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.uniform(-2, 2) for _ in range(3)]) for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, [0.5, 0.5, -0.0]) for vec_id in range(200, 320)] + rows[:9]
    rows += [(None, [1.0, 1.0, 1.0]), (5, [-1.0, 0.0, 0.0]), (400, None), (401, [])]
    rows += [(402, [1.0] * 9000), (403, [1.0, None, 1.0]), (404, [1.0, math.nan, 1.0])]
    rows += [(405, [-math.inf, 0.0, 0.0])]
    centroids, members = brute_force(rows, 7, 3, SMALL_GRID)

    result = cluster_embeddings(
        embeddings(spark, rows).repartition(partitions), 7, grid=SMALL_GRID
    )

    assert result.centroids.points == centroids
    assert bag(result.members.collect()) == bag(members)
    assert result.inertias == tuple(
        sum(m[2] for m in members if m[1] == n) for n in range(7)
    )


def test_large_components_are_clustered_without_precision_loss(spark):
    rows = [
        (vec_id, [(-1e30) ** (vec_id % 3), 1.7e308, vec_id / 4]) for vec_id in range(30)
    ]
    rows += [(30, [2.0**27, 0.0, 0.0]), (31, [-(2.0**27), 0.0, 0.0])]
    centroids, members = brute_force(rows, 3, 2, SMALL_GRID)

    result = cluster_embeddings(
        embeddings(spark, rows).repartition(3), 3, 2, grid=SMALL_GRID
    )

    assert result.centroids.points == centroids
    expected = [
        (*member[:2], member[2] if member[2] < 2**63 else None) for member in members
    ]
    assert bag(result.members.collect()) == bag(expected)
    assert result.inertia is None


def test_each_valid_vector_becomes_a_centroid_when_fewer_than_k(spark):
    rows = [(vec_id, None) for vec_id in range(3000)] + [
        (None, [0.0] * 3),
        (-1, [1.0] * 3),
    ]

    result = cluster_embeddings(embeddings(spark, rows), 3, 1, grid=SMALL_GRID)

    assert result.centroids.points == ((4, 4, 4), (0, 0, 0))
    unseen_df = embeddings(spark, [(9, [0.5] * 3)])
    assert bag(result.centroids.assign(unseen_df).collect()) == [(9, 0, 12)]


def test_empty_input_returns_no_clusters(spark):
    result = cluster_embeddings(embeddings(spark, []), iterations=1)

    assert (result.centroids.points, result.members.collect(), result.inertia) == (
        (),
        [],
        0,
    )


@pytest.mark.parametrize("k", [0, 100_000])
def test_rejects_out_of_range_k(spark, k):
    with pytest.raises(ValueError, match="k must be"):
        cluster_embeddings(embeddings(spark, []), k)
