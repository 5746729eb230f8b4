"""Exact k-means on integer vectors, deterministic across Spark clusters and row orders.

The nearest centroid is found by pairwise comparison. Which of two centroids is nearer is the sign
of a linear function whose integer normal and threshold are precomputed for each pair. It takes
``k - 1`` sign tests to find the nearest centroid, and only that distance is ever computed.

Each iteration is a single scan. Tasks pre-aggregate their vectors and shuffle only partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    conv,
    forall,
    lit,
    sha2,
    try_sum,
    when,
)

from gradehouse.runtime import materialize

MAX_NORMAL_COMPONENTS = 1 << 25

_MAX_LONG = (1 << 63) - 1
_DIGIT_BITS = 32
_SEED_OVERSAMPLING = 4


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors of ``dimensions`` finite components as ``floor(scale * x)``."""

    dimensions: int = 64
    scale: int = 64

    def usable(self, embeddings: DataFrame) -> DataFrame:
        """Select ``vec_id`` and ``embedding`` where the vector is finite and of the right size."""
        vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
        is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
        return vectors.filter((array_size("embedding") == self.dimensions) & is_finite)

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Quantize each vector to a row of int64, or of Python ints if int64 could overflow."""
        floats = (
            vectors.flatten().to_numpy().astype(np.float64).reshape(-1, self.dimensions)
        )
        if float(np.abs(floats).max(initial=0)) * self.scale < self.largest_small:
            return np.floor(floats * self.scale).astype(np.int64)
        return np.frompyfunc(lambda x: math.floor(Fraction(x) * self.scale), 1, 1)(
            floats
        )

    @property
    def largest_small(self) -> int:
        """The largest component magnitude for which sign tests and distances fit in int64."""
        return math.isqrt(_MAX_LONG // (4 * self.dimensions))


class PairwiseBisectors:
    """Precomputed bisecting hyperplanes for every pair of ``centroids``.

    ``x`` is nearer to ``cj`` than to ``ci`` if and only if ``dot(x, 2(cj - ci)) > |cj|^2 - |ci|^2``.
    """

    def __init__(self, centroids: np.ndarray):
        squared_norms = (centroids * centroids).sum(axis=1)
        self._centroids = centroids
        self._normals = 2 * (centroids[:, None] - centroids)
        self._thresholds = squared_norms[:, None] - squared_norms

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lowest index."""
        nearest = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self._centroids)):
            projections = np.einsum(
                "ij,ij->i", points, self._normals[candidate][nearest]
            )
            nearest[projections > self._thresholds[candidate][nearest]] = candidate
        return nearest

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        offsets = points - self._centroids[labels]
        return np.einsum("ij,ij->i", offsets, offsets)


@dataclass(frozen=True)
class Centroids:
    """Quantized centroids, indexed from 0. They can be saved and applied to new embeddings."""

    points: tuple[tuple[int, ...], ...]
    grid: Quantizer = Quantizer()

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return each valid vector's ``vec_id``, nearest ``cluster`` and squared ``distance``."""

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bisectors = self._tournament()
            for batch in batches:
                points = self.grid.points(batch["embedding"])
                labels = bisectors.winners(points)
                distances = bisectors.distances(points, labels)
                overflows = distances > _MAX_LONG
                int64_distances = pa.array(
                    np.where(overflows, 0, distances).astype(np.int64), mask=overflows
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "cluster": labels,
                        "distance": int64_distances,
                    }
                )

        vectors = self.grid.usable(embeddings)
        return vectors.mapInArrow(
            assign_partition, "vec_id long, cluster int, distance long"
        )

    def moved(self, embeddings: DataFrame) -> Centroids:
        """Return centroids updated to their cluster's floored mean, or unchanged if it is empty."""
        points = (
            tuple(total // count for total in totals) if count else point
            for point, (count, *totals) in zip(self.points, self._totals(embeddings))
        )
        return replace(self, points=tuple(points))

    def _totals(self, embeddings: DataFrame) -> np.ndarray:
        """Return one row per centroid: its vector count followed by the component-wise sums."""
        shape = len(self.points), 1 + self.grid.dimensions

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bisectors = self._tournament()
            totals = np.zeros(shape, object)
            for batch in batches:
                points = self.grid.points(batch["embedding"])
                batch_sums = np.zeros(shape, points.dtype)
                np.add.at(
                    batch_sums,
                    bisectors.winners(points),
                    np.insert(points, 0, 1, axis=1),
                )
                totals += batch_sums
            yield from _to_digit_batches(totals.ravel())

        vectors = self.grid.usable(embeddings).select("embedding")
        digits = vectors.mapInArrow(sum_partition, "cell long, shift long, digit long")
        totals = np.zeros(shape, object)
        for cell, shift, digit_sum in (
            digits.groupBy("cell", "shift").sum("digit").collect()
        ):
            totals.flat[cell] += digit_sum << shift
        return totals

    def _tournament(self) -> PairwiseBisectors:
        centroids = np.array(self.points, object).reshape(-1, self.grid.dimensions)
        fits_int64 = np.abs(centroids).max(initial=0) <= self.grid.largest_small
        return PairwiseBisectors(
            centroids.astype(np.int64) if fits_int64 else centroids
        )


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, their ``members``, and each cluster's sum of squared distances."""

    centroids: Centroids
    members: DataFrame
    inertias: tuple[int | None, ...]

    @property
    def inertia(self) -> int | None:
        fits_int64 = None not in self.inertias and sum(self.inertias) <= _MAX_LONG
        return sum(self.inertias) if fits_int64 else None


def cluster_embeddings(
    embeddings: DataFrame,
    k: int = 16,
    iterations: int = 3,
    *,
    seed: int = 1,
    grid: Quantizer = Quantizer(),
) -> ClusteringResult:
    """Run k-means on ``vec_id`` and ``embedding``; see :meth:`Centroids.assign` for ``members``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``,
    or all vectors if there are fewer. Null ids sort last, and duplicate ids are ordered by vector.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Duplicate rows are all counted and returned, ties go to the lowest cluster index, other
    columns are ignored, and empty input yields no centroids. Assignment and averaging are exact for
    components of any magnitude; only a distance or inertia that overflows int64 is reported as null.
    """
    if k < 1 or k * k * grid.dimensions > MAX_NORMAL_COMPONENTS:
        raise ValueError(
            "k must be at least 1, and small enough for a task to hold all bisectors"
        )
    centroids = Centroids(_select_initial_centroids(embeddings, k, seed, grid), grid)
    for _ in range(iterations):
        centroids = centroids.moved(embeddings)

    members = materialize(centroids.assign(embeddings), "cluster-members")
    inertia = when(F.count("distance") == F.count("*"), try_sum("distance"))
    inertias = dict(members.groupBy("cluster").agg(inertia).collect())
    cluster_ids = range(len(centroids.points))
    return ClusteringResult(
        centroids,
        members,
        tuple(inertias.get(cluster_id, 0) for cluster_id in cluster_ids),
    )


def _select_initial_centroids(
    embeddings: DataFrame, k: int, seed: int, grid: Quantizer
) -> tuple[tuple[int, ...], ...]:
    """Return the ``k`` quantized vectors whose ids have the lowest hashes.

    A limit alone would collect ``k`` vectors from every task, so rows are first filtered by a hash
    threshold. The threshold is raised in the rare case that too few vectors pass it.
    """
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    quantile = conv(id_hash.substr(1, 13), 16, 10).cast("double") / 16.0**13
    fraction = _SEED_OVERSAMPLING * k / max(embeddings.count(), 1)
    while True:
        candidates = grid.usable(embeddings).filter(
            quantile <= fraction if fraction < 1 else lit(True)
        )
        selected = (
            candidates.orderBy(id_hash.asc_nulls_last(), "embedding").limit(k).toArrow()
        )
        if len(selected) == k or fraction >= 1:
            return tuple(
                map(tuple, grid.points(selected["embedding"].combine_chunks()).tolist())
            )
        fraction *= 16 * _SEED_OVERSAMPLING


def _to_digit_batches(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split big integers into signed 32-bit digits that Spark can sum without overflow."""
    magnitudes = np.abs(values)
    cells = np.arange(len(values))
    for shift in range(0, magnitudes.max(initial=0).bit_length(), _DIGIT_BITS):
        digits = np.sign(values) * ((magnitudes >> shift) % (1 << _DIGIT_BITS))
        yield pa.record_batch(
            {
                "cell": cells,
                "shift": np.full_like(cells, shift),
                "digit": digits.astype(np.int64),
            }
        )
