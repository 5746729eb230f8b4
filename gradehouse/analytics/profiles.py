"""Cluster students into study profiles by GPA, workload and share of credits passed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct, when

from gradehouse.functions.numbers import exact_mean
from gradehouse.runtime import Staging, fit_without_summary, materialize
from gradehouse.schema import SNAPSHOTS
from gradehouse.star import Star

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("mean_ips", "mean_credits", "pass_share")


@dataclass(frozen=True)
class StudentClusters:
    """Each student's features and ``cluster_no``, and each cluster's centroid and size."""

    students: DataFrame
    centres: list[Row]


def build_student_features(star: Star) -> DataFrame:
    """Return each student's mean term GPA, mean credits per term and share of credits passed."""
    credits_attempted = F.sum("sks_diambil_semester")
    pass_share = when(
        credits_attempted > 0, F.sum("sks_lulus_semester") / credits_attempted
    ).otherwise(0.0)
    by_student = star[SNAPSHOTS].groupBy("id_mahasiswa")
    return by_student.agg(
        exact_mean(col("ips")).cast("double").alias("mean_ips"),
        (credits_attempted / count("*")).alias("mean_credits"),
        pass_share.alias("pass_share"),
    )


def cluster_student_profiles(
    star: Star, num_clusters: int = 4, seed: int = 1
) -> StudentClusters:
    """Cluster students with k-means on standardised features."""
    with Staging(star[SNAPSHOTS].sparkSession) as stage:
        features_df = stage(build_student_features(star))
        scaled_features = _standardise_features(features_df)
        if scaled_features:
            vectors_df = features_df.withColumn(
                "features", array_to_vector(array(*scaled_features))
            )
            estimator = KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=30,
                tol=1e-2,
                predictionCol="cluster_no",
            )
            students = (
                fit_without_summary(estimator, vectors_df)
                .transform(vectors_df)
                .drop("features")
            )
        else:
            students = features_df.withColumn("cluster_no", lit(0))
        students = materialize(students, "profiles")

    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    by_cluster = students.groupBy("cluster_no")
    centres = sorted(by_cluster.agg(count("*").alias("size"), *means).collect())
    log.info("Study profiles: %s", centres)
    return StudentClusters(students, centres)


def _standardise_features(features_df: DataFrame) -> list[Column]:
    """Return a z-score expression for each non-constant feature."""
    # Floating-point error can give a constant column a non-zero stddev, so compare min and max.
    stats = (
        struct(F.min(name) < F.max(name), avg(name), stddev_pop(name))
        for name in FEATURE_COLUMNS
    )
    return [
        (col(name) - mean) / stddev
        for name, (has_variance, mean, stddev) in zip(
            FEATURE_COLUMNS, features_df.agg(*stats).first()
        )
        if has_variance
    ]
