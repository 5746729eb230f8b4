"""Tests for approximate counts and ML models: accuracy on held-out data and invariants."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gradehouse.analytics import queries
from gradehouse.analytics.courses import approx_students_per_course
from gradehouse.analytics.forecasts import predict_course_failure, predict_term_gpa
from gradehouse.analytics.profiles import FEATURE_COLUMNS, cluster_student_profiles
from gradehouse.schema import COURSES, ENROLMENTS, FACTS, SNAPSHOTS, TERMS
from gradehouse.star import Star
from tests.support.builders import (
    make_enrolment,
    make_df,
    collect_rows,
    collect_row_set,
    make_star,
)
from tests.support.compare import assert_same_rows, run_sql

TERMS_ACROSS_YEARS = [(1, 2022, "Genap"), (2, 2023, "Gasal")]
ONE_COURSE = [(1, "XY100001", "Logika", 3, "Persiapan")]


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


def override_table(star, table, df):
    return Star(
        lambda requested_table: (
            df if requested_table is table else star[requested_table]
        )
    )


def make_snapshot(snapshot_id, student_id, term_id, ips, credits=20):
    return snapshot_id, student_id, term_id, ips, credits, credits, 7, ips, 0


def test_approx_student_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = "SELECT kode_mk, count(*), count(DISTINCT nrp) FROM enrolments GROUP BY ALL"
    exact = sorted(run_sql(query, data_dir)[1])

    estimated = sorted(
        collect_rows(queries.approx_students_per_course(spark, data_dir))
    )

    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, estimate), (_, _, exact_count) in zip(estimated, exact):
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_student_counts_ignore_duplicates(spark):
    rows = [
        *[make_enrolment()] * 50,
        *(
            make_enrolment(nrp=nrp, huruf_nilai=None, nama_mk=None)
            for nrp in ("7", "07", "7")
        ),
        make_enrolment(kode_mk="xy100001", nrp=""),
    ]

    estimates_df = approx_students_per_course(make_df(spark, ENROLMENTS, rows))

    assert collect_row_set(estimates_df) == {("XY100001", 53, 3), ("xy100001", 1, 1)}


def test_failure_forecast_meets_auc_threshold_without_label_leakage(spark, medium_dir):
    star = Star.from_folder(spark, medium_dir)
    _, held_out = run_sql(
        """SELECT id_transkrip, huruf_nilai IN ('D', 'E'), id_waktu
           FROM fact_transkrip JOIN dim_waktu USING (id_waktu) JOIN dim_nilai USING (id_nilai)
           QUALIFY tahun = max(tahun) OVER ()""",
        medium_dir,
    )

    forecast = predict_course_failure(star)

    predictions = collect_rows(forecast.predictions)
    assert sorted(row[:2] for row in predictions) == sorted(row[:2] for row in held_out)
    failed, probabilities = (np.array(column) for column in list(zip(*predictions))[1:])
    auc = (
        np.sign(probabilities[failed][:, None] - probabilities[~failed]).mean() + 1
    ) / 2
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert auc >= 0.75
    assert forecast.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)

    is_held_out = col("id_waktu").isin(list({row[2] for row in held_out}))
    inverted_grade = when(is_held_out, 8 - col("id_nilai")).otherwise(col("id_nilai"))
    perturbed_star = override_table(
        star, FACTS, star[FACTS].withColumn("id_nilai", inverted_grade)
    )
    perturbed_predictions_df = predict_course_failure(perturbed_star).predictions
    assert collect_row_set(perturbed_predictions_df.drop("failed")) == collect_row_set(
        forecast.predictions.drop("failed")
    )


def test_gpa_forecast_beats_mean_baseline_without_label_leakage(spark, medium_dir):
    star = Star.from_folder(spark, medium_dir)
    snapshots = collect_rows(
        star.with_keys(SNAPSHOTS, TERMS),
        "tahun",
        "semester",
        "id_waktu",
        "id_mahasiswa",
        "ips",
    )
    latest_term_id = max(snapshots)[2]
    history = [row[3:] for row in snapshots if row[2] != latest_term_id]
    held_out = {
        row[3:]
        for row in snapshots
        if row[2] == latest_term_id and row[3] in dict(history)
    }

    forecast = predict_term_gpa(star)

    predictions = collect_rows(forecast.predictions)
    assert {row[:2] for row in predictions} == held_out
    _, actual, predicted = np.array(predictions).T
    mae = abs(actual - predicted).mean()
    baseline_mae = abs(actual - np.mean([ips for _, ips in history])).mean()
    assert 0 <= predicted.min() and predicted.max() <= 4
    assert mae <= 0.85 * baseline_mae
    assert forecast.quality == pytest.approx(
        {"mean_absolute_error": mae, "baseline_error": baseline_mae}
    )

    zeroed_measures = {
        name: when(col("id_waktu") != latest_term_id, col(name)).otherwise(0)
        for name in list(SNAPSHOTS.columns)[3:]
    }
    perturbed_forecast = predict_term_gpa(
        override_table(star, SNAPSHOTS, star[SNAPSHOTS].withColumns(zeroed_measures))
    )
    assert collect_row_set(perturbed_forecast.predictions.drop("actual_ips")) == {
        row[::2] for row in predictions
    }


@pytest.mark.parametrize(
    "terms", [[], [2], [1, 2]], ids=["nothing", "no past", "one past term"]
)
def test_forecasts_handle_insufficient_training_data(spark, terms):
    star = make_star(
        spark,
        {
            TERMS: TERMS_ACROSS_YEARS,
            COURSES: ONE_COURSE,
            FACTS: [(term, 1, 1, term, 1, 12) for term in terms],
            SNAPSHOTS: [make_snapshot(term, 1, term, 3) for term in terms],
        },
    )

    failure_predictions = collect_rows(predict_course_failure(star).predictions)

    assert [row[0] for row in failure_predictions] == terms[-1:]
    assert all(0 < probability < 1 for _, _, probability in failure_predictions)
    assert collect_rows(predict_term_gpa(star).predictions) == [(1, 3, 3)] * (
        len(terms) // 2
    )


def test_profile_clusters_explain_most_variance(spark, medium_dir):
    profiles = cluster_student_profiles(Star.from_folder(spark, medium_dir))

    _, expected_features = run_sql(
        """SELECT id_mahasiswa, avg(ips), avg(sks_diambil_semester),
                  coalesce(sum(sks_lulus_semester) / nullif(sum(sks_diambil_semester), 0), 0)
           FROM fact_prestasi_semester GROUP BY ALL""",
        medium_dir,
    )
    assert_same_rows(profiles.students.drop("cluster_no").collect(), expected_features)
    matrix = np.array(collect_rows(profiles.students, *FEATURE_COLUMNS, "cluster_no"))
    scaled_features = matrix[:, :3] / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3]
    clusters = [scaled_features[labels == cluster_no] for cluster_no in range(4)]
    within_cluster_sse = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    )
    assert within_cluster_sse <= 0.45 * scaled_features.var(axis=0).sum() * len(
        scaled_features
    )
    assert [centre["size"] for centre in profiles.centres] == [
        len(cluster) for cluster in clusters
    ]


@pytest.mark.parametrize(
    "gpas", [[], [3.1] * 5, [3.1, 0.7] * 4], ids=["none", "equal", "two kinds"]
)
def test_students_with_identical_features_share_a_cluster(spark, gpas):
    rows = [
        make_snapshot(student_id, student_id, 1, ips, credits=0)
        for student_id, ips in enumerate(gpas)
    ]

    students_df = cluster_student_profiles(make_star(spark, {SNAPSHOTS: rows})).students

    assignments = set(collect_rows(students_df, "mean_ips", "cluster_no"))
    assert students_df.count() == len(gpas)
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(gpas))
    )
