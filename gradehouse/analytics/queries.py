"""Entry points that run each analytics query on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradehouse.analytics import (
    courses,
    equivalence,
    failures,
    forecasts,
    profiles,
    progress,
)
from gradehouse.schema import COURSES, ENROLMENTS
from gradehouse.sources.tables import cast_to_client_types, read_table
from gradehouse.star import Star


def cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active students, mean GPA and mean cumulative credits per entry cohort and term."""
    return cast_to_client_types(
        progress.cohort_progress(Star.from_folder(spark, data_dir))
    )


def top_students_per_cohort_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students by GPA per cohort and term."""
    return cast_to_client_types(
        progress.top_students_per_cohort_term(Star.from_folder(spark, data_dir))
    )


def term_gpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 50th and 90th percentiles of the term GPA for each term."""
    return cast_to_client_types(
        progress.term_gpa_quantiles(Star.from_folder(spark, data_dir))
    )


def grade_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade totals per phase, year and term, with subtotals and a grand total."""
    return cast_to_client_types(
        progress.grade_dashboard_totals(Star.from_folder(spark, data_dir))
    )


def retake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students per course who failed their first attempt, retook it and later passed."""
    return cast_to_client_types(
        courses.retake_outcomes(Star.from_folder(spark, data_dir))
    )


def adjusted_course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's mean grade, adjusted for student ability."""
    return courses.adjusted_course_difficulty(Star.from_folder(spark, data_dir))


def approx_students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct student count per course in the raw enrolments."""
    return courses.approx_students_per_course(read_table(spark, data_dir, ENROLMENTS))


def courses_failed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of courses that the same students tend to fail."""
    return failures.courses_failed_together(Star.from_folder(spark, data_dir))


def course_equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group course codes that refer to the same course, matching on shared course names."""
    enrolments, course_dim = (
        read_table(spark, data_dir, table) for table in (ENROLMENTS, COURSES)
    )
    return equivalence.course_equivalence_groups(enrolments, course_dim)


def predict_course_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probability per student and course in the latest year from earlier years."""
    return forecasts.predict_course_failure(
        Star.from_folder(spark, data_dir)
    ).predictions


def predict_term_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each continuing student's GPA for the latest term from earlier terms."""
    return forecasts.predict_term_gpa(Star.from_folder(spark, data_dir)).predictions


def cluster_student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four study profiles by GPA, workload and share of credits passed."""
    clusters = profiles.cluster_student_profiles(Star.from_folder(spark, data_dir))
    return cast_to_client_types(clusters.students)
