"""Entry points that run the standard reports against a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradehouse.reports import students, terms
from gradehouse.runtime import new_shared_folder
from gradehouse.sources.tables import cast_to_client_types
from gradehouse.star import Star

# Default student number for the GPA trend report.
DEFAULT_NRP = "90012000000001"


def _run_report(
    spark: SparkSession,
    data_dir: str,
    report: Callable[..., DataFrame],
    *args,
    **options,
) -> DataFrame:
    return cast_to_client_types(
        report(Star.from_folder(spark, data_dir), *args, **options)
    )


def gpa_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by cumulative GPA, highest first."""
    return _run_report(spark, data_dir, students.student_ranking, "ipk_kumulatif")


def gpa_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by cumulative GPA, lowest first."""
    return _run_report(
        spark, data_dir, students.student_ranking, "ipk_kumulatif", descending=False
    )


def bachelor_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by bachelor-phase GPA, highest first."""
    return _run_report(spark, data_dir, students.student_ranking, "ip_sarjana")


def foundation_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by foundation-phase GPA, highest first."""
    return _run_report(spark, data_dir, students.student_ranking, "ip_persiapan")


def credits_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by credits passed, highest first."""
    return _run_report(spark, data_dir, students.student_ranking, "sks_lulus")


def credits_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by credits passed, lowest first."""
    return _run_report(
        spark, data_dir, students.student_ranking, "sks_lulus", descending=False
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per enrolment status."""
    return _run_report(spark, data_dir, students.status_counts)


def phase_gpa_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active students by GPA increase from the foundation phase to the bachelor phase."""
    return _run_report(spark, data_dir, students.phase_gpa_change)


def student_gpa_trend(
    spark: SparkSession, data_dir: str, nrp: str = DEFAULT_NRP
) -> DataFrame:
    """Return one student's GPA history by term."""
    return _run_report(spark, data_dir, terms.student_gpa_trend, nrp)


def smallest_gpa_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten smallest increases in term GPA."""
    return _run_report(spark, data_dir, terms.smallest_gpa_gains)


def term_mean_header_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean current cumulative GPA of each term's students."""
    return _run_report(spark, data_dir, terms.term_mean_header_gpa)


def above_mean_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose cumulative GPA is above the mean."""
    return _run_report(spark, data_dir, students.above_mean_gpa)


def lowest_bachelor_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five active students with the lowest bachelor-phase GPA."""
    return _run_report(spark, data_dir, students.lowest_bachelor_gpa)


def term_mean_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by their students' mean term GPA."""
    return _run_report(spark, data_dir, terms.term_mean_gpa)


def term_mean_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean credits attempted per term by currently active students."""
    return _run_report(spark, data_dir, terms.term_mean_credits)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per entry year."""
    return _run_report(spark, data_dir, students.cohort_sizes)
