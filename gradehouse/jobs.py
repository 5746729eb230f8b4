"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradehouse.analytics import courses, failures, forecasts, profiles, progress
from gradehouse.analytics import queries as analytics
from gradehouse.operators import queries as operators
from gradehouse.plans import queries as plans
from gradehouse.quality import drift
from gradehouse.quality import queries as quality
from gradehouse.reports import queries as reports
from gradehouse.sources import queries as sources
from gradehouse.star import Star

# Every public function in a ``queries`` module is registered as a job that runs on a data folder.
DATA_FOLDER_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (sources, operators, plans, reports, quality, analytics)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# These analyses depend only on the star schema, so they can also run on a live warehouse.
WAREHOUSE_ANALYSES: dict[str, Callable[[Star], DataFrame]] = {
    "cohort_progress": progress.cohort_progress,
    "top_students_per_cohort_term": progress.top_students_per_cohort_term,
    "term_gpa_quantiles": progress.term_gpa_quantiles,
    "grade_dashboard_totals": progress.grade_dashboard_totals,
    "retake_outcomes": courses.retake_outcomes,
    "adjusted_course_difficulty": courses.adjusted_course_difficulty,
    "courses_failed_together": failures.courses_failed_together,
    "snapshot_fact_drift": drift.snapshot_fact_drift,
    "predict_course_failure": lambda star: forecasts.predict_course_failure(
        star
    ).predictions,
    "predict_term_gpa": lambda star: forecasts.predict_term_gpa(star).predictions,
    "cluster_student_profiles": lambda star: profiles.cluster_student_profiles(
        star
    ).students,
}
