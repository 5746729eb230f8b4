"""Validate the documents and rows in a load and build reject records for the invalid ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from gradehouse.functions.records import any_of, exceeds_max_length
from gradehouse.schema import COURSES, DOCUMENT_KEY, FILE_KEY, STUDENTS

# Document outcomes.
ACCEPTED = "accepted"
NO_HEADER = "no_header"
NO_COURSES = "no_courses"
OVERSIZED = "oversized"

# Reject severities. Only a rejected document counts as a failed file.
DOCUMENT = "document"
ROW = "row"
WARNING = "warning"

Rules = Mapping[str, Column]


def header_rules() -> Rules:
    """Return named reject conditions for headers that exceed the student dimension's limits."""
    return {
        "nrp_too_long": exceeds_max_length(STUDENTS, "nrp"),
        "name_too_long": exceeds_max_length(STUDENTS, "nama_mahasiswa"),
        "status_too_long": exceeds_max_length(STUDENTS, "status_mahasiswa"),
    }


def course_name_rules() -> Rules:
    """Return the conditions that stop a row from creating a course or an unknown course's fact."""
    return {
        "course_name_missing": isnull("nama_mk"),
        "course_name_too_long": exceeds_max_length(COURSES, "nama_mk"),
    }


def grade_rules() -> Rules:
    """Return the reject condition for course rows with no match in the grade lookup."""
    return {"unknown_grade": isnull("id_nilai")}


def fact_rules() -> Rules:
    """Return all conditions that exclude a course row from the facts after the grade lookup."""
    return {**course_name_rules(), **grade_rules()}


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate none of the rules."""
    return df.filter(~any_of(rules.values()))


def violations(df: DataFrame, rules: Rules, severity: str) -> DataFrame:
    """Return one reject per row and violated rule. Duplicate rows produce duplicate rejects."""
    reasons = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return as_rejects(df.filter(any_of(rules.values())), severity, explode(reasons))


def as_rejects(
    df: DataFrame, severity: str, reason: Column, detail: Column | None = None
) -> DataFrame:
    """Project rows to the rejects table schema. ``row_seq`` 0 denotes the whole document."""
    row_seq = col("row_seq") if "row_seq" in df.columns else lit(0)
    return df.select(
        *FILE_KEY,
        row_seq.alias("row_seq"),
        lit(severity).alias("severity"),
        reason.alias("reason"),
        lit(detail).cast("string").alias("detail"),
    )


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def build_document_rejects(documents: DataFrame) -> DataFrame:
    """Return a reject for each document that was not accepted, including any decoder error."""
    error = col("error") if "error" in documents.columns else None
    return as_rejects(documents.filter(~is_accepted()), DOCUMENT, col("outcome"), error)


def match_documents(headers: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return each document in a parsed batch with its header, row ``count`` and ``outcome``."""
    distinct_headers = headers.distinct().withColumn("has_header", lit(True))
    row_counts = enrolments.groupBy(*DOCUMENT_KEY).count()
    outcome = (
        when(isnull("has_header"), NO_HEADER)
        .when(isnull("count"), NO_COURSES)
        .when(exceeds_max_length(STUDENTS), OVERSIZED)
        .otherwise(ACCEPTED)
    )
    documents = distinct_headers.join(row_counts, DOCUMENT_KEY, "full")
    return documents.select(*headers.columns, "count", outcome.alias("outcome"))


def ingest_stats(documents: DataFrame, *group_by: str) -> DataFrame:
    """Count the documents ``found``, ``processed`` and ``failed``, per group or overall."""
    return documents.groupBy(*group_by).agg(
        count("*").alias("found"),
        count_if(is_accepted()).alias("processed"),
        count_if(~is_accepted()).alias("failed"),
    )
