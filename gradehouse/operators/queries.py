"""Entry points that run the text, parsing and GPA operators against a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode

from gradehouse.functions import text
from gradehouse.functions.records import is_failure
from gradehouse.operators import admission, parsing, snapshots
from gradehouse.runtime import repartition_if_small
from gradehouse.schema import (
    ANALYSIS,
    DOCUMENT_KEY,
    ENROLMENTS,
    FILE_KEY,
    GRADES,
    PAGES,
    ROW_KEY,
    TERM_KEY,
    TEXTS,
)
from gradehouse.sources.tables import cast_to_client_types, read_table
from gradehouse.star import Star

_DOCUMENT_TERM = (*DOCUMENT_KEY, *TERM_KEY)


def _transform_pages(
    spark: SparkSession, data_dir: str, repair: Callable[[Column], Column]
) -> DataFrame:
    documents = repartition_if_small(read_table(spark, data_dir, PAGES))
    return documents.select(
        *FILE_KEY, posexplode("pages").alias("index", "page")
    ).select(
        *FILE_KEY,
        (col("index") + 1).cast("bigint").alias("page_no"),
        repair(coalesce("page", lit(""))).alias("page_text"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, TEXTS))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    enrolments, grades = (
        read_table(spark, data_dir, table) for table in (ENROLMENTS, GRADES)
    )
    return snapshots.semester_totals(enrolments, grades)


def rejoin_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin split words on every page, with no other cleaning."""
    return _transform_pages(spark, data_dir, text.rejoin_split_words)


def detach_conjunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate conjunctions from adjoining words on every page, with no other cleaning."""
    return _transform_pages(spark, data_dir, text.detach_conjunctions)


def split_camel_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split camel-case words on every page, with no other cleaning."""
    return _transform_pages(spark, data_dir, text.split_camel_case)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace on every page, with no other cleaning."""
    return _transform_pages(spark, data_dir, text.collapse_whitespace)


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all four cleaning steps to every page."""
    return _transform_pages(spark, data_dir, text.clean_page)


def extract_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten typed header fields from each transcript text that has a valid header."""
    return parsing.extract_students(_texts(spark, data_dir))


def extract_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all course rows from each transcript text, with their term and study phase."""
    return cast_to_client_types(parsing.extract_courses(_texts(spark, data_dir)))


def decode_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term decoded from each course row's history token."""
    return extract_courses(spark, data_dir).select(*ROW_KEY, *TERM_KEY)


def tag_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study phase under which each course row is listed."""
    return extract_courses(spark, data_dir).select(*ROW_KEY, "tahap_mk")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transcript texts found, processed and failed per batch."""
    return admission.ingest_stats(
        parsing.parse_documents(_texts(spark, data_dir)), "batch_id"
    )


def swallowed_row_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcript texts in which a malformed course line made the parser drop rows."""
    return cast_to_client_types(
        parsing.find_documents_with_missing_rows(
            parsing.parse_documents(_texts(spark, data_dir))
        )
    )


def semester_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate courses, credits, points and GPA per input transcript and term."""
    return cast_to_client_types(_totals(spark, data_dir).drop("hundredths"))


def running_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative GPA after each term of every input transcript."""
    terms = snapshots.running_gpa(_totals(spark, data_dir))
    return cast_to_client_types(
        terms.select(*_DOCUMENT_TERM, "credits_so_far", "points_so_far", "ipk_saat_itu")
    )


def gpa_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term-over-term GPA change within each transcript."""
    terms = snapshots.gpa_change(_totals(spark, data_dir))
    return cast_to_client_types(terms.select(*_DOCUMENT_TERM, "ips", "perubahan_ips"))


def course_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analysis per course id and term id from the facts, without persisting it."""
    return cast_to_client_types(Star.from_folder(spark, data_dir)[ANALYSIS])


def grade_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current grade scale with each letter's weight, pass flag and fact count."""
    star = Star.from_folder(spark, data_dir)
    grades = star[GRADES].join(star.tallies("id_nilai"), "id_nilai", "left")
    fact_count = coalesce("facts", lit(0)).alias("fact_count")
    passed = (~is_failure()).alias("passed")
    return cast_to_client_types(
        grades.select("huruf_nilai", "bobot_nilai", passed, fact_count)
    )
