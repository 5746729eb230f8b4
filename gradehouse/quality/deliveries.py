"""Pre-load data quality checks on incoming files, headers and course rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    sha2,
    struct,
    when,
)

from gradehouse.functions.text import fold_case_and_accents
from gradehouse.operators import admission, salting
from gradehouse.operators.admission import (
    DOCUMENT,
    ROW,
    WARNING,
    as_rejects,
    violations,
)
from gradehouse.operators.facts import weigh_grades
from gradehouse.operators.history import with_previous_row
from gradehouse.operators.snapshots import credit_totals
from gradehouse.runtime import run_in_parallel, materialize
from gradehouse.schema import DOCUMENT_KEY, FILE_KEY, ROW_KEY, TERM_KEY


def check_constraints(
    headers: DataFrame, enrolments: DataFrame, grades: DataFrame
) -> DataFrame:
    """Return one reject record per incoming row and warehouse constraint it would violate."""
    enrolment_key = [*DOCUMENT_KEY, "kode_mk", *TERM_KEY]
    key_stats = enrolments.groupBy(*enrolment_key).agg(
        F.min("row_seq").alias("first_seq"),
        F.max("row_seq").alias("last_seq"),
        count("*").alias("count"),
    )
    documents = admission.match_documents(headers, enrolments)
    is_unmatched = col("outcome").isin(admission.NO_HEADER, admission.NO_COURSES)
    is_hot_key = col("count") > salting.HOT_ROWS
    lookups = [
        documents.filter(is_unmatched | is_hot_key).select(
            *DOCUMENT_KEY, "outcome", "count"
        ),
        key_stats.filter((col("first_seq") < col("last_seq")) | is_hot_key).drop(
            "last_seq"
        ),
    ]
    # Both lookups are much smaller than the course rows. As long as they can be broadcast, the
    # rows need no further shuffles.
    steps = (partial(materialize, lookup, "notable") for lookup in lookups)
    documents, key_stats = run_in_parallel(headers.sparkSession, steps)

    # Evaluate the single-row rules before the joins so that the course name is never shuffled.
    field_rules = {**admission.course_name_rules(), **admission.grade_rules()}
    rows = weigh_grades(enrolments, grades).withColumns(field_rules)
    rows = rows.select(*enrolment_key, "row_seq", *field_rules)
    for lookup, join_key in [(documents, DOCUMENT_KEY), (key_stats, enrolment_key)]:
        rows = salting.salted_join(
            rows, lookup.drop("count"), join_key, "left", counts=lookup
        )
    row_rules = {
        **{name: col(name) for name in field_rules},
        "no_header": col("outcome") == admission.NO_HEADER,
        "duplicate_key": col("row_seq") > col("first_seq"),
    }

    empty_documents = documents.filter(col("outcome") == admission.NO_COURSES)
    rejects = [
        violations(headers, admission.header_rules(), DOCUMENT),
        as_rejects(empty_documents, DOCUMENT, lit("no_course_rows")),
        violations(rows, row_rules, ROW),
    ]
    severity = when(col("reason") == "duplicate_key", WARNING).otherwise(
        col("severity")
    )
    return (
        reduce(DataFrame.unionByName, rejects)
        .distinct()
        .withColumn("severity", severity)
    )


def reconcile_header_totals(
    headers: DataFrame, enrolments: DataFrame, grades: DataFrame
) -> DataFrame:
    """Compare each header's reported credits and GPA with those computed from its course rows."""
    reported = headers.select(
        *DOCUMENT_KEY, "sks_tempuh", "sks_lulus", "ipk_kumulatif"
    ).distinct()
    joined = reported.join(credit_totals(enrolments, grades), DOCUMENT_KEY, "left")
    credits, credits_passed, gpa = (
        coalesce(name, lit(0)) for name in ("credits", "credits_passed", "gpa")
    )
    credits_match = (col("sks_tempuh") == credits) & (
        col("sks_lulus") == credits_passed
    )
    return joined.select(
        *reported.columns,
        credits.alias("row_credits"),
        credits_passed.alias("row_credits_passed"),
        gpa.alias("row_gpa"),
        (credits_match & (col("ipk_kumulatif") == gpa)).alias("agrees"),
    )


def classify_file_arrivals(files: DataFrame) -> DataFrame:
    """Classify each file as new, unchanged or replaced since its path was last received.

    ``is_stale`` marks a replacement that is older than the file it replaces. Only digests are
    shuffled, never file contents.
    """
    digests = files.select(
        *FILE_KEY, "modification_time", sha2("content", 256).alias("digest")
    )
    previous = col("previous")
    is_replaced = previous.isNotNull() & ~col("digest").eqNullSafe(previous["digest"])
    arrival = (
        when(previous.isNull(), "new")
        .when(is_replaced, "replaced")
        .otherwise("unchanged")
    )
    return with_previous_row(digests, ["path"], ["batch_id"]).select(
        *FILE_KEY,
        previous["batch_id"].alias("previous_batch_id"),
        arrival.alias("arrival"),
        (
            is_replaced & (col("modification_time") < previous["modification_time"])
        ).alias("is_stale"),
    )


def student_status_changes(headers: DataFrame) -> DataFrame:
    """Return the status changes between consecutive headers of each student.

    The student dimension keeps only the latest status. ``looks_older`` marks a header with fewer
    credits than the previous one, which is probably an outdated transcript that arrived late.
    """
    history = with_previous_row(
        headers.select(*DOCUMENT_KEY, "status_mahasiswa", "sks_tempuh"),
        ["nrp"],
        FILE_KEY,
    )
    previous = col("previous")
    old = previous["status_mahasiswa"]
    new = col("status_mahasiswa")
    is_unchanged = old.eqNullSafe(new) | fold_case_and_accents(old).eqNullSafe(
        fold_case_and_accents(new)
    )
    return history.filter(previous.isNotNull() & ~is_unchanged).select(
        *DOCUMENT_KEY,
        previous["batch_id"].alias("previous_batch_id"),
        old.alias("old_status"),
        new.alias("new_status"),
        (col("sks_tempuh") < previous["sks_tempuh"]).alias("looks_older"),
    )


def course_attribute_conflicts(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Find course codes with conflicting names, credits or phases. Loads store only the first."""
    attributes = ["nama_mk", "sks_mk", "tahap_mk"]
    rows = enrolments.select(*ROW_KEY, "kode_mk", *attributes).distinct()
    variants = rows.groupBy("kode_mk", *attributes).count()
    # One row per course code and value of a single attribute; the other two attributes are null.
    value_counts = variants.groupingSets(
        [["kode_mk", name] for name in attributes], "kode_mk", *attributes
    ).agg(F.sum("count").alias("rows"))

    def most_frequent(name: str) -> Column:
        return F.min(when(isnotnull(name), struct(-col("rows"), name)))[name]

    course_stats = value_counts.groupBy("kode_mk").agg(
        F.sum(when(isnotnull("sks_mk"), col("rows"))).alias("row_count"),
        count("nama_mk").alias("name_variants"),
        count("sks_mk").alias("credit_variants"),
        count("tahap_mk").alias("phase_variants"),
        most_frequent("nama_mk").alias("usual_name"),
        most_frequent("sks_mk").alias("usual_credits"),
    )
    conflicts = course_stats.filter(
        greatest("name_variants", "credit_variants", "phase_variants") > 1
    )
    stored_names = courses.select("kode_mk", col("nama_mk").alias("stored_name"))
    return conflicts.join(stored_names, "kode_mk", "left")
