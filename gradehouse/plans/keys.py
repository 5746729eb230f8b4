"""Resolve the student, course and term surrogate keys of course rows before a load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from gradehouse.functions.records import generate_surrogate_id
from gradehouse.operators.bundles import bundle, gather
from gradehouse.operators.dimensions import attach_surrogate_keys, new_keys
from gradehouse.operators.salting import salted_join
from gradehouse.runtime import run_in_parallel, materialize, write_and_read
from gradehouse.schema import (
    COURSE_TERM_IDS,
    COURSES,
    FILE_KEY,
    ROW_KEY,
    STUDENTS,
    TERMS,
    Table,
)

_NEW_FLAGS = {STUDENTS: "new_student", COURSES: "new_course", TERMS: "new_term"}


def resolve_dimension_keys(
    enrolments: DataFrame, existing_dims: Mapping[Table, DataFrame], target: str
) -> DataFrame:
    """Return each distinct course row with its three surrogate keys and an is-new flag for each.

    Natural keys missing from ``existing_dims`` are assigned unused ids. These are first written to
    a new directory ``<target>/<dimension>``, so the ids stay stable if the result is recomputed.
    """
    student_row_counts = materialize(
        enrolments.groupBy(*STUDENTS.key).count(), "delivered-students"
    )

    def extend_dimension(table: Table) -> tuple[DataFrame, Column]:
        members = existing_dims[table].select(table.id_column, *table.key)
        max_id = members.agg(F.max(table.id_column)).first()[0] or 0
        missing_keys = new_keys(
            student_row_counts if table is STUDENTS else enrolments, members, table
        )
        new_members = missing_keys.withColumn(
            table.id_column, generate_surrogate_id(max_id)
        )
        persisted_members = write_and_read(new_members, f"{target}/{table.name}")
        return members.unionByName(persisted_members), col(table.id_column) > max_id

    tasks = (partial(extend_dimension, table) for table in _NEW_FLAGS)
    (students, courses, terms), is_new_flags = zip(
        *run_in_parallel(enrolments.sparkSession, tasks)
    )

    # Join the two small dimensions first, so that ids replace string keys before any shuffle.
    keyed = attach_surrogate_keys(enrolments, {TERMS: terms, COURSES: courses})
    # Duplicates of a row fall in the same chunk of 1,024 positions, regardless of document length.
    keyed = keyed.withColumn("run", shiftright("row_seq", 10))
    chunk_key = [*FILE_KEY, "run"]
    group_cols = [*chunk_key, *STUDENTS.key]
    bundles = bundle(keyed.select(*group_cols, "row_seq", *COURSE_TERM_IDS), group_cols)
    bundles = salted_join(
        bundles, students, STUDENTS.key, "left", counts=student_row_counts
    )
    row_count = student_row_counts.agg(F.sum("count")).first()[0] or 0
    resolved = gather(bundles.drop(*STUDENTS.key), chunk_key, row_count).distinct()
    resolved = resolved.select(*ROW_KEY, *(table.id_column for table in _NEW_FLAGS))
    return resolved.withColumns(dict(zip(_NEW_FLAGS.values(), is_new_flags)))
