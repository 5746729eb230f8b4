"""Merge steps, one per warehouse table. Each commits independently and is idempotent.

=============================  ==========================================================
Table                          Behaviour when the key already exists
=============================  ==========================================================
students, snapshots            upsert from the latest document, keeping the surrogate key
courses, terms, facts          insert-only, so the first row is kept
=============================  ==========================================================
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gradehouse.operators import dimensions
from gradehouse.operators.bundles import Census, per_student, take_census
from gradehouse.operators.facts import new_facts
from gradehouse.operators.snapshots import (
    MEASURE_INPUT_COLUMNS,
    latest_snapshots,
    term_measures,
)
from gradehouse.plans.scope import EVERYTHING, LoadScope, apply_prefilter
from gradehouse.schema import (
    COURSE_ORIGINS,
    COURSES,
    DIMENSIONS,
    FACTS,
    GRADES,
    REJECTS,
    SNAPSHOTS,
    STUDENTS,
    TERMS,
    Table,
)
from gradehouse.sources.warehouse import Warehouse


def merge_students(
    warehouse: Warehouse, headers: DataFrame, header_count: int | None = None
) -> DataFrame:
    """Upsert each student from their latest header. Returns the upserted rows."""
    header_count = headers.count() if header_count is None else header_count
    scope = LoadScope(
        students=apply_prefilter(warehouse.read(STUDENTS), headers, "nrp", header_count)
    )
    return upsert_keeping_ids(
        warehouse, STUDENTS, dimensions.latest_headers(headers), scope
    )


def infer_students(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Insert an inferred member for each student whose course rows arrive before any header.

    Facts can reference the placeholder immediately, and the late-arriving header fills it in under
    the same id.
    """
    new_students = dimensions.new_keys(enrolments, warehouse.read(STUDENTS), STUDENTS)
    placeholders = {
        "nama_mahasiswa": lit(""),
        **dict.fromkeys(STUDENTS.optional, lit(None)),
    }
    return warehouse[STUDENTS].append(new_students.withColumns(placeholders))


def merge_courses(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Insert new course codes. Returns the inserted rows."""
    new_courses = dimensions.find_new_courses(enrolments, warehouse.read(COURSES))
    # Record each course's source position, so a rerun can still tell which rows preceded it.
    return warehouse[COURSES].append(warehouse[COURSE_ORIGINS].upsert(new_courses))


def merge_terms(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Insert new terms. Returns the inserted rows."""
    return warehouse[TERMS].append(
        dimensions.new_keys(enrolments, warehouse.read(TERMS), TERMS)
    )


def merge_facts(
    warehouse: Warehouse,
    enrolments: DataFrame,
    scope: LoadScope = EVERYTHING,
    batch_stats: Census | None = None,
) -> DataFrame:
    """Insert grades not yet stored. Dimensions must be merged first. Returns the new facts."""
    dimension_dfs = {table: scope.read(warehouse, table) for table in DIMENSIONS}
    existing_facts = scope.read(warehouse, FACTS)
    is_bucketed = bool(warehouse[FACTS].buckets())
    inserts = new_facts(
        enrolments,
        existing_facts,
        dimension_dfs,
        in_buckets=is_bucketed,
        census=batch_stats,
    )
    return warehouse[FACTS].append(inserts)


def merge_snapshots(
    warehouse: Warehouse, measures: DataFrame, scope: LoadScope = EVERYTHING
) -> DataFrame:
    """Upsert the latest term measures for each student and term. Returns the upserted rows."""
    return upsert_keeping_ids(
        warehouse, SNAPSHOTS, _build_snapshots(warehouse, measures, scope), scope
    )


def measure_and_merge_snapshots(
    warehouse: Warehouse,
    enrolments: DataFrame,
    scope: LoadScope = EVERYTHING,
    batch_stats: Census | None = None,
) -> DataFrame:
    """Like :func:`merge_snapshots`, but compute measures and ids from course rows in one shuffle."""
    grades = warehouse.read(GRADES)
    snapshots = per_student(
        enrolments,
        MEASURE_INPUT_COLUMNS,
        lambda rows: _build_snapshots(warehouse, term_measures(rows, grades), scope),
        batch_stats or take_census(enrolments),
    )
    return upsert_keeping_ids(warehouse, SNAPSHOTS, snapshots, scope)


def _build_snapshots(
    warehouse: Warehouse, measures: DataFrame, scope: LoadScope
) -> DataFrame:
    dimension_dfs = {table: scope.read(warehouse, table) for table in (TERMS, STUDENTS)}
    return dimensions.attach_surrogate_keys(latest_snapshots(measures), dimension_dfs)


def quarantine(warehouse: Warehouse, *rejects: DataFrame) -> DataFrame:
    """Upsert rejects, deduplicated across redeliveries and reruns. Returns the upserted rows."""
    return warehouse[REJECTS].upsert(reduce(DataFrame.unionByName, rejects).distinct())


def upsert_keeping_ids(
    warehouse: Warehouse, table: Table, rows: DataFrame, scope: LoadScope = EVERYTHING
) -> DataFrame:
    """Upsert rows by natural key, preserving existing surrogate keys. Returns the written rows."""
    existing = {table: scope.read(warehouse, table)}
    return warehouse[table].upsert(
        dimensions.attach_surrogate_keys(rows, existing, "left")
    )
