"""Compare each data folder job with its equivalent SQL on a dataset that includes malformed rows."""

import importlib

import pytest
from pyspark.sql.functions import col, expr, when

from gradehouse.jobs import DATA_FOLDER_JOBS
from gradehouse.plans import queries as plans
from gradehouse.plans import sql as plans_sql
from gradehouse.schema import COURSES, ENROLMENTS, ROW_KEY, STUDENTS, TERMS
from gradehouse.sources.tables import read_table
from tests.support.builders import collect_row_set
from tests.support.compare import assert_matches_sql

# Tested separately because they generate surrogate keys, approximate results or train models.
NONDETERMINISTIC_QUERIES = {
    "upsert_students",
    "load_courses",
    "load_terms",
    "resolve_dimension_keys",
    "approx_students_per_course",
    "predict_course_failure",
    "predict_term_gpa",
    "cluster_student_profiles",
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def iter_queries_with_sql():
    for name, query in DATA_FOLDER_JOBS.items():
        if name not in NONDETERMINISTIC_QUERIES:
            package = query.__module__.rpartition(".")[0]
            statement = getattr(importlib.import_module(f"{package}.sql"), name.upper())
            has_final_order_by = "ORDER BY" in statement.rpartition(")")[2]
            yield pytest.param(query, statement, has_final_order_by, id=name)


@pytest.mark.parametrize(
    ("query", "statement", "is_sorted"), list(iter_queries_with_sql())
)
def test_query_matches_sql(spark, damaged_dir, all_plans, query, statement, is_sorted):
    result_df = query(spark, damaged_dir)

    assert_matches_sql(result_df, statement, damaged_dir, ordered=is_sorted)
    query_plans = all_plans(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in query_plans]


@pytest.mark.parametrize(
    ("query", "statement", "table", "is_new"),
    [
        (
            plans.upsert_students,
            "STUDENTS_WITH_STORED_IDS",
            STUDENTS,
            "merge_action = 'inserted'",
        ),
        (plans.load_courses, "COURSES_WITH_STORED_IDS", COURSES, "is_new"),
        (plans.load_terms, "TERMS_WITH_STORED_IDS", TERMS, "is_new"),
    ],
    ids=["students", "courses", "terms"],
)
def test_dimension_merge_preserves_existing_ids_and_assigns_new_ids(
    spark, damaged_dir, query, statement, table, is_new
):
    merged_df = query(spark, damaged_dir)

    stored_id = when(~expr(is_new), col(table.id_column))
    masked_df = merged_df.withColumn(table.id_column, stored_id)
    assert_matches_sql(masked_df, getattr(plans_sql, statement), damaged_dir)
    assert (None,) not in collect_row_set(merged_df, table.id_column)
    assert not merged_df.filter(is_new).isEmpty()


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, damaged_dir):
    resolved_df = plans.resolve_dimension_keys(spark, damaged_dir)

    is_new_columns = {STUDENTS: "new_student", COURSES: "new_course", TERMS: "new_term"}
    masked_ids = {
        t.id_column: when(~col(flag), col(t.id_column))
        for t, flag in is_new_columns.items()
    }
    assert_matches_sql(
        resolved_df.withColumns(masked_ids), plans_sql.ROWS_WITH_STORED_IDS, damaged_dir
    )

    joined_df = resolved_df.join(read_table(spark, damaged_dir, ENROLMENTS), ROW_KEY)
    for table in is_new_columns:
        columns = table.id_column, *table.key
        key_mappings = collect_row_set(joined_df.select(*columns).distinct())
        key_mappings |= collect_row_set(read_table(spark, damaged_dir, table), *columns)
        surrogate_keys = {row[0] for row in key_mappings}
        natural_keys = {row[1:] for row in key_mappings}
        assert None not in surrogate_keys
        assert len(surrogate_keys) == len(natural_keys) == len(key_mappings)
