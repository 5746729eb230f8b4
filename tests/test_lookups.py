"""Tests for dimension lookups on course rows. All student data is synthetic."""

from gradehouse.operators.dimensions import clear_known_course_names
from gradehouse.plans.keys import resolve_dimension_keys
from gradehouse.schema import COURSE_ORIGINS, COURSES, ENROLMENTS, STUDENTS, TERMS
from tests.support.builders import (
    make_enrolment,
    plan_of,
    collect_row_set,
    write_parquet,
)


def stored(spark, folder, table, rows):
    write_parquet(folder / table.name, table, rows)
    return spark.read.parquet(str(folder / table.name))


def test_join_to_small_course_dimension_avoids_shuffle(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    rows = [make_enrolment(row_seq, nama_mk=None) for row_seq in range(5000)]

    result_df = clear_known_course_names(
        stored(spark, tmp_path, ENROLMENTS, rows),
        stored(spark, tmp_path, COURSES, [make_enrolment(id_mk=1)]),
        stored(spark, tmp_path, COURSE_ORIGINS, [make_enrolment(2)]),
    )

    assert "Exchange hashpartitioning" not in plan_of(result_df)
    assert collect_row_set(result_df.filter("nama_mk IS NULL"), "row_seq") == {
        (0,),
        (1,),
    }
