"""Tests for report edge cases."""

from gradehouse.reports import students, terms
from gradehouse.schema import COURSES, FACTS, STUDENTS
from tests.support.builders import collect_rows, collect_row_set, make_star


def make_star_with_students(spark, column, values):
    rows = [
        {
            "id_mahasiswa": student_id,
            "nrp": str(student_id),
            "nama_mahasiswa": "",
            "status_mahasiswa": "Cuti",
            column: value,
        }
        for student_id, value in enumerate(values)
    ]
    return make_star(spark, {STUDENTS: rows})


def test_above_mean_gpa_is_empty_when_all_gpas_are_equal(spark):
    star = make_star_with_students(spark, "ipk_kumulatif", [3.1] * 7 + [None])

    assert students.above_mean_gpa(star).isEmpty()


def test_status_counts_ignore_only_case_and_accents(spark):
    star = make_star_with_students(
        spark, "status_mahasiswa", ["Cuti", "CUTÍ", "cuti", "Cuti ", "", None, None]
    )

    assert collect_row_set(students.status_counts(star)) == {
        ("CUTÍ", 3),
        ("Cuti ", 1),
        ("", 1),
        (None, 2),
    }


def test_reports_apply_filter_and_limit_parameters(spark):
    star = make_star_with_students(spark, "ip_sarjana", [2, 0, None, 0])

    lowest_gpa_df = students.lowest_bachelor_gpa(star, status="cuti", k=3)

    assert collect_rows(lowest_gpa_df, "nrp", "ip_sarjana") == [
        ("2", None),
        ("1", 0),
        ("3", 0),
    ]
    assert terms.student_gpa_trend(star, "unknown").isEmpty()
