"""Test the exact analyses against hand-calculated results. All rows are synthetic."""

import pytest

from gradehouse.analytics import courses, equivalence, failures, progress
from gradehouse.schema import (
    COURSES,
    ENROLMENTS,
    FACTS,
    GRADE_SCALE,
    SNAPSHOTS,
    STUDENTS,
    TERMS,
)
from tests.support.builders import (
    make_enrolment,
    make_df,
    collect_rows,
    collect_row_set,
    make_star,
)

# Term IDs are in reverse chronological order to catch code that orders terms by ID.
THREE_TERMS = [(3, 2022, "Genap"), (2, 2023, "Gasal"), (1, 2023, "Genap")]
TWO_COURSES = [(1, "EASY", "Mudah", 1, "Persiapan"), (2, "HARD", "Sulit", 1, "Sarjana")]


def make_star_with_grades(spark, attempts):
    """Build a star schema from a map of (student ID, course ID) to letter grades in term order."""
    facts = [
        (
            student,
            course,
            3 - attempt,
            list(GRADE_SCALE).index(letter) + 1,
            GRADE_SCALE[letter],
        )
        for (student, course), letters in attempts.items()
        for attempt, letter in enumerate(letters)
    ]
    fact_rows = [(fact_id, *fact) for fact_id, fact in enumerate(facts)]
    return make_star(
        spark, {TERMS: THREE_TERMS, COURSES: TWO_COURSES, FACTS: fact_rows}
    )


def test_retake_outcomes_count_any_later_pass_as_recovery(spark):
    grade_histories = ["A", "AE", "E", "ED", "DBE", "EA"]
    star = make_star_with_grades(
        spark, {(student, 1): grades for student, grades in enumerate(grade_histories)}
    )

    assert collect_rows(courses.retake_outcomes(star)) == [
        ("EASY", 6, 4, 3, 2, pytest.approx(4 / 3))
    ]


def test_course_difficulty_adjusts_for_student_ability(spark):
    star = make_star_with_grades(spark, {(1, 1): "A", (1, 2): "B", (2, 1): "C"})

    easy, hard = sorted(
        courses.adjusted_course_difficulty(star, iterations=6).collect()
    )

    assert easy.raw_mean == hard.raw_mean == 3
    assert easy.adjusted_mean - hard.adjusted_mean == pytest.approx(1, abs=0.001)
    assert 2 * easy.adjusted_mean + hard.adjusted_mean == pytest.approx(9)


def test_lift_baseline_is_students_with_any_failure(spark):
    failed_both = {(student, course): "EDA" for student in (1, 2) for course in (1, 2)}
    star = make_star_with_grades(
        spark, {**failed_both, (3, 1): "D", (4, 2): "E", (5, 1): "A"}
    )

    assert collect_rows(failures.courses_failed_together(star)) == [
        ("EASY", "HARD", 3, 3, 2, 8 / 9)
    ]


def test_rollup_sums_facts_and_counts_distinct_students_per_grain(spark):
    star = make_star_with_grades(spark, {(1, 1): "EDA", (2, 1): "B", (1, 2): "C"})

    totals = collect_row_set(progress.grade_dashboard_totals(star))

    assert len(totals) == 4 + 3 + 2 + 1
    assert totals >= {
        ("term", "Persiapan", 2022, "Genap", 2, 1, 2, 3, 1.5),
        ("year", "Persiapan", 2023, None, 2, 1, 1, 5, 2.5),
        ("phase", "Persiapan", None, None, 4, 2, 2, 8, 2),
        ("all", None, None, None, 5, 2, 2, 10, 2),
    }


@pytest.fixture(scope="module")
def cohort(spark):
    students = [(student_id, f"900022{9 - student_id}", "") for student_id in range(4)]
    student_term_gpas = [(0, 3, 2), (1, 3, 4), (2, 3, 4), (0, 1, 3)]
    snapshots = [
        (n, *entry, 20, 10 + n, 7, 0, 0) for n, entry in enumerate(student_term_gpas)
    ]
    return make_star(
        spark, {STUDENTS: students, TERMS: THREE_TERMS, SNAPSHOTS: snapshots}
    )


def test_credits_accumulate_across_gaps_and_shares_include_students_without_terms(
    cohort,
):
    assert collect_row_set(progress.cohort_progress(cohort)) == {
        ("22", 2022, "Genap", 3, 0.75, 10 / 3, 11),
        ("22", 2023, "Genap", 1, 0.25, 3, 23),
    }


def test_top_students_breaks_ties_by_lowest_student_number(cohort):
    top_students_df = progress.top_students_per_cohort_term(cohort, k=1)

    assert collect_row_set(top_students_df, "tahun", "nrp") == {
        (2022, "9000227"),
        (2023, "9000229"),
    }


def test_gpa_quantiles_are_not_interpolated(cohort):
    assert collect_row_set(progress.term_gpa_quantiles(cohort).drop("semester")) == {
        (2022, 3, 2, 4, 4),
        (2023, 1, 3, 3, 3),
    }


def test_course_codes_are_grouped_transitively_by_valid_names(spark):
    names_by_code = {
        "B": ["LOGIKA", "Nalar"],
        "C": ["Nalár", "", "N" * 201],
        "D": ["Nalar ", "", "N" * 201],
        "E": [None],
    }
    rows = [
        make_enrolment(kode_mk=code, nama_mk=name)
        for code in names_by_code
        for name in names_by_code[code]
    ]
    courses_df = make_df(spark, COURSES, [(1, "Z", "Logika", 3, "Persiapan")])

    groups_df = equivalence.course_equivalence_groups(
        make_df(spark, ENROLMENTS, rows), courses_df
    )

    assert collect_row_set(groups_df) == {
        *((code, "B", 3) for code in "BCZ"),
        ("D", "D", 1),
        ("E", "E", 1),
    }
