"""Tests for the data quality jobs, using synthetic rows and hand-computed expected results."""

from gradehouse.quality import audit, deliveries, drift
from gradehouse.schema import (
    COURSES,
    ENROLMENTS,
    FACTS,
    FILES,
    GRADES,
    HEADERS,
    SNAPSHOTS,
    STUDENTS,
    TERMS,
)
from tests.support.builders import (
    FIXED_TIMESTAMP,
    GRADE_SCALE_ROWS,
    make_enrolment,
    file,
    make_df,
    header,
    collect_row_set,
    make_star,
)

STUDENT = (1, "900023000001", "Sari Contoh", "Cuti", 3, 6, 6, 3, 6, 0, 0)
COURSE = (1, "XY100001", "Logika", 3, "Persiapan")
TWO_TERMS = [(1, 2023, "Gasal"), (2, 2023, "Genap")]


def make_batch(spark, headers, enrolments):
    return (
        make_df(spark, HEADERS, headers),
        make_df(spark, ENROLMENTS, enrolments),
        make_df(spark, GRADES, GRADE_SCALE_ROWS),
    )


def test_reports_one_violation_per_row_and_constraint(spark):
    headers = [header(), header(path="bare.pdf", status_mahasiswa="S" * 51)]
    rows = [
        make_enrolment(4),
        make_enrolment(9, nama_mk=None, huruf_nilai="a"),
        make_enrolment(5, nrp="other"),
    ]

    violations_df = deliveries.check_constraints(
        *make_batch(spark, headers * 2, rows * 2)
    )

    assert collect_row_set(violations_df, "path", "row_seq", "severity", "reason") == {
        ("bare.pdf", 0, "document", "status_too_long"),
        ("bare.pdf", 0, "document", "no_course_rows"),
        ("a.pdf", 5, "row", "no_header"),
        ("a.pdf", 9, "row", "course_name_missing"),
        ("a.pdf", 9, "row", "unknown_grade"),
        ("a.pdf", 9, "warning", "duplicate_key"),
    }


def test_reconciles_header_totals_against_all_attempts(spark):
    headers = [
        header(sks_tempuh=9, sks_lulus=6, ipk_kumulatif=1.67),
        header(path="bare.pdf"),
    ]
    rows = [
        make_enrolment(row_seq, huruf_nilai=grade)
        for row_seq, grade in enumerate(["A", "D", None])
    ]

    reconciled_df = deliveries.reconcile_header_totals(
        *make_batch(spark, headers, rows * 2)
    )

    assert collect_row_set(
        reconciled_df, "path", "row_credits", "row_credits_passed", "row_gpa", "agrees"
    ) == {
        ("a.pdf", 9, 6, 1.67, True),
        ("bare.pdf", 0, 0, 0, False),
    }


def test_classifies_file_against_previous_version_of_same_path(spark):
    earlier_timestamp = FIXED_TIMESTAMP.replace(year=2020)
    versions = [
        (1, "x", FIXED_TIMESTAMP),
        (3, "x", earlier_timestamp),
        (4, None, FIXED_TIMESTAMP),
        (8, "", earlier_timestamp),
    ]
    files = [
        file("a.pdf", content, batch_id, timestamp)
        for batch_id, content, timestamp in versions
    ]

    arrivals_df = deliveries.classify_file_arrivals(
        make_df(spark, FILES, [*files, file("A.pdf", "x", 2)])
    )

    assert collect_row_set(arrivals_df.drop("path")) == {
        (1, None, "new", False),
        (2, None, "new", False),
        (3, 1, "unchanged", False),
        (4, 3, "replaced", False),
        (8, 4, "replaced", True),
    }


def test_status_changes_ignore_case_and_accents(spark):
    versions = [("Cuti", 10), ("CUTÍ", 20), ("Lulus", 144), (None, 30), (None, 40)]
    headers = [
        header(batch_id=batch_id, status_mahasiswa=status, sks_tempuh=credits)
        for batch_id, (status, credits) in enumerate(versions)
    ]

    changes_df = deliveries.student_status_changes(make_df(spark, HEADERS, headers))

    assert collect_row_set(
        changes_df, "batch_id", "old_status", "new_status", "looks_older"
    ) == {
        (2, "CUTÍ", "Lulus", False),
        (3, "Lulus", None, True),
    }


def test_course_conflicts_pick_most_frequent_name_with_lexicographic_tiebreak(spark):
    names = ["b", "b", "a", "a", "", None, None, None]
    rows = [make_enrolment(row_seq, nama_mk=name) for row_seq, name in enumerate(names)]
    rows += [rows[0], make_enrolment(20, kode_mk="STEADY")]

    conflicts_df = deliveries.course_attribute_conflicts(
        make_df(spark, ENROLMENTS, rows), make_df(spark, COURSES, [COURSE])
    )

    assert collect_row_set(conflicts_df) == {("XY100001", 8, 3, 1, 1, "a", 3, "Logika")}


def test_reverted_grade_correction_is_not_reported(spark):
    facts = [(term_id, 1, 1, term_id, 6, 3) for term_id in (1, 2)]
    star = make_star(
        spark, {STUDENTS: [STUDENT], COURSES: [COURSE], TERMS: TWO_TERMS, FACTS: facts}
    )
    rows = [
        *(
            make_enrolment(1, batch_id=batch_id, huruf_nilai=grade)
            for batch_id, grade in enumerate("DBT")
        ),
        *(
            make_enrolment(2, batch_id=batch_id, huruf_nilai=grade, semester="Genap")
            for batch_id, grade in enumerate("BD")
        ),
    ]

    corrections_df = drift.ignored_grade_corrections(
        star, make_df(spark, ENROLMENTS, rows)
    )

    assert collect_row_set(corrections_df.drop("nrp", "kode_mk", "tahun")) == {
        ("Gasal", "D", "B", 1, "a.pdf", 2, True)
    }


def test_classifies_each_snapshot_drift_type(spark):
    facts = [(student_id, student_id, 1, 1, 1, 10) for student_id in (1, 3, 4, 5)]
    snapshots = [
        (student_id, student_id, 1, ips, 3, 3, course_count, ips, 0)
        for student_id, ips, course_count in [
            (2, 3, 1),
            (3, 3, 2),
            (4, 3.34, 1),
            (5, 3.33, 1),
        ]
    ]

    drift_df = drift.snapshot_fact_drift(
        make_star(spark, {FACTS: facts, SNAPSHOTS: snapshots})
    )

    assert collect_row_set(drift_df, "id_mahasiswa", "drift", "fact_ips") == {
        (1, "no_snapshot", None),
        (2, "no_facts", None),
        (3, "course_count", 3.33),
        (4, "gpa", 3.33),
    }


def test_audit_counts_duplicate_keys_and_each_row_once_per_rule(spark):
    duplicate_student = (2, STUDENT[1], "N" * 101, "S" * 51, 4.01, 1, 2, -1, None, 0, 0)
    star = make_star(
        spark,
        {
            STUDENTS: [STUDENT, duplicate_student],
            COURSES: [COURSE, (2, "C" * 21, "", 0, "")],
            TERMS: TWO_TERMS,
            FACTS: [
                *((fact_id, 1, 1, 1, 1, 12) for fact_id in range(3)),
                (3, 9, 9, 9, 9, 0),
            ],
            SNAPSHOTS: [
                (snapshot_id, 1, 1, 3, 3, 3, 1, 3, None) for snapshot_id in range(2)
            ],
        },
    )

    counts = dict(collect_row_set(audit.audit_warehouse(star)))

    assert len(counts) == 11
    expected_overrides = {"duplicate_fact": 2, "text_too_long": 2, "orphan_snapshot": 0}
    assert counts == {**dict.fromkeys(counts, 1), **expected_overrides}
