"""Copy a data directory and inject synthetic edge-case rows."""

import datetime

import pyarrow.parquet as pq

from gradehouse import schema
from tests.support.builders import (
    FIXED_TIMESTAMP,
    make_enrolment,
    file,
    header,
    write_parquet,
)
from tests.support.transcripts import EDGE_CASE_TEXTS, SARI, SARI_REISSUED

_TABLES = (
    schema.FILES,
    schema.DAILY_FILES,
    schema.PAGES,
    schema.TEXTS,
    schema.HEADERS,
    schema.ENROLMENTS,
    *schema.BASE_TABLES,
)


def write_corrupted_copy(source_dir, target_dir):
    existing_rows = {
        table: pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
        for table in _TABLES
    }
    injected_rows = {
        **_edge_case_documents(),
        **_edge_case_parsed_rows(),
        **_edge_case_stored_rows(existing_rows),
    }
    for table in _TABLES:
        rows = [*existing_rows[table], *injected_rows.get(table, ())]
        write_parquet(target_dir / f"{table.name}.parquet", table, rows)
    return str(target_dir)


def _edge_case_documents():
    documents = [(f"odd {i}.PDF", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    pre_epoch = datetime.datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=datetime.UTC)
    versions = [SARI, SARI, SARI_REISSUED, None, None, b"", b"\xff\xfe", "\f"]
    return {
        schema.TEXTS: [(9, path, text, None) for path, text in documents],
        schema.PAGES: [
            *((9, path, [text, None, text], None) for path, text in documents),
            (
                9,
                "words.pdf",
                ["a b c Medan xkedan xdanke MEDANé tokeIoT \u00a0\u2028 padadari_"],
                None,
            ),
        ],
        schema.FILES: [
            *(file(path, text, 9) for path, text in documents),
            *(
                file(
                    "again.pdf",
                    content,
                    batch_id,
                    pre_epoch if batch_id % 2 else FIXED_TIMESTAMP,
                )
                for batch_id, content in enumerate(versions, start=1)
            ),
        ],
    }


def _edge_case_parsed_rows():
    statuses = [
        "Cuti",
        "CUTÍ",
        None,
        None,
        "",
        "Putus Studi",
        "Putus\u00a0Studi",
        "S" * 51,
    ]
    # Skewed key: one student has a third of all headers, with an enrolment in every other document.
    skewed_headers = [
        header(
            batch_id=n % 3,
            path=f"hot{n}.pdf",
            status_mahasiswa=statuses[n % 8],
            sks_tempuh=n % 7,
        )
        for n in range(90)
    ]
    skewed_enrolments = [
        make_enrolment(
            batch_id=n % 3,
            path=f"hot{n}.pdf",
            huruf_nilai="ADE"[n % 3],
            tahun=2020 + n % 4,
        )
        for n in range(0, 90, 2)
    ]
    return {
        schema.HEADERS: [
            *skewed_headers,
            header(),
            header(),
            header(path="b.pdf", nrp="12345"),
        ],
        schema.ENROLMENTS: [
            *skewed_enrolments,
            *[make_enrolment(1, nama_mk=None)] * 50,
            make_enrolment(65, sks_mk=24),
            make_enrolment(66, kode_mk="OD000003", sks_mk=25),
            make_enrolment(67, kode_mk="OD000004", nama_mk=None, tahun=2020),
            make_enrolment(68, kode_mk="OD000004", tahun=2021, huruf_nilai="T"),
            make_enrolment(69, kode_mk="OD000004", nama_mk="N" * 201, tahun=2022),
            make_enrolment(70, kode_mk="OD000002", nama_mk=None),
            make_enrolment(
                2**31 - 1, kode_mk="xy100001", sks_mk=-2, tahun=1900, semester="Pendek"
            ),
            make_enrolment(3, kode_mk="", nama_mk="", sks_mk=0, tahun=2024),
            make_enrolment(4, huruf_nilai="a", tahun=2025),
            make_enrolment(5, huruf_nilai="CD", tahun=2025, semester="Genap"),
            make_enrolment(6, nrp="another student in the same file"),
            make_enrolment(
                1,
                path="b.pdf",
                nrp="12345",
                kode_mk="OD000001",
                tahun=2014,
                semester="Pendek",
            ),
        ],
    }


def _edge_case_stored_rows(existing_rows):
    def get_next_id(table):
        return max(row[table.id_column] for row in existing_rows[table]) + 1

    student_id, course_id, term_id, grade_id, fact_id, snapshot_id = map(
        get_next_id, schema.BASE_TABLES
    )
    fail_grade_id = next(
        row["id_nilai"]
        for row in existing_rows[schema.GRADES]
        if row["huruf_nilai"] == "E"
    )
    all_course_ids = sorted(row["id_mk"] for row in existing_rows[schema.COURSES])
    failed_course_ids = sorted(
        {
            row["id_mk"]
            for row in existing_rows[schema.FACTS]
            if row["id_nilai"] == fail_grade_id
        }
    )
    course_ids_to_fail = list(dict.fromkeys([*failed_course_ids, *all_course_ids[:90]]))
    # Each orphaned foreign key equals the next surrogate key its dimension would assign.
    fact_keys = [
        (student_id + 3, course_id, term_id, grade_id),
        (student_id, course_id + 2, term_id, grade_id),
        (student_id, course_id, term_id + 1, grade_id),
        (student_id, course_id, term_id, grade_id + 1),
        (student_id + 1, course_id, term_id, grade_id),
        (student_id + 1, course_id + 1, term_id, fail_grade_id),
        *(
            (student_id + 1, failed_id, term_id, fail_grade_id)
            for failed_id in course_ids_to_fail
        ),
        *(
            (student_id + 2, failed_id, term_id, fail_grade_id)
            for failed_id in all_course_ids[60:140]
        ),
    ]
    snapshot_keys = [
        (student_id + 3, term_id),
        (student_id, term_id + 1),
        (student_id, term_id),
        (student_id + 1, term_id),
    ]
    return {
        schema.STUDENTS: [
            (
                student_id,
                "12345",
                "",
                "NORMAL/AKTÍF",
                9.99,
                0,
                2**31 - 1,
                -9.99,
                0,
                9.99,
                0,
            ),
            (
                student_id + 1,
                "1",
                "N" * 101,
                "Normal/Aktif ",
                -1,
                None,
                -(2**31),
                0,
                0,
                None,
                0,
            ),
            (student_id + 2, "2", "Tanpa Angka", "Putus\u00a0Studi"),
        ],
        schema.COURSES: [
            (course_id, "OD000001", "SISTÉM BASIS DATA", 99, "Profesi"),
            (course_id + 1, "OD000002", "Sistem\u00a0Basis Data", 0, "P" * 51),
        ],
        schema.TERMS: [(term_id, 2014, "Pendek")],
        schema.GRADES: [(grade_id, "CD", 1.55)],
        schema.FACTS: [(fact_id + n, *ids, 3.1) for n, ids in enumerate(fact_keys)],
        schema.SNAPSHOTS: [
            (snapshot_id + n, *ids, 0, 0, 0, 1, 0, 0.01)
            for n, ids in enumerate(snapshot_keys)
        ],
    }
