"""Tests for parsing headers and course rows from text. All transcripts are synthetic."""

import random
import time

import pytest

from gradehouse.operators import parsing, sql
from gradehouse.plans.sql import VALIDATE_DOCUMENTS
from gradehouse.schema import FILES, TEXTS
from gradehouse.sources.tables import cast_to_client_types, read_table
from tests.support.builders import file, make_df, plan_of, collect_rows, write_parquet
from tests.support.compare import assert_matches_sql
from tests.support.transcripts import BUDI, SINGLE_COURSE_LINE, SARI, make_transcript

ROW_COLUMNS = (
    "kode_mk",
    "nama_mk",
    "sks_mk",
    "tahun",
    "semester",
    "huruf_nilai",
    "tahap_mk",
)


def make_texts_df(spark, *texts):
    return make_df(
        spark, TEXTS, [(1, f"{n:03d}.pdf", text) for n, text in enumerate(texts)]
    )


def test_parse_files_extracts_headers_and_course_rows(spark):
    parsed_df = parsing.parse_files(
        make_df(spark, FILES, [file("a.pdf", SARI), file("b.pdf", BUDI)])
    )

    header_columns = (
        "nrp",
        "nama_mahasiswa",
        "status_mahasiswa",
        "ipk_kumulatif",
        "sks_tempuh",
        "sks_lulus",
    )
    assert collect_rows(parsed_df, "outcome", "page_count", *header_columns) == [
        ("accepted", 2, "900023000001", "Sari Contoh", "Normal/Aktif", 3.0, 16, 13),
        ("accepted", 1, "900022000002", "Budi Contoh", "Cuti", 2.57, 7, 7),
    ]
    phase_columns = ("ip_persiapan", "sks_persiapan", "ip_sarjana", "sks_sarjana")
    assert collect_rows(parsed_df, *phase_columns) == [
        (2.75, 8, 3.25, 8),
        (2.57, 7, 0.0, 0),
    ]
    assert collect_rows(parsing.course_rows(parsed_df), *ROW_COLUMNS)[:5] == [
        ("XY100001", "Logika dan Himpunan", 3, 2023, "Gasal", "A", "Persiapan"),
        ("XY100002", "Kalkulus Dasar", 3, 2023, "Gasal", "D", "Persiapan"),
        ("XY100003", "Bahasa Inggris", 2, 2023, "Genap", "AB", "Persiapan"),
        ("XY100004", "Sistem Basis Data", 4, 2023, "Genap", "B", "Sarjana"),
        ("XY100005", "Administrasi Basis Data", 4, 2024, "Gasal", "AB", "Sarjana"),
    ]


def test_parse_documents_assigns_validation_outcomes(spark):
    expected_outcomes = {
        None: "no_text",
        "": "no_text",
        " \n": "bad_header",
        make_transcript(gpa="IPK : 3.00"): "bad_header",
        make_transcript(gpa="IPK 3 IP Tahap Sarjana : 3.2.5"): "bad_header",
        make_transcript("", name="X" * 101): "no_courses",
        make_transcript(name="X" * 101): "oversized",
        make_transcript(gpa="IPK 9.995"): "oversized",
        make_transcript(credits="2147483648 / 3"): "oversized",
        make_transcript(credits="3 / " + "9" * 30): "oversized",
        make_transcript(
            name="\U0001f393" * 100, gpa="IPK 9.994", credits="2147483647 / 0"
        ): "accepted",
        make_transcript(name="", status=""): "accepted",
    }

    parsed_df = parsing.parse_documents(make_texts_df(spark, *expected_outcomes))

    assert dict(collect_rows(parsed_df, "text", "outcome")) == expected_outcomes


def test_parsed_gpas_are_rounded_half_up(spark):
    expected_gpas = {
        "3,50": 3.0,
        "3.": 3.0,
        ".5": 0.5,
        "3.125": 3.13,
        "2.675": 2.68,
        "035": 35.0,
    }

    students_df = parsing.extract_students(
        make_texts_df(
            spark, *(make_transcript(gpa=f"IPK {raw_gpa}") for raw_gpa in expected_gpas)
        )
    )

    assert [row.ipk_kumulatif for row in students_df.collect()] == list(
        expected_gpas.values()
    )


@pytest.mark.parametrize(
    ("line", "row", "lost"),
    [
        ("XY100006 Etika 2 2023/Gs/D B", ("XY100006", "Etika", 2, "B"), 0),
        ("XY10006Etika22023/Gs/DB", ("XY10006", "Etika", 2, "B"), 0),
        ("XY100008 Magang 12 2024/Gn/A A", ("XY100008", "Magang 1", 2, "A"), 0),
        ("XY100003 2023/Gs/A A", ("XY10000", "", 3, "A"), 0),
        (
            "XY100006 Etika 2 A XY100007 Fisika 3 2023/Gs/B B",
            ("XY100006", "Etika 2 A XY100007 Fisika", 3, "B"),
            1,
        ),
        (
            "XY100006 Etika 2 2023/Gs/A XY100007 Fisika 3 2023/Gs/B B",
            ("XY100006", "Etika", 2, "XY"),
            1,
        ),
    ],
)
def test_malformed_course_lines(spark, line, row, lost):
    parsed_df = parsing.parse_documents(make_texts_df(spark, line))

    columns = "kode_mk", "nama_mk", "sks_mk", "huruf_nilai"
    assert collect_rows(parsing.course_rows(parsed_df), *columns) == [row]
    assert (
        collect_rows(parsing.find_documents_with_missing_rows(parsed_df), "rows_lost")
        == [(1,)] * lost
    )


def test_identical_rows_are_assigned_phase_by_offset(spark):
    # Surrogate pairs would shift the offsets if they were counted in UTF-16 code units.
    text = "\U0001f393" * 60 + SINGLE_COURSE_LINE
    text += (
        f" Tahap:\nSarjana {SINGLE_COURSE_LINE} Tahap: Persiapan {SINGLE_COURSE_LINE}"
    )

    courses_df = parsing.extract_courses(make_texts_df(spark, text))

    assert collect_rows(courses_df, "row_seq", "tahap_mk") == [
        (1, "Persiapan"),
        (2, "Sarjana"),
        (3, "Sarjana"),
    ]


def test_parser_matches_reference_sql_on_fuzzed_transcripts(spark, tmp_path):
    rng = random.Random(3)
    words = SARI.split()

    def fuzz_transcript():
        mutated_words = [
            rng.choice(words) if rng.random() < 0.04 else word for word in words
        ]
        separators = rng.choices(
            [" ", "", "\n\u00a0"], [30, 2, 1], k=len(mutated_words)
        )
        return "".join(
            word + sep
            for word, sep in zip(mutated_words, separators)
            if rng.random() > 0.02
        )

    rows = [(1, f"{n}.pdf", fuzz_transcript()) for n in range(1500)]
    write_parquet(tmp_path / "transcript_texts.parquet", TEXTS, rows)
    documents_df = read_table(spark, tmp_path, TEXTS)

    assert_matches_sql(
        parsing.extract_students(documents_df), sql.EXTRACT_STUDENT, tmp_path
    )
    assert_matches_sql(
        cast_to_client_types(parsing.extract_courses(documents_df)),
        sql.EXTRACT_COURSES,
        tmp_path,
    )
    outcomes_df = parsing.parse_documents(documents_df).select(
        "batch_id", "path", "outcome", "nrp"
    )
    assert_matches_sql(outcomes_df, VALIDATE_DOCUMENTS, tmp_path)


def test_long_and_incomplete_documents_parse_fully_within_time_limit(spark):
    repeat_count = 40_000
    incomplete_text = "NRP / Nama 1 / Status XY100001 Logika 3 " * repeat_count
    long_text = make_transcript(
        f"{SINGLE_COURSE_LINE} " * repeat_count
        + "Tahap: Sarjana XY100002 Akhir 1 2024/Gn/B B"
    )
    start_time = time.monotonic()

    parsed_df = parsing.parse_documents(
        make_texts_df(spark, incomplete_text, long_text)
    )
    phase_counts_df = parsing.course_rows(parsed_df).groupBy("tahap_mk").count()

    assert collect_rows(parsed_df, "outcome") == [("bad_header",), ("accepted",)]
    assert dict(collect_rows(phase_counts_df)) == {
        "Persiapan": repeat_count,
        "Sarjana": 1,
    }
    # Rescanning the remaining text from every partial match would take many minutes.
    assert time.monotonic() - start_time < 90


def test_parsing_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = plan_of(
        parsing.course_rows(parsing.parse_files(read_table(spark, small_dir, FILES)))
    )

    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("regexp_extract_all") == 1
