"""Tests for loading from folders and from parsed rows. All transcripts are synthetic."""

import shutil
from pathlib import Path

import pytest

from gradehouse.operators.snapshots import SNAPSHOT_MEASURES
from gradehouse.plans import merges, queries, scope, summaries
from gradehouse.plans.adopt import adopt_warehouse, orphans_of
from gradehouse.plans.corrections import apply_corrections
from gradehouse.plans.load import load_batch, load_day, load_folder, load_grades
from gradehouse.quality.audit import declared_constraints
from gradehouse.reports import students, terms
from gradehouse.schema import (
    ANALYSIS,
    CORRECTIONS,
    COURSES,
    ENROLMENTS,
    FACTS,
    GRADES,
    HEADERS,
    LOAD_LOG,
    PASS_COUNTS,
    REJECTS,
    SNAPSHOTS,
    STAR_TABLES,
    STUDENTS,
)
from gradehouse.sources import versioned
from gradehouse.sources.warehouse import Warehouse, create_warehouse
from gradehouse.star import Star
from tests.support.builders import (
    make_enrolment,
    make_df,
    header,
    collect_rows,
    collect_row_set,
    write_files,
)
from tests.support.transcripts import BUDI, SARI, SARI_REISSUED, make_transcript
from tests.support.warehouses import (
    BUDI_NRP,
    SARI_NRP,
    resolve_surrogate_keys,
    collect_tables,
    copy_warehouse,
)


def test_load_folder_populates_all_star_tables(first_load):
    star = Star.from_warehouse(first_load)

    assert [star[table].count() for table in STAR_TABLES] == [2, 5, 3, 7, 7, 4, 5, 5]
    assert collect_row_set(
        star.with_keys(SNAPSHOTS), "nrp", "tahun", "semester", *SNAPSHOT_MEASURES
    ) == {
        (SARI_NRP, 2023, "Gasal", 2.5, 6, 3, 2, 2.5, 0),
        (SARI_NRP, 2023, "Genap", 3.17, 6, 6, 2, 2.83, 0.67),
        (SARI_NRP, 2024, "Gasal", 3.5, 4, 4, 1, 3, 0.33),
        (BUDI_NRP, 2023, "Gasal", 2.57, 7, 7, 2, 2.57, 0),
    }
    summaries_df = star.with_keys(ANALYSIS).join(
        star[PASS_COUNTS], ["id_mk", "id_waktu"]
    )
    metric_columns = "rata_rata_bobot_nilai", "persentase_kelulusan"
    assert collect_row_set(
        summaries_df,
        "kode_mk",
        "jml_mahasiswa_lulus",
        "jumlah_nilai_d",
        *metric_columns,
    ) == {
        ("XY100001", 2, 0, 3.5, 100),
        ("XY100002", 1, 1, 1.5, 50),
        ("XY100003", 1, 0, 3.5, 100),
        ("XY100004", 1, 0, 3, 100),
        ("XY100005", 1, 0, 3.5, 100),
    }


def test_course_keeps_first_attributes_but_points_use_transcript_credits(first_load):
    facts_df = Star(first_load.read).joined(FACTS).filter("kode_mk = 'XY100001'")

    assert collect_row_set(
        facts_df, "nrp", "nama_mk", "sks_mk", "huruf_nilai", "bobot_matkul"
    ) == {
        (SARI_NRP, "Logika dan Himpunan", 3, "A", 12),
        (BUDI_NRP, "Logika dan Himpunan", 3, "B", 12),
    }


def test_records_outcome_of_every_file(second_load):
    assert collect_row_set(
        second_load.read(LOAD_LOG), "batch_id", "path", "outcome"
    ) == {
        (1, "_a.pdf", "accepted"),
        (1, "b 10:30.PDF", "accepted"),
        (1, "c.pdf", "no_courses"),
        (1, "d.pdf", "unreadable"),
        (2, "a.pdf", "accepted"),
    }
    assert collect_row_set(second_load.read(REJECTS), "path", "severity", "reason") == {
        ("c.pdf", "document", "no_courses"),
        ("d.pdf", "document", "unreadable"),
    }


def test_reissue_upserts_student_and_snapshots_but_preserves_facts(
    first_load, second_load
):
    before = collect_tables(first_load)
    after = collect_tables(second_load)
    star = Star(second_load.read)

    for table in STAR_TABLES:
        assert {row[:2] for row in before[table.name]} <= {
            row[:2] for row in after[table.name]
        }
    for table in (COURSES, FACTS, PASS_COUNTS, ANALYSIS):
        assert before[table.name] < after[table.name]
        assert len(after[table.name]) == len(before[table.name]) + 1
    assert collect_row_set(star[STUDENTS], "nrp", "status_mahasiswa") == {
        (SARI_NRP, "Lulus"),
        (BUDI_NRP, "Cuti"),
    }
    snapshots = collect_row_set(
        star.with_keys(SNAPSHOTS), "nrp", "tahun", "semester", "ips"
    )
    assert {(SARI_NRP, 2023, "Gasal", 3.5), (BUDI_NRP, 2023, "Gasal", 2.57)} < snapshots


def test_loaded_tables_satisfy_declared_constraints(second_load):
    checks = collect_rows(declared_constraints(Star.from_warehouse(second_load)))

    assert {table_name for table_name, _, _ in checks} == {
        table.name for table in STAR_TABLES
    }
    assert [check for check in checks if check[2]] == []


def test_load_is_idempotent(spark, second_load, reissue, tmp_path):
    warehouse = copy_warehouse(second_load, tmp_path)

    load_folder(spark, reissue, warehouse.root)

    assert collect_tables(warehouse) == collect_tables(second_load)


@pytest.mark.parametrize(
    "table", [COURSES, FACTS, ANALYSIS], ids=lambda table: table.name
)
def test_rerun_completes_failed_load(
    spark, first_load, second_load, reissue, tmp_path, dying_at, table
):
    warehouse = copy_warehouse(first_load, tmp_path)

    with dying_at(table):
        load_folder(spark, reissue, warehouse.root)
    assert collect_row_set(warehouse.read(table)) == collect_row_set(
        first_load.read(table)
    )

    load_folder(spark, reissue, warehouse.root)

    assert resolve_surrogate_keys(collect_tables(warehouse)) == resolve_surrogate_keys(
        collect_tables(second_load)
    )


def test_load_gives_same_result_without_broadcast_or_prefilter(
    spark, first_load, second_load, reissue, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(scope, "MAX_LISTED_VALUES", 0)
    warehouse = copy_warehouse(first_load, tmp_path)

    load_folder(spark, reissue, warehouse.root)

    assert resolve_surrogate_keys(collect_tables(warehouse)) == resolve_surrogate_keys(
        collect_tables(second_load)
    )


def test_incremental_loads_match_full_load(spark, second_load, tmp_path):
    files = {
        "batch_id=2/a.pdf": SARI,
        "batch_id=2/b.pdf": BUDI,
        "batch_id=10/a.pdf": SARI_REISSUED,
    }
    full_load = Warehouse(spark, tmp_path / "warehouse")

    load_folder(spark, write_files(tmp_path / "source", files), full_load.root)

    assert resolve_surrogate_keys(collect_tables(full_load)) == resolve_surrogate_keys(
        collect_tables(second_load)
    )


def test_missing_folder_returns_zero_counts_and_creates_empty_warehouse(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    assert load_folder(spark, str(tmp_path / "missing"), warehouse.root) == (0, 0)
    assert [len(rows) for rows in collect_tables(warehouse).values()] == [
        0,
        0,
        0,
        7,
        0,
        0,
        0,
        0,
    ]


def test_rejects_invalid_documents_entirely_and_invalid_rows_individually(
    spark, tmp_path
):
    warehouse = create_warehouse(spark, tmp_path)
    headers = [
        header(),
        header(path="long.pdf", nrp="9" * 21),
        header(path="bare.pdf", nrp="2"),
    ]
    rows = [
        make_enrolment(1),
        *[make_enrolment(2, kode_mk="UNKNOWN", huruf_nilai="T")] * 2,
        make_enrolment(3, kode_mk="LONG", nama_mk="N" * 201, tahun=2024),
        make_enrolment(4, kode_mk="HEAVY", sks_mk=25, tahun=2024),
        make_enrolment(path="long.pdf", nrp="9" * 21, kode_mk="REFUSED"),
        make_enrolment(path="headless.pdf", kode_mk="REFUSED"),
    ]

    counts = load_batch(
        warehouse, make_df(spark, HEADERS, headers), make_df(spark, ENROLMENTS, rows)
    )

    assert counts == (1, 3)
    assert collect_row_set(warehouse.read(COURSES), "kode_mk") == {
        ("XY100001",),
        ("UNKNOWN",),
        ("HEAVY",),
    }
    assert collect_row_set(warehouse.read(FACTS), "bobot_matkul") == {(12,), (100,)}
    stored_types = dict(spark.read.parquet(warehouse[FACTS].live_folders()[-1]).dtypes)
    assert stored_types["bobot_matkul"] == "decimal(4,2)"
    assert collect_row_set(warehouse.read(SNAPSHOTS), "ips", "sks_lulus_semester") == {
        (2, 6),
        (4, 28),
    }
    assert collect_row_set(warehouse.read(REJECTS), "path", "row_seq", "reason") == {
        ("a.pdf", 2, "unknown_grade"),
        ("a.pdf", 3, "course_name_too_long"),
        ("long.pdf", 0, "oversized"),
        ("bare.pdf", 0, "no_courses"),
        ("headless.pdf", 0, "no_header"),
    }


def test_snapshot_preserves_out_of_range_values_from_latest_document(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    credits_by_student = {
        "fine": (3, 1),
        "negative": (3, -2),
        "huge": (2**31 - 1, 2**31 - 1),
    }
    initial_documents = [
        {"batch_id": 0, "path": nrp, "nrp": nrp} for nrp in credits_by_student
    ]
    headers = [
        header(**{**document, "batch_id": batch_id})
        for document in initial_documents
        for batch_id in (0, 1)
    ]
    rows = [make_enrolment(**document) for document in initial_documents] + [
        make_enrolment(
            row_seq, path=nrp, nrp=nrp, kode_mk=grade, huruf_nilai=grade, sks_mk=credits
        )
        for nrp, course_credits in credits_by_student.items()
        for row_seq, (grade, credits) in enumerate(zip("AE", course_credits), start=1)
    ]

    counts = load_batch(
        warehouse, make_df(spark, HEADERS, headers), make_df(spark, ENROLMENTS, rows)
    )

    assert counts == (6, 0) and warehouse.read(FACTS).count() == 9
    snapshots = collect_row_set(
        warehouse.read(SNAPSHOTS), "ips", "sks_diambil_semester"
    )
    assert snapshots == {(3, 4), (12, 1), (2, 2**32 - 2)}
    assert warehouse.read(REJECTS).isEmpty()
    assert collect_rows(terms.term_mean_gpa(Star(warehouse.read)))[0][2] == 5.666667


def test_row_with_null_course_name_loads_only_after_course_exists(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    nrp = "9" * 21
    course_names = {2020: None, 2021: "Logika", 2022: None}
    rows = [
        make_enrolment(year, nrp=nrp, tahun=year, nama_mk=name)
        for year, name in course_names.items()
    ]

    for _ in range(2):
        load_grades(warehouse, make_df(spark, ENROLMENTS, rows))

    assert collect_row_set(Star(warehouse.read).with_keys(FACTS), "tahun") == {
        (2021,),
        (2022,),
    }
    assert collect_row_set(
        warehouse.read(REJECTS), "row_seq", "severity", "reason"
    ) == {
        (2020, "row", "course_name_missing"),
        (0, "warning", "nrp_too_long"),
    }


def test_daily_load_writes_only_affected_rows_regardless_of_history(
    first_load, reissue, tmp_path, files_read
):
    warehouse = copy_warehouse(first_load, tmp_path)
    for table in (STUDENTS, SNAPSHOTS, PASS_COUNTS, LOAD_LOG):
        # Simulate 20 earlier daily loads that each upserted the same rows.
        location = Path(warehouse[table].location)
        latest_version = warehouse[table].version()
        for version in range(latest_version + 1, latest_version + 21):
            shutil.copytree(
                location / f"commit={latest_version}", location / f"commit={version}"
            )
            (location / "_commits" / f"{version}.upsert").touch()
    folders = {
        table: warehouse[table].live_folders() for table in (*STAR_TABLES, LOAD_LOG)
    }
    existing_fact_files = set(warehouse.read(FACTS).inputFiles())

    report = load_day(warehouse, reissue, 2)

    assert report[:2] == (1, 0)
    assert list(report.rows_written.values()) == [1, 1, 1, 0, 1, 4, 1, 1]
    for table, before in folders.items():
        assert set(before) <= set(warehouse[table].live_folders())
    assert [
        name for name, files in files_read.items() if files & existing_fact_files
    ] == [FACTS.name]


def test_daily_commits_compact_without_summary_refresh_or_base_rewrite(
    spark, second_load, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_COMMITS", 2)
    monkeypatch.delattr(summaries, "refresh_summaries")
    warehouse = copy_warehouse(second_load, tmp_path)
    base_commits = {
        table: warehouse[table].data_commits()[0]
        for table in (STUDENTS, FACTS, PASS_COUNTS)
    }

    for day in "34":
        source = write_files(tmp_path / day, {"a.pdf": make_transcript(nrp=day)})
        load_folder(spark, source, warehouse.root)

    for table, base_commit in base_commits.items():
        first_commit, compacted_commit, _ = warehouse[table].data_commits()
        assert first_commit == base_commit and compacted_commit.tier == 1
    assert max(collect_rows(warehouse.read(PASS_COUNTS), "jml_mahasiswa_lulus")) == (4,)


def test_corrections_are_idempotent_and_logged(spark, first_load, tmp_path):
    warehouse = copy_warehouse(first_load, tmp_path)
    enrolments_df = make_df(
        spark,
        ENROLMENTS,
        [make_enrolment(1, sks_mk=9), make_enrolment(2, kode_mk="XY100002")],
    )

    assert apply_corrections(warehouse, enrolments_df).count() == 1
    for summary in (PASS_COUNTS, ANALYSIS):
        assert warehouse[summary].rows_written_since(first_load[summary].version()) == 1
    corrected_tables = collect_tables(warehouse)
    assert apply_corrections(warehouse, enrolments_df).count() == 0

    assert collect_tables(warehouse) == corrected_tables
    key_columns = FACTS.id_column, *FACTS.key
    assert collect_row_set(warehouse.read(FACTS), *key_columns) == collect_row_set(
        first_load.read(FACTS), *key_columns
    )
    assert warehouse.read(PASS_COUNTS).filter("jml_mahasiswa_tidak_lulus > 0").isEmpty()
    audit_columns = "path", "old_letter", "old_points", "new_letter", "new_points"
    assert collect_rows(warehouse.read(CORRECTIONS), *audit_columns) == [
        ("a.pdf", "D", 3, "A", 12)
    ]


def test_late_arriving_header_updates_inferred_student(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    (fact,) = load_grades(
        warehouse, make_df(spark, ENROLMENTS, [make_enrolment()])
    ).collect()

    merges.merge_students(warehouse, make_df(spark, HEADERS, [header()]))

    student_rows = collect_rows(
        warehouse.read(STUDENTS), "id_mahasiswa", "nama_mahasiswa", "ip_sarjana"
    )
    assert student_rows == [(fact.id_mahasiswa, "Sari Contoh", 0)]


def test_edited_grade_scale_is_preserved_and_applied_on_refresh(
    spark, first_load, tmp_path
):
    warehouse = copy_warehouse(first_load, tmp_path)
    grades_df = warehouse.read(GRADES)
    warehouse[GRADES].replace(
        grades_df.withColumn("bobot_nilai", grades_df.bobot_nilai * 2)
    )

    create_warehouse(spark, warehouse.root)

    assert summaries.refresh_summaries(warehouse) == 5
    columns = "id_analisis_mk", "rata_rata_bobot_nilai"
    expected = {
        (key, mean * 2)
        for key, mean in collect_row_set(first_load.read(ANALYSIS), *columns)
    }
    assert collect_row_set(warehouse.read(ANALYSIS), *columns) == expected


def test_adopt_warehouse_quarantines_orphan_rows(spark, damaged_dir, tmp_path):
    warehouse = adopt_warehouse(spark, damaged_dir, tmp_path)

    source_star = Star.from_folder(spark, damaged_dir)
    for table, orphan_count in [(FACTS, 4), (SNAPSHOTS, 2)]:
        assert warehouse.read(orphans_of(table)).count() == orphan_count
        assert (
            warehouse.read(table).count() == source_star[table].count() - orphan_count
        )
