"""Test the CLI end to end, from transcript files to reports. All transcripts are synthetic."""

import pytest

from gradehouse.cli import main
from gradehouse.schema import FACTS, STAR_TABLES
from gradehouse.sources.warehouse import Warehouse
from tests.support.builders import collect_rows, write_files
from tests.support.transcripts import BUDI, SARI


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    files = {"a.pdf": SARI, "_b.pdf": BUDI, "c.pdf": b"\xff"}
    source_dir = write_files(base_dir / "source", files)
    packed_dir = base_dir / "packed"
    root = base_dir / "warehouse"
    assert main(["pack", source_dir, str(packed_dir)], spark) == 0
    assert main(["load", str(packed_dir), str(root), "--packed", "--text"], spark) == 0
    return str(root)


def test_sql_command_supports_case_insensitive_queries(spark, root, tmp_path):
    query = """
        SELECT m.NRP, count(*) AS facts
        FROM Fact_Transkrip t JOIN Dim_Mahasiswa m ON t.id_mahasiswa = m.id_mahasiswa
        WHERE m.status_mahasiswa = 'normal/aktif' GROUP BY m.NRP"""

    main(
        ["sql", root, query, "--ignore-case", "--output", str(tmp_path / "out")], spark
    )

    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("900023000001", 5)
    ]


def test_rejects_include_failure_reason(spark, root, capsys):
    main(["sql", root, "SELECT concat(path, ' is ', reason) FROM rejects"], spark)

    assert "c.pdf is unreadable" in capsys.readouterr().out


def test_analyse_command_runs_named_analysis(spark, root, tmp_path):
    main(["analyse", root, "retake_outcomes", "--output", str(tmp_path / "out")], spark)

    failed_df = spark.read.parquet(str(tmp_path / "out")).filter("failed_first > 0")
    assert collect_rows(failed_df, "kode_mk", "students") == [("XY100002", 2)]


def test_jobs_are_listed_and_run_by_name(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"], spark)
    assert "cohort_sizes: Students per entry year." in capsys.readouterr().out

    main(["job", small_dir, "cohort_sizes"], spark)
    assert "tahun_angkatan" in capsys.readouterr().out


def test_full_compaction_leaves_one_plain_parquet_directory_per_table(
    spark, root, capsys
):
    warehouse = Warehouse(spark, root)
    superseded_dirs = warehouse[FACTS].live_folders()

    main(["compact", root, "--full"], spark)

    live_dirs = [
        path for table in STAR_TABLES for path in warehouse[table].live_folders()
    ]
    assert [spark.read.parquet(path).count() for path in live_dirs] == [
        2,
        5,
        3,
        7,
        7,
        4,
        5,
        5,
    ]
    assert set(superseded_dirs) <= set(capsys.readouterr().out.split())


def test_share_bucketing_sync_and_lookup_work_after_erasure(
    spark, root, tmp_path, capsys
):
    erasure_list_dir = write_files(
        tmp_path / "leavers", {"list.txt": " 900023000001\n"}
    )
    erased_root = f"{tmp_path}/after"

    main(["erase", root, erasure_list_dir, erased_root], spark)
    main(["share", erased_root, "from_the_shell"], spark)
    main(["compact", erased_root, "--buckets", "2"], spark)
    main(["sync", erased_root, "--folder", f"{tmp_path}/copy"], spark)
    main(["lookup", f"{tmp_path}/copy", "900023000001", "900022000002"], spark)

    stdout = capsys.readouterr().out
    assert (
        "fact_transkrip: 5 removed" in stdout
        and "fact_transkrip: {'insert': 2}" in stdout
    )
    assert "Budi" in stdout and "Sari" not in stdout
    assert spark.table("from_the_shell.fact_transkrip").count() == 2


def test_report_fails_when_warehouse_does_not_exist(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", str(tmp_path / "typo"), str(tmp_path / "reports")], spark)

    assert "No warehouse at" in capsys.readouterr().err
