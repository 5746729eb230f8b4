"""DuckDB reference queries that give the expected results of the data quality jobs in tests."""

from gradehouse.functions.sql import (
    IS_FAILURE,
    HEADER_WITHIN_LIMITS,
    IS_TRANSCRIPT,
    fold_case_and_accents,
    gpa,
)
from gradehouse.schema import BASE_TABLES, FACTS, SNAPSHOTS, SUMMARIES, Table

_DISTINCT_HEADERS = "(SELECT DISTINCT * FROM student_headers)"
_DISTINCT_ENROLMENTS = "(SELECT DISTINCT * FROM enrolments)"


def _orphans(table: Table) -> str:
    return " OR ".join(
        f"{parent.id_column} NOT IN (SELECT {parent.id_column} FROM {parent.name})"
        for parent in table.parents
    )


def _duplicate_rows_query(table_name: str, key_columns: str) -> str:
    return (
        f"FROM {table_name} QUALIFY row_number() OVER (PARTITION BY {key_columns}) > 1"
    )


CHECK_CONSTRAINTS = f"""
    WITH headers AS (SELECT *, 0 AS row_seq FROM {_DISTINCT_HEADERS}), course_rows AS {_DISTINCT_ENROLMENTS}
    """ + " UNION ALL ".join(
    f"SELECT batch_id, path, row_seq::BIGINT AS row_seq, '{rule}' AS rule_name FROM (FROM {from_clause})"
    for rule, from_clause in {
        "nrp_too_long": "headers WHERE length(nrp) > 20",
        "name_too_long": "headers WHERE length(nama_mahasiswa) > 100",
        "status_too_long": "headers WHERE length(status_mahasiswa) > 50",
        "no_course_rows": "headers ANTI JOIN course_rows USING (batch_id, path, nrp)",
        "no_header": "course_rows ANTI JOIN headers USING (batch_id, path, nrp)",
        "course_name_missing": "course_rows WHERE nama_mk IS NULL",
        "course_name_too_long": "course_rows WHERE length(nama_mk) > 200",
        "unknown_grade": "course_rows ANTI JOIN dim_nilai USING (huruf_nilai)",
        "duplicate_key": """course_rows QUALIFY row_number() OVER (
            PARTITION BY batch_id, path, nrp, kode_mk, tahun, semester ORDER BY row_seq) > 1""",
    }.items()
)

RECONCILE_HEADER_TOTALS = f"""
    SELECT batch_id, path, nrp, sks_tempuh::BIGINT AS sks_tempuh, sks_lulus::BIGINT AS sks_lulus,
           ipk_kumulatif::DOUBLE AS ipk_kumulatif, coalesce(credits, 0)::BIGINT AS row_credits,
           coalesce(passed, 0)::BIGINT AS row_credits_passed, {gpa("points", "credits")} AS row_gpa,
           sks_tempuh = row_credits AND sks_lulus = row_credits_passed
               AND ipk_kumulatif::DOUBLE = row_gpa AS agrees
    FROM {_DISTINCT_HEADERS} LEFT JOIN (
        SELECT batch_id, path, nrp, sum(sks_mk) AS credits, sum(if({IS_FAILURE}, 0, sks_mk)) AS passed,
               sum(sks_mk * coalesce(bobot_nilai, 0)) AS points
        FROM {_DISTINCT_ENROLMENTS} LEFT JOIN dim_nilai USING (huruf_nilai) GROUP BY ALL
    ) USING (batch_id, path, nrp)"""

CLASSIFY_FILE_ARRIVALS = f"""
    SELECT batch_id, path, lag(batch_id) OVER runs AS previous_batch_id,
           CASE WHEN previous_batch_id IS NULL THEN 'new'
                WHEN content IS NOT DISTINCT FROM lag(content) OVER runs THEN 'unchanged'
                ELSE 'replaced' END AS arrival,
           arrival = 'replaced' AND modification_time < lag(modification_time) OVER runs AS is_stale
    FROM transcript_files WHERE {IS_TRANSCRIPT}
    WINDOW runs AS (PARTITION BY path ORDER BY batch_id)"""

STUDENT_STATUS_CHANGES = f"""
    SELECT batch_id, path, nrp, lag(batch_id) OVER prints AS previous_batch_id,
           lag(status_mahasiswa) OVER prints AS old_status, status_mahasiswa AS new_status,
           sks_tempuh < lag(sks_tempuh) OVER prints AS looks_older
    FROM {_DISTINCT_HEADERS} WINDOW prints AS (PARTITION BY nrp ORDER BY batch_id, path)
    QUALIFY previous_batch_id IS NOT NULL
        AND {fold_case_and_accents("old_status")} IS DISTINCT FROM {fold_case_and_accents("new_status")}"""

COURSE_ATTRIBUTE_CONFLICTS = f"""
    WITH counted AS (
        SELECT *, count(nama_mk) OVER (PARTITION BY kode_mk, nama_mk) AS with_name,
               count(*) OVER (PARTITION BY kode_mk, sks_mk) AS with_credits
        FROM {_DISTINCT_ENROLMENTS})
    SELECT kode_mk, count(*) AS row_count, count(DISTINCT nama_mk) AS name_variants,
           count(DISTINCT sks_mk) AS credit_variants, count(DISTINCT tahap_mk) AS phase_variants,
           first(nama_mk ORDER BY with_name DESC, nama_mk) AS usual_name,
           first(sks_mk ORDER BY with_credits DESC, sks_mk)::BIGINT AS usual_credits, stored_name
    FROM counted
    LEFT JOIN (SELECT kode_mk, nama_mk AS stored_name FROM dim_matakuliah) USING (kode_mk)
    GROUP BY kode_mk, stored_name
    HAVING name_variants > 1 OR credit_variants > 1 OR phase_variants > 1"""

AUDIT_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, count(*) AS violations FROM ({subquery})"
    for rule, subquery in {
        "duplicate_student": _duplicate_rows_query("dim_mahasiswa", "nrp"),
        "duplicate_fact": _duplicate_rows_query(
            "fact_transkrip", "id_mahasiswa, id_mk, id_waktu"
        ),
        "duplicate_snapshot": _duplicate_rows_query(
            "fact_prestasi_semester", "id_mahasiswa, id_waktu"
        ),
        "orphan_fact": f"FROM fact_transkrip WHERE {_orphans(FACTS)}",
        "orphan_snapshot": f"FROM fact_prestasi_semester WHERE {_orphans(SNAPSHOTS)}",
        "text_too_long": f"""
            SELECT nrp FROM dim_mahasiswa WHERE NOT ({HEADER_WITHIN_LIMITS})
            UNION ALL SELECT kode_mk FROM dim_matakuliah
            WHERE length(kode_mk) > 20 OR length(nama_mk) > 200 OR length(tahap_mk) > 50""",
        "incomplete_student": """FROM dim_mahasiswa
            EXCEPT ALL FROM dim_mahasiswa WHERE COLUMNS(*) IS NOT NULL""",
        "gpa_out_of_range": """FROM dim_mahasiswa
            WHERE least(ipk_kumulatif, ip_persiapan, ip_sarjana) < 0
               OR greatest(ipk_kumulatif, ip_persiapan, ip_sarjana) > 4""",
        "passed_above_attempted": "FROM dim_mahasiswa WHERE sks_lulus > sks_tempuh",
        "student_without_facts": "FROM dim_mahasiswa ANTI JOIN fact_transkrip USING (id_mahasiswa)",
        "course_without_facts": "FROM dim_matakuliah ANTI JOIN fact_transkrip USING (id_mk)",
    }.items()
)


def _constraint_queries(table: Table) -> dict[str, str]:
    if table in SUMMARIES:
        grades_join = "fact_transkrip JOIN dim_nilai USING (id_nilai)"
        empty_query = "SELECT 1 WHERE false"
        orphans_query = f"SELECT DISTINCT id_mk, id_waktu FROM {grades_join} WHERE {_orphans(table)}"
        return {
            "missing_value": empty_query,
            "duplicate_key": empty_query,
            "orphan": orphans_query,
        }
    predicates_by_rule = {
        "missing_value": [
            f"{column} IS NULL"
            for column in table.columns
            if column not in table.optional
        ],
        "text_too_long": [
            f"length({column}) > {max_length}"
            for column, max_length in table.max_lengths.items()
        ],
        "orphan": [_orphans(table)] if table.parents else [],
    }
    return {
        "duplicate_key": _duplicate_rows_query(table.name, ", ".join(table.key)),
        "duplicate_id": _duplicate_rows_query(table.name, table.id_column),
        **{
            rule: f"FROM {table.name} WHERE {' OR '.join(predicates)}"
            for rule, predicates in predicates_by_rule.items()
            if predicates
        },
    }


DECLARED_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{rule}' AS rule_name, count(*) AS violations
        FROM ({subquery})"""
    for table in (*BASE_TABLES, *SUMMARIES)
    for rule, subquery in _constraint_queries(table).items()
)

IGNORED_GRADE_CORRECTIONS = f"""
    WITH latest AS (
        SELECT nrp, kode_mk, tahun, semester, batch_id, path, huruf_nilai AS latest_letter,
               bobot_nilai AS latest_weight, {IS_FAILURE} AS latest_fails
        FROM enrolments JOIN dim_nilai USING (huruf_nilai)
        QUALIFY row_number() OVER (PARTITION BY nrp, kode_mk, tahun, semester
                                   ORDER BY batch_id DESC, path DESC, row_seq DESC) = 1)
    SELECT nrp, kode_mk, tahun::BIGINT AS tahun, semester, huruf_nilai AS stored_letter,
           latest_letter, batch_id, path, (latest_weight - bobot_nilai)::DOUBLE AS weight_change,
           latest_fails <> {IS_FAILURE} AS flips_pass
    FROM fact_transkrip JOIN dim_mahasiswa USING (id_mahasiswa) JOIN dim_matakuliah USING (id_mk)
    JOIN dim_waktu USING (id_waktu) JOIN dim_nilai USING (id_nilai)
    JOIN latest USING (nrp, kode_mk, tahun, semester)
    WHERE huruf_nilai <> latest_letter"""

SNAPSHOT_FACT_DRIFT = f"""
    WITH pairs AS (
        SELECT id_mahasiswa, id_waktu, jumlah_mk_semester::BIGINT AS jumlah_mk_semester,
               coalesce(grades, 0) AS fact_count, ips::DOUBLE AS ips,
               if(ips IS NULL OR grades IS NULL, NULL, {gpa("points", "sks_diambil_semester")})
                   AS fact_ips
        FROM fact_prestasi_semester FULL JOIN (
            SELECT id_mahasiswa, id_waktu, count(*) AS grades, sum(bobot_matkul) AS points
            FROM fact_transkrip GROUP BY ALL) USING (id_mahasiswa, id_waktu))
    SELECT id_mahasiswa, id_waktu,
           CASE WHEN ips IS NULL THEN 'no_snapshot' WHEN fact_count = 0 THEN 'no_facts'
                WHEN fact_count <> jumlah_mk_semester THEN 'course_count'
                WHEN fact_ips <> ips THEN 'gpa' END AS drift,
           jumlah_mk_semester, fact_count, ips, fact_ips
    FROM pairs WHERE drift IS NOT NULL"""
