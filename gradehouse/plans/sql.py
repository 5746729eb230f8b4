"""What the loads leave behind, as DuckDB SQL for the tests.

New ids can have any value, so the statements go by natural keys. Those whose names end in
``_WITH_STORED_IDS`` show null where the query shows a new id.
"""

from gradehouse.functions import sql
from gradehouse.functions.sql import (
    IS_FAILURE,
    HEADER_WITHIN_LIMITS,
    IS_TRANSCRIPT,
    DECODED_TEXT,
)
from gradehouse.operators.sql import WITH_PARSED_TEXTS, PARSING_CTES, TERM_CTES
from gradehouse.schema import GRADE_SCALE, STAR_TABLES, STUDENT_COLUMNS

_FACT_KEY = "nrp, kode_mk, tahun, semester"
_LOAD_ORDER = "ORDER BY batch_id, path, row_seq"
_LATEST_FIRST = "ORDER BY batch_id DESC, path DESC"
_MEASURES = """ips, sks_diambil_semester, sks_lulus_semester, jumlah_mk_semester, ipk_saat_itu,
    perubahan_ips"""
_STUDENT_COLUMNS = ", ".join(STUDENT_COLUMNS)
_SNAPSHOT_COLUMNS = f"nrp, tahun, semester, {_MEASURES}"
_ANALYSIS_COLUMNS = f"{sql.ANALYSIS_MEASURES}, {sql.LETTER_COUNTS}"

# Each intake defines the ``delivered_headers`` and the ``delivered`` course rows that load.

_FROM_FILES = f"""
    decoded AS (
        SELECT batch_id, path, string_split({DECODED_TEXT}, chr(12)) AS pages
        FROM transcript_files WHERE {IS_TRANSCRIPT}),
    texts AS MATERIALIZED (SELECT batch_id, path, {sql.assemble_pages("pages")} AS text FROM decoded),
    {PARSING_CTES},
    accepted AS (SELECT batch_id, path, nrp FROM outcomes WHERE outcome = 'accepted'),
    delivered_headers AS (FROM headers SEMI JOIN accepted USING (batch_id, path)),
    delivered AS (FROM course_rows JOIN accepted USING (batch_id, path))"""

_FROM_DOCUMENTS = f"""
    delivered_headers AS (
        FROM student_headers SEMI JOIN enrolments USING (batch_id, path, nrp) WHERE {HEADER_WITHIN_LIMITS}),
    delivered AS (FROM enrolments SEMI JOIN delivered_headers USING (batch_id, path, nrp))"""

_FROM_ALL_ROWS = f"""
    delivered_headers AS (FROM student_headers WHERE {HEADER_WITHIN_LIMITS}),
    delivered AS (FROM enrolments)"""

# Each opening state defines the ``scale`` and whether the stored tables count.

_STANDARD_SCALE = f"""
    (VALUES {", ".join(map(str, GRADE_SCALE.items()))}) AS standard(huruf_nilai, bobot_nilai)"""

_ONTO_NOTHING = f"scale AS (FROM {_STANDARD_SCALE}), opening AS (SELECT false AS kept)"

_ONTO_TABLES = "scale AS (FROM dim_nilai), opening AS (SELECT true AS kept)"

_ONTO_WAREHOUSE = f"""
    scale AS (
        SELECT huruf_nilai, bobot_nilai FROM dim_nilai
        UNION ALL FROM {_STANDARD_SCALE} WHERE NOT EXISTS (FROM dim_nilai)),
    opening AS (SELECT true AS kept)"""

_KEPT = "(SELECT kept FROM opening)"

# The course rows that may make a fact are those whose course exists by then.

_ROWS_OF_KNOWN_COURSES = f"""
    gradable AS (
        FROM delivered
        QUALIFY bool_or(length(nama_mk) <= 200) OVER (PARTITION BY kode_mk {_LOAD_ORDER})
                OR kode_mk IN (SELECT kode_mk FROM dim_matakuliah))"""

_MERGED = f"""
    latest_headers AS (
        SELECT nrp, batch_id, path, nama_mahasiswa, status_mahasiswa,
               ipk_kumulatif::DOUBLE AS ipk_kumulatif,
               sks_tempuh::BIGINT AS sks_tempuh, sks_lulus::BIGINT AS sks_lulus,
               coalesce(ip_persiapan, 0)::DOUBLE AS ip_persiapan,
               coalesce(sks_persiapan, 0)::BIGINT AS sks_persiapan,
               coalesce(ip_sarjana, 0)::DOUBLE AS ip_sarjana,
               coalesce(sks_sarjana, 0)::BIGINT AS sks_sarjana
        FROM delivered_headers QUALIFY row_number() OVER (PARTITION BY nrp {_LATEST_FIRST}) = 1),
    old_students AS (FROM dim_mahasiswa WHERE {_KEPT}),
    students AS (
        SELECT id_mahasiswa, latest_headers.* EXCLUDE (batch_id, path),
               if(id_mahasiswa IS NULL, 'inserted', 'updated') AS merge_action
        FROM latest_headers LEFT JOIN old_students USING (nrp)
        UNION ALL
        SELECT *, 'kept' FROM old_students ANTI JOIN latest_headers USING (nrp)),
    old_courses AS (FROM dim_matakuliah WHERE {_KEPT}),
    courses AS (
        SELECT *, false AS is_new FROM old_courses
        UNION ALL
        SELECT NULL, kode_mk, nama_mk, sks_mk::BIGINT, tahap_mk, true
        FROM delivered ANTI JOIN old_courses USING (kode_mk) WHERE length(nama_mk) <= 200
        QUALIFY row_number() OVER (PARTITION BY kode_mk {_LOAD_ORDER}) = 1),
    calendar AS (
        SELECT id_waktu, tahun::BIGINT AS tahun, semester, id_waktu IS NULL AS is_new
        FROM (FROM dim_waktu WHERE {_KEPT})
        FULL JOIN (SELECT DISTINCT tahun, semester FROM delivered) USING (tahun, semester)),
    old_facts AS (
        SELECT nrp, kode_mk, tahun::BIGINT AS tahun, semester, huruf_nilai, bobot_matkul
        FROM fact_transkrip JOIN dim_mahasiswa USING (id_mahasiswa)
        JOIN dim_matakuliah USING (id_mk) JOIN dim_waktu USING (id_waktu)
        JOIN dim_nilai USING (id_nilai) WHERE {_KEPT}),
    facts AS (
        SELECT *, false AS is_new FROM old_facts
        UNION ALL
        SELECT {_FACT_KEY}, huruf_nilai, sks_mk * bobot_nilai, true
        FROM gradable JOIN scale USING (huruf_nilai) ANTI JOIN old_facts USING ({_FACT_KEY})
        QUALIFY row_number() OVER (PARTITION BY {_FACT_KEY} {_LOAD_ORDER}) = 1),
    {TERM_CTES},
    old_snapshots AS (
        SELECT nrp, tahun, semester, {_MEASURES}
        FROM fact_prestasi_semester JOIN dim_mahasiswa USING (id_mahasiswa)
        JOIN dim_waktu USING (id_waktu) WHERE {_KEPT}),
    snapshots AS (
        SELECT nrp, tahun, semester, {_MEASURES}, was_stored IS NULL AS is_new
        FROM terms LEFT JOIN (SELECT nrp, tahun, semester, true AS was_stored FROM old_snapshots)
                   USING (nrp, tahun, semester)
        QUALIFY row_number() OVER (PARTITION BY nrp, tahun, semester {_LATEST_FIRST}) = 1
        UNION ALL
        SELECT *, false FROM old_snapshots ANTI JOIN terms USING (nrp, tahun, semester))"""

_LOADED = f"{_ROWS_OF_KNOWN_COURSES}, {_MERGED}"

FILES_INTO_NOTHING = f"WITH {_FROM_FILES}, {_ONTO_NOTHING}, {_LOADED}"
FILES_INTO_STORED = f"WITH {_FROM_FILES}, {_ONTO_WAREHOUSE}, {_LOADED}"
DAYS_INTO_STORED = FILES_INTO_STORED.replace("transcript_files", "daily_files")
DOCUMENTS_INTO_STORED = f"WITH {_FROM_DOCUMENTS}, {_ONTO_WAREHOUSE}, {_LOADED}"
ROWS_INTO_STORED = f"WITH {_FROM_ALL_ROWS}, {_ONTO_TABLES}, {_LOADED}"

LOAD_TRANSCRIPT_FOLDER = f"""{FILES_INTO_NOTHING}
    SELECT {_FACT_KEY}, nama_mahasiswa, nama_mk, tahap_mk, huruf_nilai,
           bobot_matkul::DOUBLE AS bobot_matkul
    FROM facts JOIN students USING (nrp) JOIN courses USING (kode_mk)"""

LOAD_FOLDER_INCREMENTAL = f"""{FILES_INTO_STORED}
    SELECT nrp, tahun, semester, status_mahasiswa, {_MEASURES},
           coalesce(points, 0)::DOUBLE AS fact_points
    FROM snapshots JOIN students USING (nrp)
    LEFT JOIN (SELECT nrp, tahun, semester, sum(bobot_matkul) AS points FROM facts GROUP BY ALL)
              USING (nrp, tahun, semester)"""

STUDENT_TOTALS = """
    SELECT nrp, status_mahasiswa, ipk_kumulatif,
           coalesce(grades, 0) AS fact_count, coalesce(points, 0)::DOUBLE AS total_points,
           coalesce(periods, 0) AS term_count, coalesce(credits, 0)::BIGINT AS total_credits
    FROM students
    LEFT JOIN (SELECT nrp, count(*) AS grades, sum(bobot_matkul) AS points
               FROM facts GROUP BY nrp) USING (nrp)
    LEFT JOIN (SELECT nrp, count(*) AS periods, sum(sks_diambil_semester) AS credits
               FROM snapshots GROUP BY nrp) USING (nrp)"""

LOAD_BATCH = LOAD_BUCKETED_WAREHOUSE = DOCUMENTS_INTO_STORED + STUDENT_TOTALS

_TABLE_TOTALS = f""",
    summaries AS (
        SELECT count(*) AS takers, {sql.PASS_COUNTS} FROM facts GROUP BY kode_mk, tahun, semester)
    """ + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               coalesce(sum({column}::DECIMAL(18, 2)), 0)::DOUBLE AS control_total FROM {rows}"""
    for name, rows, column in (
        ("dim_mahasiswa", "students", "sks_lulus"),
        ("dim_matakuliah", "courses", "sks_mk"),
        ("dim_waktu", "calendar", "tahun"),
        ("dim_nilai", "scale", "bobot_nilai"),
        ("fact_transkrip", "facts", "bobot_matkul"),
        ("fact_prestasi_semester", "snapshots", "ips"),
        ("fact_kelulusan", "summaries", "jml_mahasiswa_lulus"),
        ("fact_analisis_matakuliah", "summaries", "takers"),
    )
)

RESUME_INTERRUPTED_LOAD = DOCUMENTS_INTO_STORED + _TABLE_TOTALS

_NO_DAYS_INTO_STORED = DAYS_INTO_STORED.replace(
    "daily_files", "(FROM daily_files LIMIT 0)"
)
_WIDTHS = ", ".join(
    f"('{table.name}', {len(table.columns)}::BIGINT)" for table in STAR_TABLES
)

SHARE_WAREHOUSE_TABLES = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, table_name, column_count, row_count, control_total
        FROM ({state}{_TABLE_TOTALS})
        JOIN (VALUES {_WIDTHS}) AS widths(table_name, column_count) USING (table_name)"""
    for stage, state in (
        ("opening", _NO_DAYS_INTO_STORED),
        ("loaded", DAYS_INTO_STORED),
    )
)

LOOK_UP_STUDENTS = f"""{DAYS_INTO_STORED}
    SELECT nrp, nama_mahasiswa, status_mahasiswa, tahun::BIGINT AS tahun, semester, kode_mk,
           nama_mk, huruf_nilai, bobot_matkul::DOUBLE AS bobot_matkul, ips::DOUBLE AS ips,
           ipk_saat_itu::DOUBLE AS ipk_saat_itu
    FROM dim_mahasiswa SEMI JOIN accepted USING (nrp)
    LEFT JOIN (FROM fact_transkrip JOIN dim_matakuliah USING (id_mk) JOIN dim_waktu USING (id_waktu)
               JOIN dim_nilai USING (id_nilai)
               LEFT JOIN fact_prestasi_semester USING (id_mahasiswa, id_waktu))
              USING (id_mahasiswa)"""

ERASE_STUDENTS = f"""
    WITH graded AS (
        SELECT kode_mk, tahun::BIGINT AS tahun, semester, huruf_nilai, bobot_nilai,
               coalesce({sql.fold_case_and_accents("status_mahasiswa")} = 'mengundurkan diri', false) AS goes
        FROM fact_transkrip JOIN dim_mahasiswa USING (id_mahasiswa)
        JOIN dim_matakuliah USING (id_mk) JOIN dim_waktu USING (id_waktu)
        JOIN dim_nilai USING (id_nilai))
    FROM (SELECT kode_mk, tahun, semester, count(*) AS erased FROM graded WHERE goes GROUP BY ALL)
    LEFT JOIN (SELECT kode_mk, tahun, semester, {sql.PASS_COUNTS}, {sql.ANALYSIS_MEASURES}
               FROM graded WHERE NOT goes GROUP BY kode_mk, tahun, semester)
              USING (kode_mk, tahun, semester)"""


def _insert_only_feed_query(name: str, key: str, value: str, rows: str) -> str:
    """Feed lines for a table whose rows never change: each new key on its first day."""
    return f"""
        SELECT batch_id, '{name}' AS table_name, {key}, true AS is_new, {value}::DOUBLE AS new_value
        FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} {_LOAD_ORDER}) = 1"""


def _upsert_feed_query(name: str, key: str, value: str, states: str) -> str:
    """Feed lines from each key's ``state`` per day, where the opening one has no ``batch_id``."""
    return f"""
        SELECT batch_id, '{name}' AS table_name, {key}, row_number() OVER past = 1 AS is_new,
               (lag({value}) OVER past)::DOUBLE AS old_value, {value}::DOUBLE AS new_value
        FROM {states} WINDOW past AS (PARTITION BY {key} ORDER BY batch_id NULLS FIRST)
        QUALIFY batch_id IS NOT NULL AND state IS DISTINCT FROM lag(state) OVER past"""


_COURSE_TERM = "kode_mk, tahun, semester"
_NEW_COURSES = (
    "delivered ANTI JOIN old_courses USING (kode_mk) WHERE length(nama_mk) <= 200"
)
_NEW_TERMS = "delivered ANTI JOIN dim_waktu USING (tahun, semester)"
_FEED_LINES = " UNION ALL BY NAME ".join(
    [
        _insert_only_feed_query("dim_matakuliah", "kode_mk", "sks_mk", _NEW_COURSES),
        _insert_only_feed_query("dim_waktu", "tahun, semester", "tahun", _NEW_TERMS),
        _insert_only_feed_query(
            "fact_transkrip", _FACT_KEY, "(sks_mk * bobot_nilai)", "added"
        ),
        _upsert_feed_query("dim_mahasiswa", "nrp", "sks_lulus", "student_days"),
        _upsert_feed_query(
            "fact_prestasi_semester", "nrp, tahun, semester", "ips", "snapshot_days"
        ),
        _upsert_feed_query("fact_kelulusan", _COURSE_TERM, "passed", "summary_days"),
        _upsert_feed_query(
            "fact_analisis_matakuliah", _COURSE_TERM, "state", "summary_days"
        ),
    ]
)

WAREHOUSE_CHANGE_FEED = f"""{DAYS_INTO_STORED},
    student_days AS (
        SELECT *, ({_STUDENT_COLUMNS}) AS state
        FROM (SELECT batch_id, {_STUDENT_COLUMNS} FROM delivered_headers
              QUALIFY path = max(path) OVER (PARTITION BY nrp, batch_id)
              UNION ALL SELECT NULL, {_STUDENT_COLUMNS} FROM old_students)),
    snapshot_days AS (
        SELECT *, ({_MEASURES}) AS state
        FROM (SELECT batch_id, {_SNAPSHOT_COLUMNS} FROM terms
              QUALIFY path = max(path) OVER (PARTITION BY nrp, tahun, semester, batch_id)
              UNION ALL SELECT NULL, {_SNAPSHOT_COLUMNS} FROM old_snapshots)),
    added AS (
        FROM gradable JOIN scale USING (huruf_nilai) ANTI JOIN old_facts USING ({_FACT_KEY})
        QUALIFY row_number() OVER (PARTITION BY {_FACT_KEY} {_LOAD_ORDER}) = 1),
    summary_days AS (
        SELECT DISTINCT batch_id, {_COURSE_TERM}, count(*) OVER so_far AS state,
               {sql.count_where("NOT " + IS_FAILURE)} OVER so_far AS passed
        FROM (SELECT batch_id, {_COURSE_TERM}, huruf_nilai FROM added
              UNION ALL SELECT NULL, {_COURSE_TERM}, huruf_nilai FROM old_facts)
        WINDOW so_far AS (PARTITION BY {_COURSE_TERM} ORDER BY batch_id NULLS FIRST))
    SELECT batch_id, table_name, {_FACT_KEY}, if(is_new, 'insert', 'update') AS change_type,
           old_value, new_value
    FROM ({_FEED_LINES})"""

PARSE_TRANSCRIPT_FOLDER = f"""WITH {_FROM_FILES}
    SELECT batch_id, path, if(pages IS NULL, 'unreadable', outcome) AS outcome,
           coalesce(len(pages), 0) AS page_count, loaded.nrp, nama_mahasiswa, ipk_kumulatif,
           row_count AS course_rows, credits
    FROM decoded JOIN outcomes USING (batch_id, path)
    LEFT JOIN (FROM delivered_headers JOIN row_counts USING (batch_id, path)) AS loaded
              USING (batch_id, path)"""

VALIDATE_DOCUMENTS = f"{WITH_PARSED_TEXTS} SELECT * FROM outcomes"

CREATE_WAREHOUSE = """
    WITH stored(table_name, row_count, weight_total) AS (
        SELECT 'dim_nilai', if(count(*) = 0, 7, count(*)), coalesce(sum(bobot_nilai), 16)::DOUBLE
        FROM dim_nilai
        UNION ALL SELECT 'dim_mahasiswa', count(*), NULL FROM dim_mahasiswa
        UNION ALL SELECT 'dim_matakuliah', count(*), NULL FROM dim_matakuliah
        UNION ALL SELECT 'dim_waktu', count(*), NULL FROM dim_waktu
        UNION ALL SELECT 'fact_transkrip', count(*), NULL FROM fact_transkrip
        UNION ALL SELECT 'fact_prestasi_semester', count(*), NULL FROM fact_prestasi_semester
        UNION ALL SELECT 'fact_kelulusan', 0, NULL
        UNION ALL SELECT 'fact_analisis_matakuliah', 0, NULL)
    SELECT 'existing' AS scenario, * FROM stored
    UNION ALL
    SELECT 'empty', table_name, if(table_name = 'dim_nilai', 7, 0),
           if(table_name = 'dim_nilai', 16, NULL)
    FROM stored"""

STUDENTS_WITH_STORED_IDS = f"{ROWS_INTO_STORED} SELECT * FROM students"
COURSES_WITH_STORED_IDS = f"{ROWS_INTO_STORED} SELECT * FROM courses"
TERMS_WITH_STORED_IDS = f"{ROWS_INTO_STORED} SELECT * FROM calendar"

ROWS_WITH_STORED_IDS = """
    SELECT DISTINCT batch_id, path, row_seq::BIGINT AS row_seq, id_mahasiswa, id_mk, id_waktu,
           id_mahasiswa IS NULL AS new_student, id_mk IS NULL AS new_course,
           id_waktu IS NULL AS new_term
    FROM enrolments LEFT JOIN dim_mahasiswa USING (nrp) LEFT JOIN dim_matakuliah USING (kode_mk)
    LEFT JOIN dim_waktu USING (tahun, semester)"""

WEIGH_GRADES = f"""
    SELECT DISTINCT batch_id, path, row_seq::BIGINT AS row_seq, huruf_nilai,
           id_nilai IS NOT NULL AS known, bobot_nilai::DOUBLE AS bobot_nilai,
           (bobot_nilai * sks_mk)::DOUBLE AS bobot_matkul, if(known, NOT {IS_FAILURE}, NULL) AS passed
    FROM enrolments LEFT JOIN dim_nilai USING (huruf_nilai)"""

LOAD_TRANSCRIPT_FACTS = f"""{ROWS_INTO_STORED}
    SELECT * REPLACE (bobot_matkul::DOUBLE AS bobot_matkul) FROM facts"""

PASS_FAIL_COUNTS = f"""{ROWS_INTO_STORED}
    SELECT kode_mk, tahun, semester, {sql.PASS_COUNTS}, {sql.count_where("is_new")} AS added
    FROM facts GROUP BY ALL"""

UPSERT_SEMESTER_SNAPSHOT = f"{ROWS_INTO_STORED} SELECT * FROM snapshots"

REFRESH_COURSE_ANALYSIS = f"""
    SELECT kode_mk, tahun::BIGINT AS tahun, semester, {sql.ANALYSIS_MEASURES}, {sql.LETTER_COUNTS}
    FROM fact_transkrip JOIN dim_matakuliah USING (id_mk) JOIN dim_waktu USING (id_waktu)
    JOIN dim_nilai USING (id_nilai) GROUP BY kode_mk, tahun, semester"""

PUBLISH_JDBC = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
               coalesce(sum({column}), 0)::DOUBLE AS control_total
        FROM (SELECT {column}, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM {name})"""
    for name, column in (
        ("dim_mahasiswa", "ipk_kumulatif"),
        ("dim_matakuliah", "sks_mk"),
        ("dim_waktu", "tahun"),
        ("dim_nilai", "bobot_nilai"),
        ("fact_transkrip", "bobot_matkul"),
        ("fact_prestasi_semester", "ips"),
    )
)

APPLY_GRADE_CORRECTIONS = f"""{ROWS_INTO_STORED},
    latest AS (
        SELECT {_FACT_KEY}, huruf_nilai AS latest_letter, sks_mk * bobot_nilai AS latest_points
        FROM delivered JOIN scale USING (huruf_nilai)
        QUALIFY row_number() OVER (PARTITION BY {_FACT_KEY} {_LATEST_FIRST}, row_seq DESC) = 1),
    restated AS (
        SELECT kode_mk, tahun, semester, coalesce(latest_letter <> huruf_nilai, false) AS differs,
               if(differs, latest_points, bobot_matkul) AS points,
               coalesce(latest_letter, old_facts.huruf_nilai) AS letter
        FROM old_facts LEFT JOIN latest USING ({_FACT_KEY}))
    SELECT kode_mk, tahun, semester, {sql.count_where("differs")} AS corrected,
           sum(points)::DOUBLE AS total_points, {sql.PASS_COUNTS},
           {sql.mean("bobot_nilai", 2)} AS rata_rata_bobot_nilai,
           {sql.pass_rate(2)} AS persentase_kelulusan
    FROM restated JOIN scale ON letter = huruf_nilai
    GROUP BY kode_mk, tahun, semester HAVING bool_or(differs)"""


def _summary_query(measures: str) -> str:
    return f"""SELECT kode_mk, tahun, semester, {measures}
               FROM {{}}facts JOIN scale USING (huruf_nilai) GROUP BY kode_mk, tahun, semester"""


def _sync_stats_query(name: str, column: str, before: str, after: str) -> str:
    total = f"count(*) AS row_count, coalesce(sum({column}::DECIMAL(18, 2)), 0)::DOUBLE"
    return f"""
        SELECT 1::BIGINT AS sync_no, '{name}' AS table_name, count(*) AS inserted,
               0::BIGINT AS updated, {total} AS control_total
        FROM ({before})
        UNION ALL
        SELECT 2, '{name}', count(*) - (SELECT count(*) FROM ({before})),
               (SELECT count(*) FROM ({before} EXCEPT {after})), {total}
        FROM ({after})"""


SYNC_RELATIONAL_COPY = DOCUMENTS_INTO_STORED + " UNION ALL ".join(
    [
        _sync_stats_query(
            "dim_waktu", "tahun", "FROM calendar WHERE NOT is_new", "FROM calendar"
        ),
        *(
            _sync_stats_query(name, column, rows.format("old_"), rows.format(""))
            for name, column, rows in (
                (
                    "dim_mahasiswa",
                    "sks_lulus",
                    f"SELECT {_STUDENT_COLUMNS} FROM {{}}students",
                ),
                ("dim_matakuliah", "sks_mk", "SELECT kode_mk, sks_mk FROM {}courses"),
                ("dim_nilai", "bobot_nilai", "FROM scale"),
                ("fact_transkrip", "bobot_matkul", "SELECT bobot_matkul FROM {}facts"),
                (
                    "fact_prestasi_semester",
                    "ips",
                    f"SELECT {_SNAPSHOT_COLUMNS} FROM {{}}snapshots",
                ),
                (
                    "fact_kelulusan",
                    "jml_mahasiswa_lulus",
                    _summary_query(sql.PASS_COUNTS),
                ),
                (
                    "fact_analisis_matakuliah",
                    "jumlah_pengambil_mk",
                    _summary_query(_ANALYSIS_COLUMNS),
                ),
            )
        ),
    ]
)
