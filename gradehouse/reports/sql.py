"""DuckDB reference queries that give each report's expected rows and row order in tests."""

from gradehouse.functions.sql import (
    IS_FAILURE,
    LETTER_COUNTS,
    fold_case_and_accents,
    count_where,
    mean,
    pass_rate,
)

_IS_ACTIVE = f"{fold_case_and_accents('status_mahasiswa')} = 'normal/aktif'"
_IS_DB_SYSTEMS = f"{fold_case_and_accents('nama_mk')} = 'sistem basis data'"
_IS_DB_ADMIN = f"{fold_case_and_accents('nama_mk')} = 'administrasi basis data'"
_GRADES_JOIN = (
    "fact_transkrip JOIN dim_matakuliah USING (id_mk) JOIN dim_nilai USING (id_nilai)"
)
_TERM_GRADES_JOIN = f"{_GRADES_JOIN} JOIN dim_waktu USING (id_waktu)"
_TERMS_JOIN = "fact_prestasi_semester JOIN dim_waktu USING (id_waktu)"
_STUDENT_TERMS_JOIN = f"{_TERMS_JOIN} JOIN dim_mahasiswa USING (id_mahasiswa)"
_DESC, _ASC = "DESC NULLS LAST", "ASC NULLS FIRST"


def _rank_query(subquery: str, order_by: str, tiebreakers: str) -> str:
    return f"""
        SELECT *, rank() OVER (ORDER BY {order_by}) AS rank_no
        FROM ({subquery}) ORDER BY rank_no, {tiebreakers}"""


def _rank_students_query(column: str, sql_type: str, direction: str) -> str:
    subquery = f"SELECT nrp, nama_mahasiswa, {column}::{sql_type} AS {column} FROM dim_mahasiswa"
    return _rank_query(subquery, f"{column} {direction}", "nrp")


def _rank_course_terms_query(columns: str, measure: str) -> str:
    subquery = f"SELECT {columns} FROM {_TERM_GRADES_JOIN} GROUP BY kode_mk, nama_mk, tahun, semester"
    return _rank_query(subquery, f"{measure} {_DESC}", "kode_mk, tahun, semester")


def _grade_distribution_query(course_filter: str) -> str:
    return f"""
        SELECT min(nama_mk) AS nama_mk, huruf_nilai, count(*) AS jumlah_mahasiswa
        FROM {_GRADES_JOIN} WHERE {course_filter}
        GROUP BY huruf_nilai, bobot_nilai ORDER BY bobot_nilai DESC, huruf_nilai"""


def _pass_trend_query(course_filter: str) -> str:
    return f"""
        SELECT kode_mk, tahun::BIGINT AS tahun, semester, {pass_rate(5)} AS persentase_kelulusan
        FROM {_TERM_GRADES_JOIN} WHERE {course_filter}
        GROUP BY kode_mk, tahun, semester ORDER BY tahun, semester, kode_mk"""


def _grade_counts_query(course_filter: str) -> str:
    return f"""
        SELECT kode_mk, nama_mk, {LETTER_COUNTS}, tahun::BIGINT AS tahun, semester
        FROM {_TERM_GRADES_JOIN} WHERE {course_filter}
        GROUP BY kode_mk, nama_mk, tahun, semester ORDER BY tahun DESC, semester DESC, kode_mk"""


GPA_DESC = _rank_students_query("ipk_kumulatif", "DOUBLE", _DESC)
GPA_ASC = _rank_students_query("ipk_kumulatif", "DOUBLE", _ASC)
BACHELOR_GPA = _rank_students_query("ip_sarjana", "DOUBLE", _DESC)
FOUNDATION_GPA = _rank_students_query("ip_persiapan", "DOUBLE", _DESC)
CREDITS_DESC = _rank_students_query("sks_lulus", "BIGINT", _DESC)
CREDITS_ASC = _rank_students_query("sks_lulus", "BIGINT", _ASC)

STATUS_COUNTS = f"""
    SELECT min(status_mahasiswa) AS status_mahasiswa, count(*) AS jumlah_mahasiswa
    FROM dim_mahasiswa GROUP BY {fold_case_and_accents("status_mahasiswa")}"""

PHASE_GPA_CHANGE = _rank_query(
    f"""SELECT nrp, nama_mahasiswa, ip_persiapan::DOUBLE AS ip_persiapan,
               ip_sarjana::DOUBLE AS ip_sarjana, (ip_sarjana - ip_persiapan)::DOUBLE AS perubahan_ip
        FROM dim_mahasiswa WHERE {_IS_ACTIVE}""",
    f"perubahan_ip {_DESC}",
    "nrp",
)

COURSE_MEAN_GRADE = _rank_query(
    f"""SELECT kode_mk, nama_mk, {mean("bobot_nilai", 6)} AS rata_rata_bobot_nilai
        FROM {_GRADES_JOIN} GROUP BY kode_mk, nama_mk""",
    f"rata_rata_bobot_nilai {_DESC}",
    "kode_mk",
)

COURSE_POPULARITY = _rank_query(
    """SELECT kode_mk, nama_mk, count(*) AS jumlah_pengambil
       FROM fact_transkrip JOIN dim_matakuliah USING (id_mk) GROUP BY ALL""",
    f"jumlah_pengambil {_DESC}",
    "kode_mk",
)

GRADE_SPREAD_DB_SYSTEMS = _grade_distribution_query(_IS_DB_SYSTEMS)
GRADE_SPREAD_DB_ADMIN = _grade_distribution_query(_IS_DB_ADMIN)

PASS_RATES = _rank_course_terms_query(
    f"""kode_mk, nama_mk, tahun::BIGINT AS tahun, semester,
        {count_where("NOT " + IS_FAILURE)} AS jumlah_lulus, {count_where(IS_FAILURE)} AS jumlah_tidak_lulus,
        {pass_rate(5)} AS persentase_kelulusan""",
    "persentase_kelulusan",
)

PASS_TREND_DB_ADMIN = _pass_trend_query(_IS_DB_ADMIN)
PASS_TREND_DB_SYSTEMS = _pass_trend_query(_IS_DB_SYSTEMS)

STUDENT_GPA_TREND = f"""
    SELECT tahun::BIGINT AS tahun, semester, ips::DOUBLE AS ips,
           ipk_saat_itu::DOUBLE AS ipk_saat_itu, perubahan_ips::DOUBLE AS perubahan_ips
    FROM {_STUDENT_TERMS_JOIN} WHERE nrp = '90012000000001' ORDER BY tahun, semester"""

SMALLEST_GPA_GAINS = f"""
    SELECT nrp, nama_mahasiswa, tahun::BIGINT AS tahun, semester,
           perubahan_ips::DOUBLE AS perubahan_ips
    FROM {_STUDENT_TERMS_JOIN} WHERE perubahan_ips > 0
    ORDER BY perubahan_ips, nrp, tahun, semester LIMIT 10"""

COURSE_TERM_MEAN_GRADE = _rank_course_terms_query(
    f"""kode_mk, nama_mk, {mean("bobot_nilai", 2)} AS rata_rata_bobot_nilai,
        tahun::BIGINT AS tahun, semester""",
    "rata_rata_bobot_nilai",
)

TERM_MEAN_HEADER_GPA = f"""
    SELECT tahun::BIGINT AS tahun, semester, {mean("ipk_kumulatif", 6)} AS rata_rata_ipk_kumulatif
    FROM {_STUDENT_TERMS_JOIN} GROUP BY tahun, semester ORDER BY tahun, semester"""

GRADE_COUNTS_DB_ADMIN = _grade_counts_query(_IS_DB_ADMIN)
GRADE_COUNTS_DB_SYSTEMS = _grade_counts_query(_IS_DB_SYSTEMS)

ABOVE_MEAN_GPA = """
    SELECT nrp, nama_mahasiswa, gpa::DOUBLE AS ipk_kumulatif
    FROM (SELECT nrp, nama_mahasiswa, ipk_kumulatif AS gpa FROM dim_mahasiswa)
    QUALIFY gpa * count(gpa) OVER () > sum(gpa) OVER ()"""

LARGEST_COURSES = """
    SELECT kode_mk, nama_mk, sks_mk::BIGINT AS sks_mk
    FROM dim_matakuliah ORDER BY sks_mk DESC, kode_mk LIMIT 10"""

STUDENTS_PER_PHASE = """
    SELECT tahap_mk, count(DISTINCT id_mahasiswa) AS jumlah_mahasiswa
    FROM fact_transkrip JOIN dim_matakuliah USING (id_mk) GROUP BY ALL"""

LOWEST_BACHELOR_GPA = f"""
    SELECT nrp, nama_mahasiswa, ip_sarjana::DOUBLE AS ip_sarjana
    FROM dim_mahasiswa WHERE {_IS_ACTIVE} ORDER BY ip_sarjana {_ASC}, nrp LIMIT 5"""

TERM_MEAN_GPA = _rank_query(
    f"""SELECT tahun::BIGINT AS tahun, semester, {mean("ips", 6)} AS rata_rata_ips_semester
        FROM {_TERMS_JOIN} GROUP BY tahun, semester""",
    f"rata_rata_ips_semester {_DESC}",
    "tahun, semester",
)

MOST_FAILURES = _rank_course_terms_query(
    f"""kode_mk, nama_mk, tahun::BIGINT AS tahun, semester,
        {count_where(IS_FAILURE)} AS jml_mahasiswa_tidak_lulus""",
    "jml_mahasiswa_tidak_lulus",
)

TERM_MEAN_CREDITS = f"""
    SELECT tahun::BIGINT AS tahun, semester,
           {mean("sks_diambil_semester", 4)} AS rata_rata_sks_diambil
    FROM {_STUDENT_TERMS_JOIN} WHERE {_IS_ACTIVE} GROUP BY tahun, semester ORDER BY tahun, semester"""

COHORT_SIZES = """
    SELECT nrp[5:6] AS tahun_angkatan, count(*) AS jumlah_mahasiswa
    FROM dim_mahasiswa GROUP BY ALL ORDER BY tahun_angkatan"""

GRADE_VARIETY = _rank_query(
    f"""SELECT min(nama_mk) AS nama_mk, count(DISTINCT huruf_nilai) AS jumlah_variasi_nilai
        FROM {_GRADES_JOIN} GROUP BY {fold_case_and_accents("nama_mk")}""",
    f"jumlah_variasi_nilai {_DESC}",
    "nama_mk",
)

_ORDERED_REPORTS = (
    GPA_DESC,
    GPA_ASC,
    BACHELOR_GPA,
    FOUNDATION_GPA,
    CREDITS_DESC,
    CREDITS_ASC,
    STATUS_COUNTS,
    PHASE_GPA_CHANGE,
    COURSE_MEAN_GRADE,
    COURSE_POPULARITY,
    GRADE_SPREAD_DB_SYSTEMS,
    GRADE_SPREAD_DB_ADMIN,
    PASS_RATES,
    PASS_TREND_DB_ADMIN,
    PASS_TREND_DB_SYSTEMS,
    STUDENT_GPA_TREND,
    SMALLEST_GPA_GAINS,
    COURSE_TERM_MEAN_GRADE,
    TERM_MEAN_HEADER_GPA,
    GRADE_COUNTS_DB_ADMIN,
    GRADE_COUNTS_DB_SYSTEMS,
    ABOVE_MEAN_GPA,
    LARGEST_COURSES,
    STUDENTS_PER_PHASE,
    LOWEST_BACHELOR_GPA,
    TERM_MEAN_GPA,
    MOST_FAILURES,
    TERM_MEAN_CREDITS,
    COHORT_SIZES,
    GRADE_VARIETY,
)

RUN_INSIGHT_REPORTS = " UNION ALL ".join(
    f"SELECT {report_no}::BIGINT AS report_no, count(*) AS row_count FROM ({report_query})"
    for report_no, report_query in enumerate(_ORDERED_REPORTS, start=1)
)
