"""DuckDB reference queries used to test the analytics that have exact results."""

from gradehouse.functions.sql import IS_FAILURE, fold_case_and_accents, count_where

_GRADES_JOIN = (
    "fact_transkrip JOIN dim_matakuliah USING (id_mk) JOIN dim_nilai USING (id_nilai)"
)
_TERM_GRADES_JOIN = f"{_GRADES_JOIN} JOIN dim_waktu USING (id_waktu)"
_TERMS_JOIN = "fact_prestasi_semester JOIN dim_waktu USING (id_waktu)"

COHORT_PROGRESS = f"""
    WITH members AS (
        SELECT id_mahasiswa, nrp[5:6] AS tahun_angkatan,
               count(*) OVER (PARTITION BY nrp[5:6]) AS cohort_size
        FROM dim_mahasiswa),
    careers AS (
        SELECT *, sum(sks_lulus_semester)
                      OVER (PARTITION BY id_mahasiswa ORDER BY tahun, semester) AS so_far
        FROM {_TERMS_JOIN} JOIN members USING (id_mahasiswa))
    SELECT tahun_angkatan, tahun::BIGINT AS tahun, semester, count(*) AS students,
           count(*) / min(cohort_size) AS share_of_cohort, avg(ips) AS mean_ips,
           avg(so_far) AS mean_credits_so_far
    FROM careers GROUP BY ALL"""

TOP_STUDENTS_PER_COHORT_TERM = f"""
    SELECT nrp[5:6] AS tahun_angkatan, tahun::BIGINT AS tahun, semester,
           row_number() OVER (PARTITION BY nrp[5:6], tahun, semester ORDER BY ips DESC, nrp)
               AS rank_no,
           nrp, nama_mahasiswa, ips::DOUBLE AS ips
    FROM {_TERMS_JOIN} JOIN dim_mahasiswa USING (id_mahasiswa) QUALIFY rank_no <= 10"""

TERM_GPA_QUANTILES = f"""
    SELECT tahun::BIGINT AS tahun, semester, count(*) AS students,
           quantile_disc(ips, 0.1)::DOUBLE AS p10, quantile_disc(ips, 0.5)::DOUBLE AS p50,
           quantile_disc(ips, 0.9)::DOUBLE AS p90
    FROM {_TERMS_JOIN} GROUP BY ALL"""

GRADE_DASHBOARD_TOTALS = f"""
    SELECT CASE WHEN tahap_mk IS NULL THEN 'all' WHEN tahun IS NULL THEN 'phase'
                WHEN semester IS NULL THEN 'year' ELSE 'term' END AS grain,
           tahap_mk, tahun::BIGINT AS tahun, semester, count(*) AS fact_count,
           {count_where(IS_FAILURE)} AS failures, count(DISTINCT id_mahasiswa) AS students,
           sum(bobot_matkul)::DOUBLE AS total_points, avg(bobot_nilai) AS mean_weight
    FROM {_TERM_GRADES_JOIN} GROUP BY ROLLUP (tahap_mk, tahun, semester) HAVING count(*) > 0"""

RETAKE_OUTCOMES = f"""
    WITH careers AS (
        SELECT kode_mk, list({IS_FAILURE} ORDER BY tahun, semester) AS failed,
               list(bobot_nilai ORDER BY tahun, semester) AS weights
        FROM {_TERM_GRADES_JOIN} GROUP BY kode_mk, id_mahasiswa)
    SELECT kode_mk, count(*) AS students, {count_where("failed[1]")} AS failed_first,
           {count_where("failed[1] AND len(failed) > 1")} AS retook,
           {count_where("failed[1] AND list_contains(failed, false)")} AS recovered,
           avg(weights[-1] - weights[1]) FILTER (WHERE failed[1] AND len(failed) > 1) AS mean_gain
    FROM careers GROUP BY kode_mk"""

_FITTING_CTES = ", ".join(
    f"""strengths_{step} AS MATERIALIZED (
            SELECT id_mahasiswa, avg(weight - level) AS strength
            FROM graded JOIN levels_{step - 1} USING (kode_mk) GROUP BY ALL),
        levels_{step} AS MATERIALIZED (
            SELECT kode_mk, avg(weight - strength) AS level
            FROM graded JOIN strengths_{step} USING (id_mahasiswa) GROUP BY ALL)"""
    for step in range(1, 11)
)

ADJUSTED_COURSE_DIFFICULTY = f"""
    WITH graded AS MATERIALIZED (
        SELECT id_mahasiswa, kode_mk, bobot_nilai::DOUBLE AS weight FROM {_GRADES_JOIN}),
    levels_0 AS (SELECT DISTINCT kode_mk, avg(weight) OVER () AS level FROM graded),
    {_FITTING_CTES}
    SELECT kode_mk, count(*) AS fact_count, avg(weight) AS raw_mean, min(level) AS adjusted_mean
    FROM graded JOIN levels_10 USING (kode_mk) GROUP BY kode_mk"""

COURSES_FAILED_TOGETHER = f"""
    WITH failures AS (
        SELECT *, count(*) OVER (PARTITION BY kode_mk) AS students
        FROM (SELECT DISTINCT id_mahasiswa, kode_mk FROM {_GRADES_JOIN} WHERE {IS_FAILURE}))
    SELECT a.kode_mk AS kode_a, b.kode_mk AS kode_b, a.students AS failed_a, b.students AS failed_b,
           count(*) AS failed_both,
           count(*) * (SELECT count(DISTINCT id_mahasiswa) FROM failures)
               / (a.students * b.students) AS lift
    FROM failures AS a JOIN failures AS b USING (id_mahasiswa) WHERE a.kode_mk < b.kode_mk
    GROUP BY a.kode_mk, b.kode_mk, a.students, b.students HAVING count(*) >= 2"""

COURSE_EQUIVALENCE_GROUPS = f"""
    WITH RECURSIVE printed AS (
        SELECT kode_mk, nama_mk FROM enrolments UNION SELECT kode_mk, nama_mk FROM dim_matakuliah),
    names AS (
        SELECT DISTINCT kode_mk, {fold_case_and_accents("nama_mk")} AS title
        FROM printed WHERE length(nama_mk) BETWEEN 1 AND 200),
    links AS MATERIALIZED (
        SELECT DISTINCT a.kode_mk, b.kode_mk AS other
        FROM names AS a JOIN names AS b USING (title)),
    reached(kode_mk, origin) AS (
        SELECT kode_mk, kode_mk FROM printed
        WHERE kode_mk NOT IN (SELECT kode_mk FROM links WHERE other < kode_mk)
        UNION
        SELECT other, origin FROM reached JOIN links USING (kode_mk) WHERE origin < other)
    SELECT kode_mk, min(origin) AS group_code,
           count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY kode_mk"""
