"""DuckDB reference SQL that gives the expected text, parsing and GPA query results in tests."""

from collections.abc import Callable

from gradehouse.functions import sql
from gradehouse.functions.sql import (
    ANALYSIS_MEASURES,
    IS_FAILURE,
    HEADER_WITHIN_LIMITS,
    collapsed,
    gpa,
    rounded_ratio,
)


def _regex_literal(pattern: str) -> str:
    return "'" + pattern.replace(r"\s", sql.WHITESPACE_PATTERN) + "'"


def _extract_first_match(pattern: str, group: int = 1) -> str:
    return f"regexp_extract_all(text, {_regex_literal(pattern)}, {group})[1]"


def _parse_gpa(gpa_expr: str) -> str:
    number = f"coalesce({gpa_expr}, '0')"
    return f"coalesce(try_cast({number} AS DECIMAL(38, 2))::DOUBLE, try_cast({number} AS DOUBLE))"


# Regex patterns for the transcript fields.
_IDENTITY_PATTERN = r"(?s)NRP\s*/\s*Nama\s*([0-9]+)\s*/\s*(.*?)\s*SKS Tempuh"
_CREDITS_PATTERN = r"SKS\s*Tempuh\s*/\s*SKS\s*Lulus\s*([0-9]+)\s*/\s*([0-9]+)"
_STATUS_PATTERN = r"(?s)Status\s*(.*?)(Tahap|---)"
_BEFORE_BACHELOR_PATTERN = r"(?s)^(.*?)Tahap:\s*Sarjana"
_GAP_AND_ENTRY_PATTERN = (
    r"(?s)(.*?)([A-Z]{2}[0-9]{5,6})\s*(.*?)\s*([0-9])\s*"
    r"([0-9]{4})/(Gs|Gn)/[A-Z]{1,2}\s*([A-Z]{1,2})"
)
_GROUP_NAMES = ("whole", "gap", "code", "title", "digit", "yyyy", "half", "letter")
_ENTRY_GROUPS = ", ".join(
    f"unnest(regexp_extract_all(text, {_regex_literal(_GAP_AND_ENTRY_PATTERN)}, {group})) AS {name}"
    for group, name in enumerate(_GROUP_NAMES)
)

# CTEs that parse the ``texts`` table into ``headers``, ``course_rows`` and ``outcomes``.
PARSING_CTES = f"""
    printed AS (
        SELECT batch_id, path, {_extract_first_match(_IDENTITY_PATTERN)} AS nrp,
               {collapsed(_extract_first_match(_IDENTITY_PATTERN, 2))} AS nama_mahasiswa,
               {collapsed(_extract_first_match(_STATUS_PATTERN))} AS status_mahasiswa,
               {_extract_first_match(r"IPK\s*([0-9.]+)")} AS gpa,
               {_extract_first_match(_CREDITS_PATTERN)} AS attempted, {_extract_first_match(_CREDITS_PATTERN, 2)} AS passed,
               {_extract_first_match(r"(?i)IP Tahap Persiapan\s*:\s*([0-9.]+)")} AS first_gpa,
               {_extract_first_match(r"(?i)Total Sks Tahap Persiapan\s*:\s*([0-9]+)")} AS first_credits,
               {_extract_first_match(r"(?i)IP Tahap Sarjana\s*:\s*([0-9.]+)")} AS second_gpa,
               {_extract_first_match(r"(?i)Total Sks Tahap Sarjana\s*:\s*([0-9]+)")} AS second_credits
        FROM texts),
    headers AS (
        SELECT batch_id, path, nrp, nama_mahasiswa, status_mahasiswa,
               {_parse_gpa("gpa")} AS ipk_kumulatif,
               try_cast(attempted AS BIGINT) AS sks_tempuh, try_cast(passed AS BIGINT) AS sks_lulus,
               {_parse_gpa("first_gpa")} AS ip_persiapan,
               try_cast(coalesce(first_credits, '0') AS BIGINT) AS sks_persiapan,
               {_parse_gpa("second_gpa")} AS ip_sarjana,
               try_cast(coalesce(second_credits, '0') AS BIGINT) AS sks_sarjana
        FROM printed
        WHERE (nrp || status_mahasiswa || gpa || attempted) IS NOT NULL
          AND (ipk_kumulatif + ip_persiapan + ip_sarjana) IS NOT NULL),
    entries AS (
        SELECT batch_id, path, length({_extract_first_match(_BEFORE_BACHELOR_PATTERN)}) AS marker, {_ENTRY_GROUPS},
               generate_subscripts(regexp_extract_all(text, {_regex_literal(_GAP_AND_ENTRY_PATTERN)}), 1) AS row_seq
        FROM texts),
    course_rows AS (
        SELECT batch_id, path, row_seq, code AS kode_mk, {collapsed("title")} AS nama_mk,
               digit::BIGINT AS sks_mk, yyyy::BIGINT AS tahun,
               if(half = 'Gs', 'Gasal', 'Genap') AS semester, letter AS huruf_nilai,
               if(sum(length(whole)) OVER (PARTITION BY batch_id, path ORDER BY row_seq)
                  - length(whole) + length(gap) > marker, 'Sarjana', 'Persiapan') AS tahap_mk
        FROM entries),
    row_counts AS (
        SELECT batch_id, path, count(*) AS row_count, sum(sks_mk)::BIGINT AS credits
        FROM course_rows GROUP BY ALL),
    outcomes AS (
        SELECT batch_id, path,
               CASE WHEN coalesce(text, '') = '' THEN 'no_text'
                    WHEN nrp IS NULL THEN 'bad_header'
                    WHEN row_count IS NULL THEN 'no_courses'
                    WHEN {HEADER_WITHIN_LIMITS} AND greatest(ipk_kumulatif, ip_persiapan, ip_sarjana) < 10
                         AND (sks_tempuh | sks_lulus | sks_persiapan | sks_sarjana) <= 2147483647
                    THEN 'accepted' ELSE 'oversized' END AS outcome,
               nrp
        FROM texts LEFT JOIN headers USING (batch_id, path)
                   LEFT JOIN row_counts USING (batch_id, path))"""

_GPA_DIFFERENCE = rounded_ratio(
    "earned * last_credits - last_earned * credits", "credits * last_credits"
)

# CTEs that compute each document's ``terms`` measures from ``delivered`` rows and a grade ``scale``.
TERM_CTES = f"""
    term_sums AS (
        SELECT batch_id, path, nrp, tahun::BIGINT AS tahun, semester, count(*) AS courses,
               sum(sks_mk)::BIGINT AS credits, sum(if({IS_FAILURE}, 0, sks_mk))::BIGINT AS passed,
               sum(sks_mk * coalesce(bobot_nilai, 0))::DECIMAL(18, 2) AS earned
        FROM (SELECT DISTINCT * FROM delivered) LEFT JOIN scale USING (huruf_nilai) GROUP BY ALL),
    term_history AS (
        SELECT *, (sum(credits) OVER past)::BIGINT AS credits_so_far,
               sum(earned) OVER past AS earned_so_far,
               lag(credits) OVER past AS last_credits, lag(earned) OVER past AS last_earned
        FROM term_sums WINDOW past AS (PARTITION BY batch_id, path, nrp ORDER BY tahun, semester)),
    terms AS (
        SELECT *, {gpa("earned", "credits")} AS ips, credits AS sks_diambil_semester,
               passed AS sks_lulus_semester, courses AS jumlah_mk_semester,
               {gpa("earned_so_far", "credits_so_far")} AS ipk_saat_itu,
               CASE WHEN NOT coalesce(last_credits > 0 AND last_earned > 0, false) THEN 0
                    WHEN credits <= 0 THEN {rounded_ratio("-last_earned", "last_credits")}
                    ELSE {_GPA_DIFFERENCE}
               END AS perubahan_ips
        FROM term_history)"""


def _page_transform_query(transform: Callable[[str], str]) -> str:
    return f"""
        SELECT batch_id, path, page_no, {transform("coalesce(page, '')")} AS page_text
        FROM (SELECT batch_id, path, generate_subscripts(pages, 1) AS page_no, unnest(pages) AS page
              FROM transcript_pages)"""


WITH_PARSED_TEXTS = f"WITH texts AS (FROM transcript_texts), {PARSING_CTES}"
_WITH_TERM_MEASURES = (
    f"WITH delivered AS (FROM enrolments), scale AS (FROM dim_nilai), {TERM_CTES}"
)
_DOCUMENT_TERM_KEY = "batch_id, path, nrp, tahun, semester"

REJOIN_SPLIT_WORDS = _page_transform_query(sql.rejoined)
DETACH_CONJUNCTIONS = _page_transform_query(sql.detached)
SPLIT_CAMEL_CASE = _page_transform_query(sql.uncamelled)
COLLAPSE_WHITESPACE = _page_transform_query(collapsed)
CLEAN_PAGES = _page_transform_query(sql.cleaned)

ASSEMBLE_DOCUMENT = f"""
    SELECT batch_id, path, {sql.assemble_pages("pages")} AS text, coalesce(len(pages), 0) AS page_count
    FROM transcript_pages"""

EXTRACT_STUDENT = f"{WITH_PARSED_TEXTS} SELECT * FROM headers"
EXTRACT_COURSES = f"{WITH_PARSED_TEXTS} SELECT * FROM course_rows"
DECODE_TERM = f"{WITH_PARSED_TEXTS} SELECT batch_id, path, row_seq, tahun, semester FROM course_rows"
TAG_PHASE = (
    f"{WITH_PARSED_TEXTS} SELECT batch_id, path, row_seq, tahap_mk FROM course_rows"
)

INGEST_STATS = f"""{WITH_PARSED_TEXTS}
    SELECT batch_id, count(*) AS found, count(*) FILTER (WHERE outcome = 'accepted') AS processed,
           count(*) FILTER (WHERE outcome <> 'accepted') AS failed
    FROM outcomes GROUP BY batch_id"""

SWALLOWED_ROW_WARNINGS = f"""{WITH_PARSED_TEXTS}
    SELECT batch_id, path, len(regexp_extract_all(text, '[A-Z]{{2}}[0-9]{{5}}')) AS codes_seen,
           coalesce(row_count, 0) AS rows_parsed, codes_seen - rows_parsed AS rows_lost
    FROM texts LEFT JOIN row_counts USING (batch_id, path) WHERE rows_lost > 0"""

SEMESTER_TOTALS = f"""{_WITH_TERM_MEASURES}
    SELECT {_DOCUMENT_TERM_KEY}, jumlah_mk_semester, sks_diambil_semester, sks_lulus_semester,
           earned::DOUBLE AS points, ips
    FROM terms"""

RUNNING_GPA = f"""{_WITH_TERM_MEASURES}
    SELECT {_DOCUMENT_TERM_KEY}, credits_so_far, earned_so_far::DOUBLE AS points_so_far, ipk_saat_itu
    FROM terms"""

GPA_CHANGE = (
    f"{_WITH_TERM_MEASURES} SELECT {_DOCUMENT_TERM_KEY}, ips, perubahan_ips FROM terms"
)

COURSE_ANALYSIS = f"""
    SELECT id_mk, id_waktu, {ANALYSIS_MEASURES}, {sql.LETTER_COUNTS}
    FROM fact_transkrip JOIN dim_nilai USING (id_nilai) GROUP BY id_mk, id_waktu"""

GRADE_SCALE = f"""
    SELECT huruf_nilai, bobot_nilai::DOUBLE AS bobot_nilai, NOT {IS_FAILURE} AS passed,
           count(id_transkrip) AS fact_count
    FROM dim_nilai LEFT JOIN fact_transkrip USING (id_nilai) GROUP BY ALL"""
