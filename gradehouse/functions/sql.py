"""DuckDB expressions shared by the ``sql`` modules.

Each package's ``sql`` module is a plain SQL reference implementation of its queries. Only the tests
run these statements, as an independent check of the Spark results.
"""

from gradehouse.functions.text import CONJUNCTIONS
from gradehouse.schema import GRADE_SCALE

WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"
IS_FAILURE = "coalesce(huruf_nilai IN ('D', 'E'), false)"
IS_TRANSCRIPT = "NOT contains(path, '/') AND ends_with(lower(path), '.pdf')"
HEADER_WITHIN_LIMITS = """length(nrp) <= 20 AND length(nama_mahasiswa) <= 100
    AND coalesce(length(status_mahasiswa), 0) <= 50"""
DECODED_TEXT = "nullif(try(decode(content)), '')"


def rounded_ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build a HALF_UP division using integer arithmetic, as DuckDB divides decimals as doubles."""
    dividend = f"CAST(({numerator}) * 100 AS HUGEINT)"
    divisor = f"CAST({denominator} AS HUGEINT) * 100"
    quotient = (
        f"(2 * {10**scale} * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)"
    )
    return f"CAST(sign({dividend}) * ({quotient}) AS DOUBLE) / {10**scale}"


def mean(column: str, scale: int) -> str:
    return rounded_ratio(f"sum({column})", f"count({column})", scale)


def gpa(points: str, credits: str) -> str:
    return f"CASE WHEN {credits} > 0 THEN {rounded_ratio(points, credits)} ELSE 0 END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def pass_rate(scale: int) -> str:
    return rounded_ratio(f"100 * {count_where('NOT ' + IS_FAILURE)}", "count(*)", scale)


def fold_case_and_accents(text: str) -> str:
    return f"lower(strip_accents({text}))"


def rejoined(text: str) -> str:
    return (
        rf"regexp_replace({text}, '([A-Za-z]){WHITESPACE_PATTERN}([a-z])', '\1\2', 'g')"
    )


def detached(text: str) -> str:
    for word in CONJUNCTIONS:
        text = rf"regexp_replace({text}, '([A-Za-z])((?i:{word})([^\pL\pN_]|$))', '\1 \2', 'g')"
    return text


def uncamelled(text: str) -> str:
    return rf"regexp_replace({text}, '([a-z])([A-Z])', '\1 \2', 'g')"


def collapsed(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def cleaned(page: str) -> str:
    return collapsed(uncamelled(detached(rejoined(f"coalesce({page}, '')"))))


def assemble_pages(pages: str) -> str:
    lines = f"list_transform({pages}, lambda page: {cleaned('page')} || chr(10))"
    return f"coalesce(array_to_string({lines}, ''), '')"


LETTER_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE huruf_nilai = '{letter}') AS jumlah_nilai_{letter.lower()}"
    for letter in GRADE_SCALE
)

PASS_COUNTS = f"""{count_where("NOT " + IS_FAILURE)} AS jml_mahasiswa_lulus,
    {count_where(IS_FAILURE)} AS jml_mahasiswa_tidak_lulus"""

ANALYSIS_MEASURES = f"""count(*) AS jumlah_pengambil_mk,
    {mean("bobot_nilai", 2)} AS rata_rata_bobot_nilai, {pass_rate(2)} AS persentase_kelulusan"""
