"""Schema definitions for the pipeline's input, star schema and metadata tables.

Column names follow the registrar's Indonesian records; the README has a glossary.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

FILE_KEY = ["batch_id", "path"]
DOCUMENT_KEY = [*FILE_KEY, "nrp"]
ROW_KEY = [*FILE_KEY, "row_seq"]
TERM_KEY = ["tahun", "semester"]
COURSE_TERM_IDS = ["id_mk", "id_waktu"]

# The institute's letter grades and their weights, highest first, and the failing grades.
GRADE_SCALE = {"A": 4.0, "AB": 3.5, "B": 3.0, "BC": 2.5, "C": 2.0, "D": 1.0, "E": 0.0}
FAILING_LETTERS = ("D", "E")

# Wide enough for any grade weight multiplied by any 32-bit credit count.
WIDE_POINTS_TYPE = "decimal(13,2)"

# Negative credits can cancel out others, so a GPA may be as large as a sum of points.
WIDE_GPA_TYPE = "decimal(18,2)"

LETTER_COUNT_COLUMNS = {
    letter: f"jumlah_nilai_{letter.lower()}" for letter in GRADE_SCALE
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    ``key`` is the natural key and ``id_column`` the surrogate key. Only ``optional`` columns are
    nullable. The id column of each table in ``parents`` is a foreign key here, with the same name.

    A column in ``full_types`` may overflow its declared type. Files keep the declared type and
    store overflowing values in ``<name>_full``; readers merge the two into one column, which is
    widened only if a value requires it. Filters on ``lookup_by`` support data skipping.
    """

    name: str
    columns: Mapping[str, str]
    key: list[str]
    id_column: str | None = None
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()
    partition_by: str | None = None
    lookup_by: str | None = None
    full_types: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def stored_ddl(self) -> str:
        return self.ddl_with(self.full_types)

    @property
    def row_type(self) -> str:
        """The struct type of a row, using the widened column types."""
        types = {**self.columns, **self.full_types}.items()
        return f"struct<{','.join(f'{name}:{dtype}' for name, dtype in types)}>"

    @property
    def bucket_by(self) -> str | None:
        """The bucketing column: the student foreign key, if the table has one."""
        return STUDENTS.id_column if STUDENTS in self.parents else None

    def ddl_with(self, wide_cols: Iterable[str]) -> str:
        """Return the read schema for files in which only ``wide_cols`` overflow their types."""
        return self.ddl + "".join(
            f", {name}_full {self.full_types[name]}" for name in wide_cols
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order, using widened types where defined."""
        types = {**self.columns, **self.full_types}.items()
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types)
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert to the ``stored_ddl`` schema, moving overflowing values to ``<name>_full``."""
        df = self.conform(df)
        casts = {
            name: f"try_cast({name} AS {self.columns[name]})"
            for name in self.full_types
        }
        declared = (f"{casts.get(name, name)} AS {name}" for name in self.columns)
        overflow = (
            f"if({cast} IS NULL, {name}, NULL) AS {name}_full"
            for name, cast in casts.items()
        )
        return df.selectExpr(*declared, *overflow) if casts else df

    def in_full(
        self, stored_df: DataFrame, wide_cols: Iterable[str], *extra_cols: str
    ) -> DataFrame:
        """Invert :meth:`as_stored` for rows read with the :meth:`ddl_with` schema."""
        merged = {
            name: f"coalesce({name}_full, {name}) AS {name}" for name in wide_cols
        }
        return stored_df.selectExpr(
            *(merged.get(name, name) for name in self.columns), *extra_cols
        )


FILE_COLUMNS = {"batch_id": "bigint", "path": "string"}

PHASE_TOTAL_COLUMNS = {
    "ip_persiapan": "decimal(3,2)",
    "sks_persiapan": "int",
    "ip_sarjana": "decimal(3,2)",
    "sks_sarjana": "int",
}

STUDENT_COLUMNS = {
    "nrp": "string",
    "nama_mahasiswa": "string",
    "status_mahasiswa": "string",
    "ipk_kumulatif": "decimal(3,2)",
    "sks_tempuh": "int",
    "sks_lulus": "int",
    **PHASE_TOTAL_COLUMNS,
}

# Input tables: transcripts at each stage from raw file to parsed rows.

FILES = Table(
    "transcript_files",
    {**FILE_COLUMNS, "modification_time": "timestamp", "content": "binary"},
    key=FILE_KEY,
    optional=("content",),
)

DAILY_FILES = replace(FILES, name="daily_files")

PAGES = Table(
    "transcript_pages",
    {**FILE_COLUMNS, "pages": "array<string>", "error": "string"},
    key=FILE_KEY,
    optional=("pages", "error"),
)

TEXTS = Table(
    "transcript_texts",
    {**FILE_COLUMNS, "text": "string", "error": "string"},
    key=FILE_KEY,
    optional=("text", "error"),
)

HEADERS = Table(
    "student_headers",
    {**FILE_COLUMNS, **STUDENT_COLUMNS},
    key=FILE_KEY,
    optional=("status_mahasiswa", *PHASE_TOTAL_COLUMNS),
)

ENROLMENTS = Table(
    "enrolments",
    {
        **FILE_COLUMNS,
        "row_seq": "int",
        "nrp": "string",
        "kode_mk": "string",
        "nama_mk": "string",
        "sks_mk": "int",
        "tahun": "int",
        "semester": "string",
        "huruf_nilai": "string",
        "tahap_mk": "string",
    },
    key=ROW_KEY,
    optional=("nama_mk", "huruf_nilai"),
)

# The star schema.

STUDENTS = Table(
    "dim_mahasiswa",
    {"id_mahasiswa": "bigint", **STUDENT_COLUMNS},
    key=["nrp"],
    id_column="id_mahasiswa",
    optional=(
        "status_mahasiswa",
        "ipk_kumulatif",
        "sks_tempuh",
        "sks_lulus",
        *PHASE_TOTAL_COLUMNS,
    ),
    max_lengths={"nrp": 20, "nama_mahasiswa": 100, "status_mahasiswa": 50},
    lookup_by="nrp",
)

COURSES = Table(
    "dim_matakuliah",
    {
        "id_mk": "bigint",
        "kode_mk": "string",
        "nama_mk": "string",
        "sks_mk": "int",
        "tahap_mk": "string",
    },
    key=["kode_mk"],
    id_column="id_mk",
    max_lengths={"kode_mk": 20, "nama_mk": 200, "tahap_mk": 50},
)

TERMS = Table(
    "dim_waktu",
    {"id_waktu": "bigint", "tahun": "int", "semester": "string"},
    key=TERM_KEY,
    id_column="id_waktu",
    max_lengths={"semester": 20},
)

GRADES = Table(
    "dim_nilai",
    {"id_nilai": "bigint", "huruf_nilai": "string", "bobot_nilai": "decimal(3,2)"},
    key=["huruf_nilai"],
    id_column="id_nilai",
    max_lengths={"huruf_nilai": 5},
)

FACTS = Table(
    "fact_transkrip",
    {
        "id_transkrip": "bigint",
        "id_mahasiswa": "bigint",
        "id_mk": "bigint",
        "id_waktu": "bigint",
        "id_nilai": "bigint",
        "bobot_matkul": "decimal(4,2)",
    },
    key=["id_mahasiswa", "id_mk", "id_waktu"],
    id_column="id_transkrip",
    parents=(STUDENTS, COURSES, TERMS, GRADES),
    partition_by="id_waktu",
    lookup_by="id_mahasiswa",
    full_types={"bobot_matkul": WIDE_POINTS_TYPE},
)

SNAPSHOTS = Table(
    "fact_prestasi_semester",
    {
        "id_prestasi_semester": "bigint",
        "id_mahasiswa": "bigint",
        "id_waktu": "bigint",
        "ips": "decimal(3,2)",
        "sks_diambil_semester": "int",
        "sks_lulus_semester": "int",
        "jumlah_mk_semester": "int",
        "ipk_saat_itu": "decimal(3,2)",
        "perubahan_ips": "decimal(4,2)",
    },
    key=["id_mahasiswa", "id_waktu"],
    id_column="id_prestasi_semester",
    optional=("perubahan_ips",),
    parents=(STUDENTS, TERMS),
    partition_by="id_waktu",
    lookup_by="id_mahasiswa",
    full_types={
        **dict.fromkeys(["ips", "ipk_saat_itu", "perubahan_ips"], WIDE_GPA_TYPE),
        **dict.fromkeys(["sks_diambil_semester", "sks_lulus_semester"], "bigint"),
        "jumlah_mk_semester": "bigint",
    },
)

PASS_COUNTS = Table(
    "fact_kelulusan",
    {
        "id_kelulusan": "bigint",
        "id_mk": "bigint",
        "id_waktu": "bigint",
        "jml_mahasiswa_lulus": "bigint",
        "jml_mahasiswa_tidak_lulus": "bigint",
    },
    key=COURSE_TERM_IDS,
    id_column="id_kelulusan",
    parents=(COURSES, TERMS),
)

ANALYSIS = Table(
    "fact_analisis_matakuliah",
    {
        "id_analisis_mk": "bigint",
        "id_mk": "bigint",
        "id_waktu": "bigint",
        "rata_rata_bobot_nilai": "decimal(3,2)",
        "persentase_kelulusan": "decimal(5,2)",
        "jumlah_pengambil_mk": "bigint",
        **dict.fromkeys(LETTER_COUNT_COLUMNS.values(), "bigint"),
    },
    key=COURSE_TERM_IDS,
    id_column="id_analisis_mk",
    parents=(COURSES, TERMS),
)

DIMENSIONS = (STUDENTS, COURSES, TERMS, GRADES)
STUDENT_FACTS = (FACTS, SNAPSHOTS)
SUMMARIES = (PASS_COUNTS, ANALYSIS)
BASE_TABLES = (*DIMENSIONS, *STUDENT_FACTS)
FACT_TABLES = (*STUDENT_FACTS, *SUMMARIES)
STAR_TABLES = (*BASE_TABLES, *SUMMARIES)

# Metadata tables: the audit trail for each document and row.

LOAD_LOG = Table(
    "load_log",
    {**FILE_COLUMNS, "nrp": "string", "outcome": "string"},
    key=DOCUMENT_KEY,
    optional=("nrp",),
)

REJECTS = Table(
    "rejects",
    {
        **FILE_COLUMNS,
        "row_seq": "int",
        "severity": "string",
        "reason": "string",
        "detail": "string",
    },
    key=[*ROW_KEY, "reason"],
    optional=("detail",),
)

TALLIES = Table(
    "grade_tallies",
    dict.fromkeys([*COURSE_TERM_IDS, "id_nilai", "facts"], "bigint"),
    key=[*COURSE_TERM_IDS, "id_nilai"],
    parents=(COURSES, TERMS, GRADES),
)

COURSE_ORIGINS = Table(
    "course_origins",
    {
        name: ENROLMENTS.columns[name]
        for name in ("kode_mk", "nama_mk", "sks_mk", "tahap_mk", *ROW_KEY)
    },
    key=COURSES.key,
)

CORRECTIONS = Table(
    "grade_corrections",
    {
        **dict.fromkeys([FACTS.id_column, *FACTS.key, "id_nilai"], "bigint"),
        **FILE_COLUMNS,
        "old_letter": "string",
        "old_points": WIDE_POINTS_TYPE,
        "new_letter": "string",
        "new_points": WIDE_POINTS_TYPE,
    },
    key=[FACTS.id_column, *FILE_KEY],
)

FILE_VERSIONS = Table(
    "file_versions",
    {
        "location": "string",
        "version": "int",
        **LOAD_LOG.columns,
        "modification_time": "timestamp",
        "size_bytes": "bigint",
        "sha256": "string",
    },
    key=["location", "version"],
    optional=("nrp",),
    lookup_by="location",
)

METADATA_TABLES = (
    LOAD_LOG,
    REJECTS,
    TALLIES,
    COURSE_ORIGINS,
    CORRECTIONS,
    FILE_VERSIONS,
)
