"""Builders for small test DataFrames. All names and numbers are synthetic."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from gradehouse.schema import BASE_TABLES, GRADE_SCALE, GRADES
from gradehouse.star import Star

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}

FIXED_TIMESTAMP = datetime.datetime(2025, 3, 1, 12, tzinfo=datetime.UTC)

GRADE_SCALE_ROWS = [
    {"id_nilai": grade_id, "huruf_nilai": letter, "bobot_nilai": weight}
    for grade_id, (letter, weight) in enumerate(GRADE_SCALE.items(), start=1)
]


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts, filling missing values with null.

    ``columns`` maps column names to Spark types.
    """
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]

    def make_array(name, dtype):
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table({name: make_array(name, dtype) for name, dtype in columns.items()})


def make_df(spark, table, rows):
    """Build a DataFrame whose schema comes from a table definition or a name-to-type mapping."""
    return spark.createDataFrame(
        make_arrow_table(getattr(table, "columns", table), rows)
    )


def write_parquet(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.columns, rows), path)


def write_files(directory, contents):
    for name, content in contents.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(directory)


def make_star(spark, tables):
    """Build a star schema from per-table rows and the standard grade scale.

    Other base tables are empty.
    """
    rows = {**dict.fromkeys(BASE_TABLES, ()), GRADES: GRADE_SCALE_ROWS, **tables}
    return Star(
        lambda table: make_df(spark, table, rows[table]) if table in rows else None
    )


def file(path, content, batch_id=1, modification_time=FIXED_TIMESTAMP):
    content = content.encode() if isinstance(content, str) else content
    return batch_id, path, modification_time, content


def header(**overrides):
    return {
        "batch_id": 1,
        "path": "a.pdf",
        "nrp": "900023000001",
        "nama_mahasiswa": "Sari Contoh",
        "status_mahasiswa": "Normal/Aktif",
        "ipk_kumulatif": 3,
        "sks_tempuh": 3,
        "sks_lulus": 3,
        **overrides,
    }


def make_enrolment(row_seq=1, **overrides):
    return {
        "batch_id": 1,
        "path": "a.pdf",
        "row_seq": row_seq,
        "nrp": "900023000001",
        "kode_mk": "XY100001",
        "nama_mk": "Logika",
        "sks_mk": 3,
        "tahun": 2023,
        "semester": "Gasal",
        "huruf_nilai": "A",
        "tahap_mk": "Persiapan",
        **overrides,
    }


def collect_rows(result, *columns):
    """Collect rows as tuples, preserving order and converting decimals to floats."""
    rows = (result.select(*columns) if columns else result).collect()
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def collect_row_set(result, *columns):
    """Collect rows as a set, asserting that there are no duplicates."""
    rows = collect_rows(result, *columns)
    assert len(rows) == len(set(rows))
    return set(rows)


def plan_of(result):
    """Return the physical plan. After an action on ``result``, this is the final AQE plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
