"""Entry points that run the load pipelines and their individual steps on a data folder.

The data folder is read-only. Every run writes to a new folder under ``spark.checkpoint.dir`` and
returns results read from there, so these queries also serve as dry runs of an input batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gradehouse.functions.numbers import sum_where
from gradehouse.functions.records import WITHDRAWN_STATUS, is_failure
from gradehouse.functions.text import matches_label
from gradehouse.operators import admission, parsing
from gradehouse.operators.admission import ROW, violations
from gradehouse.operators.dimensions import attach_natural_keys
from gradehouse.operators.repeats import deduplicate_rows
from gradehouse.operators.snapshots import SNAPSHOT_MEASURES
from gradehouse.operators.summaries import PASS_COUNT_MEASURES, aggregate_counts
from gradehouse.plans import erasure, keys, load, merges, summaries
from gradehouse.plans.adopt import adopt_tables, adopt_warehouse
from gradehouse.plans.corrections import apply_corrections
from gradehouse.runtime import (
    run_in_parallel,
    materialize,
    new_shared_folder,
    repartition_if_small,
)
from gradehouse.schema import (
    ANALYSIS,
    BASE_TABLES,
    COURSE_TERM_IDS,
    COURSES,
    DAILY_FILES,
    DIMENSIONS,
    ENROLMENTS,
    FACTS,
    FILE_KEY,
    FILES,
    GRADES,
    HEADERS,
    LETTER_COUNT_COLUMNS,
    PASS_COUNTS,
    ROW_KEY,
    SNAPSHOTS,
    STAR_TABLES,
    STUDENT_FACTS,
    STUDENTS,
    TALLIES,
    TERM_KEY,
    TERMS,
    TEXTS,
    Table,
)
from gradehouse.sources import warehouse as warehouses
from gradehouse.sources.catalog import publish_warehouse
from gradehouse.sources.jdbc import Database
from gradehouse.sources.tables import (
    cast_to_client_types,
    read_table,
    create_small_df,
    table_location,
)
from gradehouse.sources.warehouse import Warehouse
from gradehouse.star import Star

_FACT_KEY = ("nrp", "kode_mk", *TERM_KEY)


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from the data folder."""
    warehouse = Warehouse(spark, new_shared_folder(spark, "warehouse"))
    adopt_tables(warehouse, data_dir, tables)
    return warehouse


def _create_unvalidated_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Like :func:`_create_scratch_warehouse`, but link tables without a scan, keeping orphans."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    for table in tables:
        warehouse[table].link(table_location(data_dir, table))
    return warehouse


def _is_new_flag(warehouse: Warehouse, table: Table) -> Column:
    """Return an ``is_new`` column that is true for rows inserted after this call."""
    return (col(table.id_column) > warehouse[table].highest_id()).alias("is_new")


def _read_parsed_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, HEADERS), read_table(spark, data_dir, ENROLMENTS)


def _iter_daily_batches(files: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame of files per batch, oldest first."""
    batch_ids = sorted(files.select("batch_id").distinct().collect())
    return (files.filter(col("batch_id") == batch_id) for (batch_id,) in batch_ids)


def load_transcript_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the historical load of all input files into an empty warehouse and return its facts."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    source = table_location(data_dir, FILES)
    load.load_folder(spark, source, warehouse.root, packed=True)
    columns = ("nama_mahasiswa", "nama_mk", "tahap_mk", "huruf_nilai", "bobot_matkul")
    return cast_to_client_types(
        Star(warehouse.read).joined(FACTS).select(*_FACT_KEY, *columns)
    )


def load_folder_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load input files into the existing warehouse and return snapshots with grade point totals."""
    warehouse = _create_scratch_warehouse(spark, data_dir, *BASE_TABLES)
    load.load_folder(
        spark, table_location(data_dir, FILES), warehouse.root, packed=True
    )

    star = Star(warehouse.read)
    points = (
        star[FACTS].groupBy(*SNAPSHOTS.key).agg(F.sum("bobot_matkul").alias("points"))
    )
    snapshots = star.joined(SNAPSHOTS).join(points, SNAPSHOTS.key, "left")
    fact_points = coalesce("points", lit(0)).alias("fact_points")
    return cast_to_client_types(
        snapshots.select(
            "nrp", *TERM_KEY, "status_mahasiswa", *SNAPSHOT_MEASURES, fact_points
        )
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from scratch and over existing tables, and return row counts for both."""

    def run_scenario(scenario: str, existing_tables: tuple[Table, ...]) -> DataFrame:
        warehouse = _create_unvalidated_warehouse(spark, data_dir, *existing_tables)
        warehouses.create_warehouse(spark, warehouse.root)
        counts = (
            warehouse.read(table).agg(
                lit(scenario).alias("scenario"),
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                (F.sum("bobot_nilai") if table is GRADES else lit(None)).alias(
                    "weight_total"
                ),
            )
            for table in STAR_TABLES
        )
        return reduce(DataFrame.union, counts)

    scenarios = [
        partial(run_scenario, "empty", ()),
        partial(run_scenario, "existing", BASE_TABLES),
    ]
    return cast_to_client_types(
        reduce(DataFrame.union, run_in_parallel(spark, scenarios))
    )


def upsert_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the headers into the student dimension and return it with each row's merge action."""
    warehouse = _create_scratch_warehouse(spark, data_dir, STUDENTS)
    headers = read_table(spark, data_dir, HEADERS)
    is_new = _is_new_flag(warehouse, STUDENTS)
    rejects = violations(headers, admission.header_rules(), admission.DOCUMENT)
    upserted, _ = run_in_parallel(
        spark,
        [
            lambda: merges.merge_students(warehouse, headers),
            lambda: merges.quarantine(warehouse, rejects),
        ],
    )
    action = when(is_new, "inserted").otherwise("updated").alias("merge_action")
    actions = upserted.select("id_mahasiswa", action)
    students = warehouse.read(STUDENTS).join(actions, "id_mahasiswa", "left")
    return cast_to_client_types(students.fillna({"merge_action": "kept"}))


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each course row's student, course and term ids, generating ids for new members."""
    dimensions = {
        table: read_table(spark, data_dir, table)
        for table in (STUDENTS, COURSES, TERMS)
    }
    enrolments = read_table(spark, data_dir, ENROLMENTS)
    output_dir = new_shared_folder(spark, "new-keys")
    return cast_to_client_types(
        keys.resolve_dimension_keys(enrolments, dimensions, output_dir)
    )


def load_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new course codes into the course dimension and return the full dimension."""
    warehouse = _create_scratch_warehouse(spark, data_dir, COURSES)
    enrolments = read_table(spark, data_dir, ENROLMENTS)
    is_new = _is_new_flag(warehouse, COURSES)
    rejects = violations(enrolments, admission.course_name_rules(), ROW)
    run_in_parallel(
        spark,
        [
            lambda: merges.merge_courses(warehouse, enrolments),
            lambda: merges.quarantine(warehouse, rejects),
        ],
    )
    return cast_to_client_types(warehouse.read(COURSES).select("*", is_new))


def load_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new terms into the term dimension and return the full dimension."""
    warehouse = _create_scratch_warehouse(spark, data_dir, TERMS)
    is_new = _is_new_flag(warehouse, TERMS)
    merges.merge_terms(warehouse, read_table(spark, data_dir, ENROLMENTS))
    return cast_to_client_types(warehouse.read(TERMS).select("*", is_new))


def load_transcript_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the incoming grades into the transcript fact table and return the full table."""
    warehouse = _create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    is_new = _is_new_flag(warehouse, FACTS)
    load.load_grades(warehouse, read_table(spark, data_dir, ENROLMENTS))
    facts = Star(warehouse.read).with_keys(FACTS)
    return cast_to_client_types(
        facts.select(*_FACT_KEY, "huruf_nilai", "bobot_matkul", is_new)
    )


def upsert_semester_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming student and term from its latest transcript; return all snapshots."""
    warehouse = _create_scratch_warehouse(
        spark, data_dir, STUDENTS, TERMS, GRADES, SNAPSHOTS
    )
    is_new = _is_new_flag(warehouse, SNAPSHOTS)
    load.load_snapshots(warehouse, read_table(spark, data_dir, ENROLMENTS))
    snapshots = Star(warehouse.read).with_keys(SNAPSHOTS)
    return cast_to_client_types(
        snapshots.select("nrp", *TERM_KEY, *SNAPSHOT_MEASURES, is_new)
    )


def refresh_course_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the analysis table for every course and term from the facts, and return it."""
    warehouse = _create_unvalidated_warehouse(
        spark, data_dir, COURSES, TERMS, GRADES, FACTS
    )
    summaries.write_summaries(warehouse, summaries.count_facts(warehouse), [ANALYSIS])
    measures = ("jumlah_pengambil_mk", "rata_rata_bobot_nilai", "persentase_kelulusan")
    analysis = Star(warehouse.read).with_keys(ANALYSIS)
    return cast_to_client_types(
        analysis.select("kode_mk", *TERM_KEY, *measures, *LETTER_COUNT_COLUMNS.values())
    )


def apply_grade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming grade corrections and return the summaries of the affected course terms."""
    warehouse = _create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    summaries.update_summaries(warehouse)
    corrections = apply_corrections(warehouse, read_table(spark, data_dir, ENROLMENTS))

    star = Star(warehouse.read)
    correction_counts = corrections.groupBy(*COURSE_TERM_IDS).agg(
        count("*").alias("corrected")
    )
    points = (
        star[FACTS]
        .groupBy(*COURSE_TERM_IDS)
        .agg(F.sum("bobot_matkul").alias("total_points"))
    )
    aggregates = correction_counts, points, star[PASS_COUNTS], star.with_keys(ANALYSIS)
    result = reduce(lambda left, right: left.join(right, COURSE_TERM_IDS), aggregates)
    measures = (
        "total_points",
        *PASS_COUNT_MEASURES,
        "rata_rata_bobot_nilai",
        "persentase_kelulusan",
    )
    return cast_to_client_types(
        result.select("kode_mk", *TERM_KEY, "corrected", *measures)
    )


def erase_students(
    spark: SparkSession, data_dir: str, status: str = WITHDRAWN_STATUS
) -> DataFrame:
    """Erase students with ``status`` (withdrawn by default); return the affected course terms."""
    warehouse = adopt_warehouse(spark, data_dir, new_shared_folder(spark, "warehouse"))
    summaries.update_summaries(warehouse)
    to_erase = warehouse.read(STUDENTS).filter(
        matches_label(col("status_mahasiswa"), status)
    )
    erasure_result = erasure.erase_students(
        warehouse, to_erase, new_shared_folder(spark, "warehouse")
    )

    star = Star(erasure_result.warehouse.read)
    erased_counts = aggregate_counts(
        erasure_result.lost, COURSE_TERM_IDS
    ).withColumnRenamed("facts", "erased")
    result = attach_natural_keys(erased_counts, star.only(COURSES, TERMS))
    for summary in (PASS_COUNTS, ANALYSIS):
        result = result.join(star[summary], COURSE_TERM_IDS, "left")
    analysis_measures = (
        "jumlah_pengambil_mk",
        "rata_rata_bobot_nilai",
        "persentase_kelulusan",
    )
    measures = "erased", *PASS_COUNT_MEASURES, *analysis_measures
    return cast_to_client_types(result.select("kode_mk", *TERM_KEY, *measures))
