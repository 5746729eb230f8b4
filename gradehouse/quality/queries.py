"""Entry points that run the data quality jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradehouse.quality import audit, deliveries, drift
from gradehouse.runtime import new_shared_folder
from gradehouse.schema import (
    COURSES,
    ENROLMENTS,
    FILES,
    GRADES,
    HEADERS,
    REJECTS,
    ROW_KEY,
    Table,
)
from gradehouse.sources.tables import cast_to_client_types, read_table
from gradehouse.sources.warehouse import Warehouse
from gradehouse.star import Star


def _read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered headers and enrolments, and write all violations to a rejects table."""
    rejects_df = deliveries.check_constraints(
        *_read_tables(spark, data_dir, HEADERS, ENROLMENTS, GRADES)
    )
    written_df = Warehouse(spark, new_shared_folder(spark, "checks"))[REJECTS].replace(
        rejects_df
    )
    return cast_to_client_types(
        written_df.select(*ROW_KEY, col("reason").alias("rule_name"))
    )


def reconcile_header_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the totals in each header with those computed from its enrolment rows."""
    input_dfs = _read_tables(spark, data_dir, HEADERS, ENROLMENTS, GRADES)
    return cast_to_client_types(deliveries.reconcile_header_totals(*input_dfs))


def student_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of status changes, which the student dimension overwrites."""
    return deliveries.student_status_changes(read_table(spark, data_dir, HEADERS))


def course_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course codes that appear with conflicting names, credits or phases."""
    input_dfs = _read_tables(spark, data_dir, ENROLMENTS, COURSES)
    return cast_to_client_types(deliveries.course_attribute_conflicts(*input_dfs))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each key, referential integrity, length and range rule."""
    return audit.audit_warehouse(Star.from_folder(spark, data_dir))


def declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared constraint in each of the eight tables."""
    return audit.declared_constraints(Star.from_folder(spark, data_dir))


def ignored_grade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored grades that later transcripts correct but that loads never update."""
    star = Star.from_folder(spark, data_dir)
    enrolments_df = read_table(spark, data_dir, ENROLMENTS)
    return cast_to_client_types(drift.ignored_grade_corrections(star, enrolments_df))


def snapshot_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student-term pairs whose stored snapshot is inconsistent with the stored facts."""
    return cast_to_client_types(
        drift.snapshot_fact_drift(Star.from_folder(spark, data_dir))
    )
