"""Derive dimension records from a batch and map between natural and surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from gradehouse.operators.admission import (
    course_name_rules,
    header_rules,
    filter_valid_rows,
)
from gradehouse.operators.winners import first_per_key, last_per_key
from gradehouse.schema import (
    COURSES,
    FILE_KEY,
    HEADERS,
    PHASE_TOTAL_COLUMNS,
    ROW_KEY,
    STUDENTS,
    Table,
)


def latest_headers(headers: DataFrame) -> DataFrame:
    """Return the latest valid header for each student. Missing phase totals default to 0."""
    valid_headers = HEADERS.conform(filter_valid_rows(headers, header_rules()))
    latest = last_per_key(valid_headers, STUDENTS.key, FILE_KEY)
    return latest.fillna(0, list(PHASE_TOTAL_COLUMNS))


def find_new_courses(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the first row with a valid name for each course code missing from ``courses``."""
    attributes = [name for name in COURSES.columns if name != COURSES.id_column]
    unmatched = filter_valid_rows(enrolments, course_name_rules()).join(
        courses, COURSES.key, "left_anti"
    )
    return first_per_key(unmatched.select(*attributes, *ROW_KEY), COURSES.key, ROW_KEY)


def clear_known_course_names(
    enrolments: DataFrame, courses: DataFrame, origins: DataFrame
) -> DataFrame:
    """Blank the name on rows whose course already existed, as they need no name to load as facts.

    ``origins`` holds the source row that added each course, except for pre-existing courses.
    """
    row_key = struct(*ROW_KEY)
    known_courses = courses.select(*COURSES.key, lit(True).alias("is_known"))
    first_seen = origins.select(*COURSES.key, row_key.alias("since"))
    course_existed = col("is_known") & (isnull("since") | (col("since") <= row_key))
    course_name = when(course_existed, "").otherwise(col("nama_mk"))
    # Join each lookup separately: Spark can't tell their join is small and would shuffle all rows.
    joined = enrolments.join(known_courses, COURSES.key, "left").join(
        first_seen, COURSES.key, "left"
    )
    return joined.withColumn("nama_mk", course_name).select(*enrolments.columns)


def new_keys(df: DataFrame, dim_df: DataFrame, dimension: Table) -> DataFrame:
    """Return the dimension's distinct natural keys that are in ``df`` but not in ``dim_df``."""
    return df.select(*dimension.key).distinct().join(dim_df, dimension.key, "left_anti")


def attach_surrogate_keys(
    df: DataFrame, dimensions: Mapping[Table, DataFrame], how: str = "inner"
) -> DataFrame:
    """Add each dimension's surrogate key by joining on its natural key.

    There is no broadcast hint: Spark broadcasts a table while its files are small, and otherwise
    uses a shuffle join and splits skewed partitions.
    """
    for table, dim_df in dimensions.items():
        df = df.join(dim_df.select(table.id_column, *table.key), table.key, how)
    return df


def attach_natural_keys(
    df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add the natural key for each surrogate key, dropping unmatched rows."""
    for table, dim_df in dimensions.items():
        df = df.join(dim_df.select(table.id_column, *table.key), table.id_column)
    return df


def drop_orphans(df: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the rows whose foreign keys all exist in their dimensions."""
    return attach_natural_keys(df, dimensions).select(*df.columns)


def has_orphans(df: DataFrame, dimensions: Mapping[Table, DataFrame]) -> bool:
    """Return whether any row has an unmatched foreign key. Only distinct keys are shuffled."""
    unmatched_ids = [
        df.select(table.id_column).distinct().join(dim_df, table.id_column, "left_anti")
        for table, dim_df in dimensions.items()
    ]
    return bool(unmatched_ids) and reduce(DataFrame.union, unmatched_ids).count() > 0


def flag_orphans(df: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Add ``is_orphan``, true if any of the row's foreign keys is missing from its dimension."""
    flagged = df.withColumn("is_orphan", lit(False))
    for table, dim_df in dimensions.items():
        ids = dim_df.select(table.id_column, lit(True).alias("found"))
        flagged = flagged.join(ids, table.id_column, "left").select(
            *df.columns, (col("is_orphan") | isnull("found")).alias("is_orphan")
        )
    return flagged
