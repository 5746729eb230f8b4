"""Integrity checks for the warehouse, run as a job because Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from gradehouse.functions.grammar import GPA_FIELDS
from gradehouse.functions.records import any_of, exceeds_max_length
from gradehouse.operators.dimensions import flag_orphans
from gradehouse.schema import COURSES, FACTS, SNAPSHOTS, STAR_TABLES, STUDENTS, Table
from gradehouse.star import Star

_MAX_VALID_GPA = 4


def audit_warehouse(star: Star) -> DataFrame:
    """Count the ``violations`` of each of eleven rules on keys, orphans, lengths and ranges."""

    def with_used_flag(dimension: Table) -> DataFrame:
        used_ids = (
            star[FACTS]
            .select(dimension.id_column)
            .distinct()
            .withColumn("used", lit(True))
        )
        return star[dimension].join(used_ids, dimension.id_column, "left")

    student_rules = {
        "text_too_long": exceeds_max_length(STUDENTS),
        "incomplete_student": any_of(map(isnull, STUDENTS.columns)),
        "gpa_out_of_range": any_of(
            ~col(gpa).between(0, _MAX_VALID_GPA) for gpa in GPA_FIELDS
        ),
        "passed_above_attempted": col("sks_lulus") > col("sks_tempuh"),
        "student_without_facts": isnull("used"),
    }
    course_rules = {
        "text_too_long": exceeds_max_length(COURSES),
        "course_without_facts": isnull("used"),
    }
    counts = [
        _count_violations(with_used_flag(STUDENTS), student_rules),
        _count_violations(with_used_flag(COURSES), course_rules),
        _count_duplicates(star[STUDENTS], STUDENTS.key, "duplicate_student"),
        _count_duplicates(star[FACTS], FACTS.key, "duplicate_fact"),
        _count_duplicates(star[SNAPSHOTS], SNAPSHOTS.key, "duplicate_snapshot"),
        _count_violations(
            _with_orphan_flag(star, FACTS), {"orphan_fact": col("is_orphan")}
        ),
        _count_violations(
            _with_orphan_flag(star, SNAPSHOTS), {"orphan_snapshot": col("is_orphan")}
        ),
    ]
    return (
        _union_all(counts)
        .groupBy("rule_name")
        .agg(F.sum("violations").alias("violations"))
    )


def declared_constraints(star: Star) -> DataFrame:
    """Count the ``violations`` of each table's declared constraints. All are 0 after a load."""

    def check_table(table: Table) -> DataFrame:
        df = star[table]
        required_columns = [name for name in df.columns if name not in table.optional]
        rules = {"missing_value": any_of(map(isnull, required_columns))}
        if table.max_lengths:
            rules["text_too_long"] = exceeds_max_length(table)
        if table.parents:
            rules["orphan"] = col("is_orphan")
        counts = [
            _count_violations(_with_orphan_flag(star, table), rules),
            _count_duplicates(df, table.key, "duplicate_key"),
        ]
        if table.id_column in df.columns:
            counts.append(_count_duplicates(df, [table.id_column], "duplicate_id"))
        return _union_all(counts).select(lit(table.name).alias("table_name"), "*")

    return _union_all(map(check_table, STAR_TABLES))


def _with_orphan_flag(star: Star, table: Table) -> DataFrame:
    return flag_orphans(star[table], star.only(*table.parents))


def _count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each rule, in one pass."""
    counts = df.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    return counts.unpivot([], list(rules), "rule_name", "violations")


def _count_duplicates(df: DataFrame, key: list[str], rule_name: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each key."""
    duplicate_count = coalesce(F.sum(col("count") - 1), lit(0))
    key_counts = df.groupBy(*key).count()
    return key_counts.agg(
        lit(rule_name).alias("rule_name"), duplicate_count.alias("violations")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
