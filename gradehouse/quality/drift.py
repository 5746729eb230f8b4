"""Drift checks between the fact table, the snapshots and the delivered transcripts.

A fact retains the first grade delivered, while a snapshot reflects the latest transcript.
These jobs report the resulting discrepancies for a registrar to resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from gradehouse.functions.numbers import grade_point_average, to_hundredths
from gradehouse.functions.records import is_failure
from gradehouse.operators.dimensions import attach_surrogate_keys, attach_natural_keys
from gradehouse.operators.winners import last_per_key
from gradehouse.schema import (
    COURSES,
    FACTS,
    FILE_KEY,
    GRADES,
    ROW_KEY,
    SNAPSHOTS,
    STUDENTS,
    TERM_KEY,
    TERMS,
)
from gradehouse.star import Star


def find_corrected_facts(star: Star, enrolments: DataFrame) -> DataFrame:
    """Join facts to their latest enrolment, keeping rows where ``stored`` and ``latest`` differ."""
    dedup_key = ["nrp", "id_mk", "id_waktu"]
    keyed_df = attach_surrogate_keys(enrolments, star.only(TERMS, GRADES, COURSES))
    latest_df = last_per_key(
        keyed_df.select(*dedup_key, *ROW_KEY, "id_nilai", "sks_mk"), dedup_key, ROW_KEY
    )
    latest_df = attach_surrogate_keys(latest_df, star.only(STUDENTS)).withColumnRenamed(
        "id_nilai", "latest_id"
    )
    stored_df = star[FACTS].withColumnRenamed("id_nilai", "stored_id")
    corrected_df = stored_df.join(latest_df, FACTS.key).filter("stored_id <> latest_id")

    for side in ("stored", "latest"):
        grade_struct = struct("huruf_nilai", "bobot_nilai", is_failure().alias("fails"))
        grades_df = star[GRADES].select(
            col("id_nilai").alias(f"{side}_id"), grade_struct.alias(side)
        )
        corrected_df = corrected_df.join(grades_df, f"{side}_id")
    return corrected_df


def ignored_grade_corrections(star: Star, enrolments: DataFrame) -> DataFrame:
    """Return stored facts whose letter grade differs from the latest delivered transcript."""
    return attach_natural_keys(
        find_corrected_facts(star, enrolments), star.only(COURSES, TERMS)
    ).select(
        "nrp",
        "kode_mk",
        *TERM_KEY,
        col("stored.huruf_nilai").alias("stored_letter"),
        col("latest.huruf_nilai").alias("latest_letter"),
        *FILE_KEY,
        (col("latest.bobot_nilai") - col("stored.bobot_nilai")).alias("weight_change"),
        (col("latest.fails") != col("stored.fails")).alias("flips_pass"),
    )


def snapshot_fact_drift(star: Star) -> DataFrame:
    """Return student-term pairs whose snapshot and facts differ, with the first failed check."""
    grouped_facts = star[FACTS].groupBy(*SNAPSHOTS.key)
    totals_df = grouped_facts.agg(
        count("*").alias("facts"), F.sum("bobot_matkul").alias("points")
    )
    has_snapshot = isnotnull("ips")
    has_facts = isnotnull("facts")
    credits = col("sks_diambil_semester").cast("bigint")
    fact_gpa = grade_point_average(to_hundredths(col("points")), credits)
    drift_type = (
        when(~has_snapshot, "no_snapshot")
        .when(~has_facts, "no_facts")
        .when(col("facts") != col("jumlah_mk_semester"), "course_count")
        .when(fact_gpa != col("ips"), "gpa")
    )
    joined_df = star[SNAPSHOTS].join(totals_df, SNAPSHOTS.key, "full")
    return joined_df.filter(drift_type.isNotNull()).select(
        *SNAPSHOTS.key,
        drift_type.alias("drift"),
        "jumlah_mk_semester",
        coalesce("facts", lit(0)).alias("fact_count"),
        "ips",
        when(has_snapshot & has_facts, fact_gpa).alias("fact_ips"),
    )
