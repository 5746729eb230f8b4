"""Reports on the student-term snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from gradehouse.functions.numbers import exact_mean, ratio
from gradehouse.functions.records import ACTIVE_STATUS
from gradehouse.operators.ranking import rank_small_dimension
from gradehouse.reports.students import filter_students_by_status
from gradehouse.schema import SNAPSHOTS, STUDENTS, TERM_KEY, TERMS
from gradehouse.star import Star


def student_gpa_trend(star: Star, nrp: str) -> DataFrame:
    """Return one student's term GPA, cumulative GPA and term GPA change, oldest term first."""
    # Safe to broadcast: the student number is the natural key, so at most one row matches.
    student_df = broadcast(
        star[STUDENTS].filter(col("nrp") == nrp).select("id_mahasiswa")
    )
    snapshots_df = star.with_keys(SNAPSHOTS, TERMS).join(
        student_df, "id_mahasiswa", "left_semi"
    )
    return snapshots_df.select(
        *TERM_KEY, "ips", "ipk_saat_itu", "perubahan_ips"
    ).orderBy(*TERM_KEY)


def smallest_gpa_gains(star: Star, k: int = 10) -> DataFrame:
    """Return the ``k`` smallest term-over-term increases in a student's GPA."""
    improved_df = star.joined(SNAPSHOTS).filter(col("perubahan_ips") > 0)
    gains_df = improved_df.select("nrp", "nama_mahasiswa", *TERM_KEY, "perubahan_ips")
    return gains_df.orderBy("perubahan_ips", "nrp", *TERM_KEY).limit(k)


def term_mean_header_gpa(star: Star) -> DataFrame:
    """Return the mean current cumulative GPA of each term's students, oldest term first."""
    mean_gpa = (
        exact_mean(col("ipk_kumulatif"))
        .cast("decimal(7,6)")
        .alias("rata_rata_ipk_kumulatif")
    )
    return star.joined(SNAPSHOTS).groupBy(*TERM_KEY).agg(mean_gpa).orderBy(*TERM_KEY)


def term_mean_gpa(star: Star) -> DataFrame:
    """Rank terms by their students' mean term GPA."""
    output_column = "rata_rata_ips_semester"
    mean_gpa = exact_mean(col("ips")).cast("decimal(22,6)").alias(output_column)
    grouped_by_term = star.with_keys(SNAPSHOTS, TERMS).groupBy(*TERM_KEY)
    return rank_small_dimension(grouped_by_term.agg(mean_gpa), output_column, TERM_KEY)


def term_mean_credits(star: Star, status: str = ACTIVE_STATUS) -> DataFrame:
    """Return the mean credits attempted per term by students whose current status is ``status``."""
    students_df = filter_students_by_status(star, status).select("id_mahasiswa")
    snapshots_df = star.with_keys(SNAPSHOTS, TERMS).join(
        students_df, "id_mahasiswa", "left_semi"
    )
    mean_credits = ratio(F.sum("sks_diambil_semester"), count("*")).cast(
        "decimal(22,4)"
    )
    return (
        snapshots_df.groupBy(*TERM_KEY)
        .agg(mean_credits.alias("rata_rata_sks_diambil"))
        .orderBy(*TERM_KEY)
    )
