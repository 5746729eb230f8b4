"""Reports that read only the student dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gradehouse.functions.numbers import exact_mean
from gradehouse.functions.records import ACTIVE_STATUS, cohort
from gradehouse.functions.text import fold_case_and_accents, matches_label
from gradehouse.operators.ranking import rank_rows
from gradehouse.schema import STUDENTS
from gradehouse.star import Star

_STUDENT_COLUMNS = ("nrp", "nama_mahasiswa")


def filter_students_by_status(star: Star, status: str) -> DataFrame:
    """Return students with the given status, ignoring case and accents."""
    return star[STUDENTS].filter(matches_label(col("status_mahasiswa"), status))


def student_ranking(star: Star, by: str, *, descending: bool = True) -> DataFrame:
    """Rank all students by a GPA or credit total column, treating null as the lowest value."""
    students_df = star[STUDENTS].select(*_STUDENT_COLUMNS, by)
    return rank_rows(students_df, by, ["nrp"], descending=descending, stage=star.stage)


def status_counts(star: Star) -> DataFrame:
    """Count students per status, grouping case and accent variants under the one that sorts first."""
    # Pre-aggregate by exact spelling so the expensive collation runs on only a few rows.
    variant_counts_df = star[STUDENTS].groupBy("status_mahasiswa").count()
    status_counts_df = variant_counts_df.groupBy(
        fold_case_and_accents(col("status_mahasiswa")).alias("status")
    ).agg(
        F.min("status_mahasiswa").alias("status_mahasiswa"),
        F.sum("count").alias("jumlah_mahasiswa"),
    )
    return status_counts_df.drop("status")


def phase_gpa_change(star: Star, status: str = ACTIVE_STATUS) -> DataFrame:
    """Rank students with the given status by GPA increase from foundation to bachelor phase."""
    gpa_change = (col("ip_sarjana") - col("ip_persiapan")).alias("perubahan_ip")
    students_df = filter_students_by_status(star, status).select(
        *_STUDENT_COLUMNS, "ip_persiapan", "ip_sarjana", gpa_change
    )
    return rank_rows(students_df, "perubahan_ip", ["nrp"])


def above_mean_gpa(star: Star) -> DataFrame:
    """Return students whose cumulative GPA is strictly above the unrounded overall mean."""
    gpa = col("ipk_kumulatif")
    mean_gpa = star[STUDENTS].agg(exact_mean(gpa)).scalar()
    return star[STUDENTS].filter(gpa > mean_gpa).select(*_STUDENT_COLUMNS, gpa)


def lowest_bachelor_gpa(
    star: Star, status: str = ACTIVE_STATUS, k: int = 5
) -> DataFrame:
    """Return the ``k`` students with the given status who have the lowest bachelor-phase GPA.

    This GPA is 0 for students who have not reached the bachelor phase yet.
    """
    students_df = filter_students_by_status(star, status).select(
        *_STUDENT_COLUMNS, "ip_sarjana"
    )
    return students_df.orderBy("ip_sarjana", "nrp").limit(k)


def cohort_sizes(star: Star) -> DataFrame:
    """Students per entry year."""
    cohort_counts_df = (
        star[STUDENTS].groupBy(cohort()).agg(count("*").alias("jumlah_mahasiswa"))
    )
    return cohort_counts_df.orderBy("tahun_angkatan")
