"""Term-by-term performance metrics at cohort, student and institution level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    row_number,
    when,
)

from gradehouse.functions.numbers import exact_mean, ratio, total
from gradehouse.functions.records import cohort, is_failure
from gradehouse.schema import (
    COURSES,
    FACTS,
    GRADES,
    SNAPSHOTS,
    STUDENTS,
    TERM_KEY,
    TERMS,
)
from gradehouse.star import Star

_COHORT_TERM_KEY = ("tahun_angkatan", *TERM_KEY)


def cohort_progress(star: Star) -> DataFrame:
    """Return active students, mean GPA and mean cumulative credits passed per cohort and term."""
    students = star[STUDENTS].select("id_mahasiswa", cohort())
    cohort_sizes = students.groupBy("tahun_angkatan").agg(
        count("*").alias("cohort_size")
    )

    # A student has one snapshot per term, so the window partitions are small.
    student_window = Window.partitionBy("id_mahasiswa").orderBy(*TERM_KEY)
    cumulative_credits = F.sum("sks_lulus_semester").over(student_window)
    snapshots = star.with_keys(SNAPSHOTS, TERMS).withColumn(
        "credits_so_far", cumulative_credits
    )
    by_cohort_term = snapshots.join(students, "id_mahasiswa").groupBy(*_COHORT_TERM_KEY)
    progress = by_cohort_term.agg(
        count("*").alias("students"),
        exact_mean(col("ips")).alias("mean_ips"),
        avg("credits_so_far").alias("mean_credits_so_far"),
    )
    cohort_share = (col("students") / col("cohort_size")).alias("share_of_cohort")
    return progress.join(cohort_sizes, "tahun_angkatan").select(
        *_COHORT_TERM_KEY, "students", cohort_share, "mean_ips", "mean_credits_so_far"
    )


def top_students_per_cohort_term(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` students by GPA per cohort and term; the lower student number wins ties.

    Spark pushes the row number filter down as a per-task limit before the shuffle, so a large
    cohort is never shuffled in full to a single partition.
    """
    rank_window = Window.partitionBy(*_COHORT_TERM_KEY).orderBy(desc("ips"), "nrp")
    snapshots = star.joined(SNAPSHOTS).withColumn("tahun_angkatan", cohort())
    ranked = snapshots.withColumn("rank_no", row_number().over(rank_window))
    top_k = ranked.filter(col("rank_no") <= k)
    return top_k.select(*_COHORT_TERM_KEY, "rank_no", "nrp", "nama_mahasiswa", "ips")


def term_gpa_quantiles(
    star: Star, percents: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Return quantiles of the term GPA for each term.

    GPAs have two decimal places, so a count per value is both exact and smaller than a sketch.
    """
    gpa_counts = (
        star[SNAPSHOTS].groupBy("id_waktu", "ips").count().join(star[TERMS], "id_waktu")
    )
    term_window = Window.partitionBy(*TERM_KEY)
    cumulative_counts = gpa_counts.withColumns(
        {
            "up_to": F.sum("count").over(term_window.orderBy("ips")),
            "students": F.sum("count").over(term_window),
        }
    )
    quantiles = (
        F.min(when(col("up_to") * 100 >= col("students") * percent, col("ips")))
        for percent in percents
    )
    quantile_columns = (
        quantile.alias(f"p{percent}") for percent, quantile in zip(percents, quantiles)
    )
    return cumulative_counts.groupBy(*TERM_KEY, "students").agg(*quantile_columns)


def grade_dashboard_totals(star: Star) -> DataFrame:
    """Return grade totals per phase and term, with year and phase subtotals and a grand total."""
    rollup_columns = ["tahap_mk", *TERM_KEY]
    # Rollup duplicates each row once per grain, so pre-aggregate by phase, term and student.
    student_terms = (
        star.joined(FACTS, COURSES, GRADES)
        .groupBy("tahap_mk", "id_waktu", "id_mahasiswa")
        .agg(
            count("*").alias("facts"),
            count_if(is_failure()).alias("failures"),
            F.sum("bobot_matkul").alias("points"),
            total(col("bobot_nilai")).alias("weights"),
        )
        .join(star[TERMS], "id_waktu")
    )
    grain = (
        when(grouping("tahap_mk") == 1, "all")
        .when(grouping("tahun") == 1, "phase")
        .when(grouping("semester") == 1, "year")
        .otherwise("term")
    )
    measures = {
        "fact_count": F.sum("facts"),
        "failures": F.sum("failures"),
        "students": count_distinct("id_mahasiswa"),
        "total_points": F.sum("points"),
        "mean_weight": ratio(F.sum("weights"), F.sum("facts")),
    }
    totals = student_terms.rollup(*rollup_columns).agg(
        grain.alias("grain"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return totals.filter(col("fact_count") > 0).select(
        "grain", *rollup_columns, *measures
    )
