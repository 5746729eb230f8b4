"""Compute term GPAs per transcript and the resulting student-term snapshots.

Measures are computed from the parsed course rows, not from the fact table: a course listed twice
counts twice, and a letter missing from the grade scale has weight 0 but counts as a pass. Only
exact duplicates of an input row are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, when

from gradehouse.functions.numbers import (
    from_hundredths,
    grade_point_average,
    to_hundredths,
)
from gradehouse.functions.records import is_failure
from gradehouse.operators.repeats import sum_deduplicated
from gradehouse.operators.winners import last_per_key
from gradehouse.schema import DOCUMENT_KEY, FILE_KEY, TERM_KEY

SNAPSHOT_MEASURES = [
    "ips",
    "sks_diambil_semester",
    "sks_lulus_semester",
    "jumlah_mk_semester",
    "ipk_saat_itu",
    "perubahan_ips",
]

# The course row columns required to compute the measures.
MEASURE_INPUT_COLUMNS = [*DOCUMENT_KEY, "row_seq", *TERM_KEY, "sks_mk", "huruf_nilai"]

# Bit widths for a single row's credits (max 15) and its points in hundredths (max 40.95).
_MEASURE_BITS = {"credits": 4, "credits_passed": 4, "hundredths": 12}


def credit_totals(
    enrolments: DataFrame, grades: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``credits``, ``credits_passed``, ``points`` and ``gpa`` per document.

    ``group_cols`` adds further grouping columns. ``hundredths`` is ``points`` scaled to an integer.
    """
    weights = grades.select(
        "huruf_nilai", to_hundredths(col("bobot_nilai")).alias("weight")
    )
    row_measures = enrolments.join(weights, "huruf_nilai", "left").withColumns(
        {
            "credits": col("sks_mk"),
            "credits_passed": when(is_failure(), 0).otherwise(col("sks_mk")),
            "hundredths": col("sks_mk") * coalesce("weight", lit(0)),
        }
    )
    points = col("hundredths")
    credits = col("credits")
    return sum_deduplicated(
        row_measures, [*DOCUMENT_KEY, *group_cols], "row_seq", _MEASURE_BITS
    ).withColumns(
        {"points": from_hundredths(points), "gpa": grade_point_average(points, credits)}
    )


def semester_totals(enrolments: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute the course count, credits, points and term GPA ``ips`` per document and term."""
    return credit_totals(enrolments, grades, TERM_KEY).withColumnsRenamed(
        {
            "row_count": "jumlah_mk_semester",
            "credits": "sks_diambil_semester",
            "credits_passed": "sks_lulus_semester",
            "gpa": "ips",
        }
    )


def running_gpa(totals: DataFrame) -> DataFrame:
    """Add cumulative credits, points and GPA ``ipk_saat_itu`` per term, counting every attempt."""
    running_window = _term_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    points, credits = (
        F.sum(name).over(running_window)
        for name in ("hundredths", "sks_diambil_semester")
    )
    return totals.withColumns(
        {
            "credits_so_far": credits,
            "points_so_far": from_hundredths(points),
            "ipk_saat_itu": grade_point_average(points, credits),
        }
    )


def gpa_change(totals: DataFrame) -> DataFrame:
    """Add ``perubahan_ips``, the GPA change from the previous term.

    The change is 0 if the previous GPA is missing or not positive. The two GPAs are subtracted as
    exact fractions before rounding, and gaps between terms are ignored.
    """
    has_credits = col("sks_diambil_semester") > 0
    points = when(has_credits, col("hundredths")).otherwise(0).cast("decimal(18,0)")
    credits = (
        when(has_credits, col("sks_diambil_semester"))
        .otherwise(1)
        .cast("decimal(15,0)")
    )
    prev_points, prev_credits = (
        lag(column).over(_term_window()) for column in (points, credits)
    )
    difference = points * prev_credits - prev_points * credits
    change = when(
        prev_points > 0, grade_point_average(difference, credits * prev_credits)
    )
    return totals.withColumn("perubahan_ips", change.otherwise(0))


def term_measures(enrolments: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute all ``SNAPSHOT_MEASURES`` per document and term."""
    measures = gpa_change(running_gpa(semester_totals(enrolments, grades)))
    return measures.select("nrp", *TERM_KEY, *FILE_KEY, *SNAPSHOT_MEASURES)


def latest_snapshots(measures: DataFrame) -> DataFrame:
    """Return each student-term's :func:`term_measures` from the latest document containing it."""
    return last_per_key(measures, ["nrp", *TERM_KEY], FILE_KEY).drop(*FILE_KEY)


def _term_window() -> WindowSpec:
    """Return a window over a document's terms.

    Each partition has one row per term, regardless of the number of course rows.
    """
    return Window.partitionBy(*DOCUMENT_KEY).orderBy(*TERM_KEY)
