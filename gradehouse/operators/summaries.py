"""Pass counts and grade analysis per course and term.

Both are built from pre-aggregated counts, where the ``facts`` column holds the number of fact rows
in each group. Pre-aggregation only counts rows, so grade letters and weights are looked up once
per group rather than once per fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gradehouse.functions.numbers import percentage, ratio, sum_where
from gradehouse.functions.records import is_failure
from gradehouse.schema import (
    ANALYSIS,
    COURSE_TERM_IDS,
    LETTER_COUNT_COLUMNS,
    PASS_COUNTS,
)

PASS_COUNT_MEASURES = ["jml_mahasiswa_lulus", "jml_mahasiswa_tidak_lulus"]


def aggregate_counts(
    df: DataFrame, by: Sequence[str] = (*COURSE_TERM_IDS, "id_nilai")
) -> DataFrame:
    """Count fact rows, or roll up existing ``facts`` counts, grouped by the ``by`` columns."""
    fact_count = F.sum("facts") if "facts" in df.columns else count("*")
    return df.groupBy(*by).agg(fact_count.alias("facts"))


def mean_weight() -> Column:
    """Return an aggregate expression for the unrounded mean grade weight per fact.

    Expects counts joined with the grade scale. The mean is not weighted by credits.
    """
    return ratio(F.sum(col("facts") * col("bobot_nilai")), F.sum("facts"))


def pass_fail_counts(
    graded: DataFrame,
    previous: DataFrame | None = None,
    by: Sequence[str] = COURSE_TERM_IDS,
) -> DataFrame:
    """Sum passes and failures from counts with ``huruf_nilai``, adding any ``previous`` totals."""
    fail_count = when(is_failure(), col("facts")).otherwise(0)
    counts = graded.select(*by, col("facts") - fail_count, fail_count).toDF(
        *by, *PASS_COUNT_MEASURES
    )
    if previous is not None:
        counts = counts.unionByName(previous.select(*counts.columns))
    return counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in PASS_COUNT_MEASURES)
    )


def course_analysis(graded: DataFrame) -> DataFrame:
    """Compute the enrolment count, mean weight, pass rate and letter counts per course and term.

    Expects counts joined with the grade scale.
    """
    fact_count = col("facts")
    return graded.groupBy(*COURSE_TERM_IDS).agg(
        F.sum(fact_count).alias("jumlah_pengambil_mk"),
        mean_weight().cast("decimal(3,2)").alias("rata_rata_bobot_nilai"),
        percentage(sum_where(~is_failure(), fact_count), F.sum(fact_count), 2).alias(
            "persentase_kelulusan"
        ),
        *(
            sum_where(col("huruf_nilai") == letter, fact_count).alias(column)
            for letter, column in LETTER_COUNT_COLUMNS.items()
        ),
    )


SUMMARY_BUILDERS = {PASS_COUNTS: pass_fail_counts, ANALYSIS: course_analysis}
