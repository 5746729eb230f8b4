"""Course-level metrics: distinct student counts, retake outcomes and adjusted difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    shiftleft,
    when,
    xxhash64,
)

from gradehouse.functions.numbers import exact_mean
from gradehouse.functions.records import is_failure
from gradehouse.runtime import Staging, materialize
from gradehouse.schema import COURSES, FACTS, GRADES, TERMS
from gradehouse.star import Star

# 2**13 registers give a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def approx_students_per_course(enrolments: DataFrame) -> DataFrame:
    """Return the raw row count and approximate distinct student count per course code."""
    sketch = hll_sketch_agg(xxhash64("nrp"), _HLL_LG_CONFIG_K)
    approx_students = least(hll_sketch_estimate(sketch), count("*"))
    by_code = enrolments.groupBy("kode_mk")
    return by_code.agg(count("*").alias("row_count"), approx_students.alias("students"))


def retake_outcomes(star: Star) -> DataFrame:
    """Return first-attempt failures, retakes, later passes and the mean grade gain per course."""
    # Encode terms as chronological integers so that Spark uses hash rather than sort aggregation.
    term_in_year = row_number().over(Window.partitionBy("tahun").orderBy("semester"))
    term_no = shiftleft(col("tahun").cast("bigint"), 32) + term_in_year
    student_courses = (
        star.joined(FACTS, GRADES)
        .join(star[TERMS].select("id_waktu", term_no.alias("term_no")), "id_waktu")
        .groupBy("id_mk", "id_mahasiswa")
        .agg(
            min_by(is_failure(), "term_no").alias("failed_first"),
            bool_or(~is_failure()).alias("passed"),
            count("*").alias("attempts"),
            (max_by("bobot_nilai", "term_no") - min_by("bobot_nilai", "term_no")).alias(
                "gain"
            ),
        )
    )
    failed_first = col("failed_first")
    retook = failed_first & (col("attempts") > 1)
    outcomes = student_courses.groupBy("id_mk").agg(
        count("*").alias("students"),
        count_if(failed_first).alias("failed_first"),
        count_if(retook).alias("retook"),
        count_if(failed_first & col("passed")).alias("recovered"),
        exact_mean(when(retook, col("gain"))).alias("mean_gain"),
    )
    return _with_course_code(outcomes, star)


def adjusted_course_difficulty(star: Star, iterations: int = 10) -> DataFrame:
    """Return each course's mean grade weight, both raw and adjusted for student ability.

    A grade weight is modelled as a student effect (``strength``) plus a course effect (``level``),
    fitted by alternating least squares. Grades are partitioned by student once, so each iteration
    only exchanges course effects.
    """
    fact_count = col("facts")
    weight_sum = col("weights")
    spark = star[FACTS].sparkSession
    # Spark does not resize cached partitions, so scale the partition count with the fact table.
    num_partitions = max(
        star[FACTS].rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    grades = (
        star.joined(FACTS, COURSES, GRADES)
        .groupBy("id_mahasiswa", "id_mk")
        .agg(
            count("*").alias("facts"),
            F.sum("bobot_nilai").cast("double").alias("weights"),
        )
        .repartition(num_partitions, "id_mahasiswa")
        .sortWithinPartitions("id_mahasiswa")
        .persist()
    )
    student_window = Window.partitionBy("id_mahasiswa")
    student_effect = F.sum(weight_sum - fact_count * col("level")).over(
        student_window
    ) / F.sum(fact_count).over(student_window)

    def fit_course_effects(df: DataFrame) -> DataFrame:
        by_course = df.withColumn("strength", student_effect).groupBy("id_mk")
        return by_course.agg(
            F.sum(fact_count).alias("fact_count"),
            (F.sum(weight_sum) / F.sum(fact_count)).alias("raw_mean"),
            (
                F.sum(weight_sum - fact_count * col("strength")) / F.sum(fact_count)
            ).alias("level"),
        )

    try:
        overall_mean = grades.agg(F.sum(weight_sum) / F.sum(fact_count)).first()[0]
        course_effects = fit_course_effects(
            grades.withColumn("level", lit(overall_mean).cast("double"))
        )
        with Staging(spark) as stage:
            for _ in range(iterations - 1):
                course_effects = fit_course_effects(
                    grades.join(stage(course_effects.select("id_mk", "level")), "id_mk")
                )
            course_effects = materialize(course_effects, "course-levels")
    finally:
        grades.unpersist()
    return _with_course_code(
        course_effects.withColumnRenamed("level", "adjusted_mean"), star
    )


def _with_course_code(course_metrics: DataFrame, star: Star) -> DataFrame:
    return (
        star[COURSES]
        .select("id_mk", "kode_mk")
        .join(course_metrics, "id_mk")
        .drop("id_mk")
    )
