"""Co-occurrence counts for pairs of courses failed by the same students.

Pairs are generated from each student's list of failed courses and partially aggregated map-side,
so only counts are shuffled. Lists are deduplicated and nearly all are short. A long list would
still explode into many pairs that no other student shares, so it is split in two:

* A course that appears in only one long list is *exclusive* to that student, its ``owner``. Any
  qualifying pair with that course needs a second student, who must have a short list, so the short
  lists generate all such pairs. The long list is then only used as a lookup, to add its student
  to their counts.
* The remaining courses also appear in another long list. They are repartitioned before being
  paired, to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from gradehouse.functions.records import is_failure
from gradehouse.runtime import materialize
from gradehouse.schema import COURSES, FACTS, GRADES
from gradehouse.star import Star

MAX_SHORT_LIST_SIZE = 64
_MIN_STUDENTS = 2


def courses_failed_together(
    star: Star, short_list: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Return every pair of courses that at least two students both failed, with its lift.

    ``short_list`` is the maximum size of a short list. It only selects the counting strategy for
    each student; the result is exact for any value.
    """
    failures = star.joined(FACTS, GRADES, COURSES).filter(is_failure())
    sorted_courses = sort_array(collect_set("id_mk")).alias("courses")
    course_lists = materialize(
        failures.groupBy("id_mahasiswa").agg(sorted_courses), "failed-courses"
    )

    is_short = size("courses") <= short_list
    short_lists = course_lists.filter(is_short)
    long_lists = course_lists.filter(~is_short)
    pairs = (
        _count_pairs(_explode_with_later_courses(short_lists))
        if long_lists.isEmpty()
        else _count_pairs_with_long_lists(short_lists, long_lists)
    )
    pairs = pairs.filter(col("failed_both") >= _MIN_STUDENTS)

    failure_counts = (
        _explode_courses(course_lists)
        .groupBy("id_mk")
        .count()
        .join(star[COURSES], "id_mk")
    )
    for side in ("a", "b"):
        course = struct("kode_mk", "count").alias(f"course_{side}")
        pairs = pairs.join(
            failure_counts.select(col("id_mk").alias(side), course), side
        )
    first = least("course_a", "course_b")
    second = greatest("course_a", "course_b")
    student_count = course_lists.agg(count("*").cast("double")).scalar()
    return pairs.select(
        first["kode_mk"].alias("kode_a"),
        second["kode_mk"].alias("kode_b"),
        first["count"].alias("failed_a"),
        second["count"].alias("failed_b"),
        "failed_both",
        (
            student_count
            * col("failed_both")
            / (first["count"] * 1.0 * second["count"])
        ).alias("lift"),
    )


def _explode_courses(course_lists: DataFrame) -> DataFrame:
    return course_lists.select("id_mahasiswa", explode("courses").alias("id_mk"))


def _explode_with_later_courses(course_lists: DataFrame) -> DataFrame:
    """Explode sorted lists to one row per course ``a``, with the courses after it in ``later``."""
    exploded = course_lists.select("courses", posexplode("courses").alias("index", "a"))
    later_courses = F.slice("courses", col("index") + 2, size("courses"))
    return exploded.select("a", later_courses.alias("later"))


def _count_pairs(exploded: DataFrame) -> DataFrame:
    pairs = exploded.select("a", explode("later").alias("b"))
    return pairs.groupBy("a", "b").agg(count("*").alias("failed_both"))


def _count_pairs_with_long_lists(
    short_lists: DataFrame, long_lists: DataFrame
) -> DataFrame:
    """Count pairs across short and long lists, covering every pair with two or more students."""
    long_list_entries = _explode_courses(long_lists)
    course_counts = long_list_entries.groupBy("id_mk").agg(
        count("*").alias("lists"), F.min("id_mahasiswa").alias("owner")
    )
    exclusive_courses = materialize(
        course_counts.filter("lists = 1").drop("lists"), "own-courses"
    )

    shared_by_student = long_list_entries.join(
        exclusive_courses, "id_mk", "left_anti"
    ).groupBy("id_mahasiswa")
    shared_lists = shared_by_student.agg(
        sort_array(collect_list("id_mk")).alias("courses")
    )
    num_partitions = short_lists.sparkSession.sparkContext.defaultParallelism
    pairs = _count_pairs(
        _explode_with_later_courses(short_lists).union(
            _explode_with_later_courses(shared_lists).repartition(num_partitions)
        )
    )

    # If both courses are exclusive, at most one long list has both, so only look up owner_a.
    for side in ("a", "b"):
        pairs = pairs.join(exclusive_courses.toDF(side, f"owner_{side}"), side, "left")
    keyed_pairs = pairs.withColumns(
        {
            "id_mahasiswa": coalesce("owner_a", "owner_b"),
            "id_mk": when(isnull("owner_a"), col("a")).otherwise(col("b")),
        }
    )
    flagged_pairs = keyed_pairs.join(
        long_list_entries.withColumn("too", lit(1)), long_list_entries.columns, "left"
    )
    failed_both = col("failed_both") + coalesce("too", lit(0))
    return flagged_pairs.select("a", "b", failed_both.alias("failed_both"))
