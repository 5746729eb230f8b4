"""Entity resolution for courses whose code or name has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gradehouse.functions.records import exceeds_max_length
from gradehouse.functions.text import fold_case_and_accents
from gradehouse.operators.components import connected_components
from gradehouse.runtime import materialize
from gradehouse.schema import COURSES


def course_equivalence_groups(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each course code with the smallest code in its group and the group size.

    Groups are the connected components of codes that share a name, ignoring case and accents.
    """
    valid_name = when(
        (col("nama_mk") != "") & ~exceeds_max_length(COURSES, "nama_mk"), col("nama_mk")
    )
    columns = ["kode_mk", valid_name.alias("nama_mk")]
    all_names = enrolments.select(columns).union(courses.select(columns))
    distinct_names = materialize(all_names.distinct(), "course-names")

    # Linking each code to one representative per name gives the same components as all-pairs edges.
    normalised_names = distinct_names.dropna().withColumn(
        "name", fold_case_and_accents(col("nama_mk"))
    )
    representatives = materialize(
        normalised_names.groupBy("name").agg(F.min("kode_mk").alias("b")), "name-hubs"
    )
    components = connected_components(
        normalised_names.join(representatives, "name").withColumnRenamed("kode_mk", "a")
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_code"), count("*").alias("group_size")
    )
    memberships = components.join(materialize(groups, "course-groups"), "component")
    codes = distinct_names.select("kode_mk").distinct()
    return codes.join(
        memberships.withColumnRenamed("node", "kode_mk"), "kode_mk", "left"
    ).select(
        "kode_mk",
        coalesce("group_code", "kode_mk").alias("group_code"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
