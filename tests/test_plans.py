"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gradehouse.analytics import queries as analytics
from gradehouse.operators import queries as operators
from gradehouse.operators.dimensions import attach_surrogate_keys
from gradehouse.quality import queries as quality
from gradehouse.reports import queries as reports
from gradehouse.schema import STUDENTS
from gradehouse.sources import queries as sources
from tests.support.builders import plan_of

# Simulate a scale at which every table exceeds the auto-broadcast threshold.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_operator_lines(plan, operator):
    return [line for line in plan.splitlines() if operator in line]


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(nrp," in plan_of(reports.student_gpa_trend(spark, small_dir))
    assert "GreaterThan(perubahan_ips," in plan_of(
        reports.smallest_gpa_gains(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query", [reports.smallest_gpa_gains, reports.lowest_bachelor_gpa]
)
def test_top_n_queries_avoid_global_sort(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))

    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_students_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = plan_of(analytics.top_students_per_cohort_term(spark, small_dir))

    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("query", [reports.gpa_desc, reports.credits_asc])
def test_ranking_shuffles_only_aggregates_to_single_partition(
    spark, data_root, all_plans, query
):
    plan = all_plans(query(spark, data_root / "sf0.01"))

    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert exchange_inputs and all("HashAggregate" in line for line in exchange_inputs)
    assert "BuildRight" in find_operator_lines(plan, "Join")[0]
    assert "Exchange rangepartitioning(rank_no" in plan


def test_course_rows_are_aggregated_before_first_shuffle(spark, small_dir):
    plan = plan_of(operators.gpa_change(spark, small_dir))

    assert not [
        line for line in find_operator_lines(plan, "Exchange") if "row_seq" in line
    ]
    assert "nama_mk" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [
        sources.read_warehouse,
        reports.term_mean_credits,
        quality.ignored_grade_corrections,
        quality.audit_warehouse,
        analytics.cohort_progress,
    ],
)
def test_queries_do_not_force_broadcast(spark, small_dir, settings, all_plans, query):
    settings(NO_AUTO_BROADCAST_CONF)

    assert "Broadcast" not in all_plans(query(spark, small_dir))


def test_student_lookup_uses_aqe_skew_join_for_hot_key(spark, settings):
    settings(
        {
            **NO_AUTO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    nrp = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    skewed_df = spark.range(0, 60_000, 1, 6).withColumn("nrp", nrp)
    students_df = spark.range(60_000).selectExpr(
        "id AS id_mahasiswa", "string(id) AS nrp"
    )
    totals_df = attach_surrogate_keys(skewed_df, {STUDENTS: students_df}).agg(
        count("*"), F.sum("id")
    )

    assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(totals_df)
