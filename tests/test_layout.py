"""Tests for bucketing, Bloom filters and write metrics. All student data is synthetic."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from gradehouse.plans import scope
from gradehouse.schema import FACTS, STUDENT_FACTS, STUDENTS
from gradehouse.sources import layout, versioned
from gradehouse.sources.warehouse import Warehouse, bucket_by_student
from tests.support.builders import plan_of
from tests.support.transcripts import SARI_REISSUED
from tests.support.warehouses import (
    resolve_surrogate_keys,
    collect_tables,
    copy_warehouse,
    load_texts,
)


def operators_above_bucketed_scan(plan):
    """Return the plan operators above the bucketed scan, up to and including the nearest join."""
    lines = plan.splitlines()
    (index,) = (i for i, line in enumerate(lines) if "Bucketed: true" in line)
    ancestors = []
    while "Join" not in lines[index]:
        depth = len(lines[index]) - len(lines[index].lstrip(" :+-"))
        index = max(
            i
            for i in range(index)
            if len(lines[i]) - len(lines[i].lstrip(" :+-")) < depth
        )
        ancestors.append(lines[index])
    return "\n".join(ancestors)


def count_scanned_rows(df):
    """Run the query and return the scan's output row count, which includes whole Parquet row groups."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_and_count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_large_batch_does_not_shuffle_bucketed_tables(
    spark, first_load, second_load, tmp_path, monkeypatch, settings
):
    warehouse = copy_warehouse(first_load, tmp_path / "it's 100% here")
    plans = []
    bucket_by_student(warehouse, 3)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(scope, "MAX_LISTED_VALUES", 0)

    def write_files_spy(df, table, *args):
        if table in STUDENT_FACTS:
            plans.append(plan_of(df))
        return layout.write_files(df, table, *args)

    monkeypatch.setattr(versioned, "write_files", write_files_spy)

    # The second load must see the rows that the first appended to the buckets.
    for batch_id in (2, 3):
        load_texts(warehouse, batch_id, SARI_REISSUED)

    assert len(plans) == 4 and not [
        p for p in plans if "Exchange" in operators_above_bucketed_scan(p)
    ]
    assert resolve_surrogate_keys(collect_tables(warehouse)) == resolve_surrogate_keys(
        collect_tables(second_load)
    )
    warehouse[FACTS].compact()
    assert warehouse[FACTS].buckets() == 3
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_student_lookup_skips_most_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "LOOKUP_GROUP_ROWS", 500)
    placeholder_columns = {
        "nama_mahasiswa": lit(""),
        **dict.fromkeys(STUDENTS.optional, lit(None)),
    }
    students_df = spark.range(0, 150_000, 1, 2).selectExpr(
        "id", "string(900000000000 + id) AS nrp"
    )
    lookup_keys_df = students_df.filter("id % 3060 = 7")
    warehouse = Warehouse(spark, tmp_path)

    def measure_lookup_scan(table):
        stored_df = warehouse[table].append(
            students_df.withColumns(placeholder_columns)
        )
        matched_df = scope.apply_prefilter(stored_df, lookup_keys_df, "nrp", 50)
        assert matched_df.count() == 50
        return count_scanned_rows(matched_df)

    assert measure_lookup_scan(STUDENTS) <= 55 * 500
    monkeypatch.setattr(
        layout, "_lookup_options", lambda _: {"parquet.block.row.count.limit": 500}
    )
    assert measure_lookup_scan(replace(STUDENTS, name="sorted_only")) == 150_000
