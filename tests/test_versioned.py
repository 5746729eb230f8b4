"""Tests for appends and upserts on versioned Parquet tables."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from gradehouse.schema import Table
from gradehouse.sources import versioned
from gradehouse.sources.versioned import VersionedTable
from tests.support.builders import (
    make_df,
    plan_of,
    collect_rows,
    collect_row_set,
    write_parquet,
)

NOTES = Table(
    "notes",
    {"key": "string", "year": "int", "note": "string"},
    key=["key"],
    optional=("key",),
)
NOTES_WITH_ID = replace(
    NOTES, columns={"number": "bigint", **NOTES.columns}, id_column="number"
)


@pytest.fixture(params=[None, "year"], ids=["flat", "partitioned"])
def notes(request, spark, tmp_path):
    table = VersionedTable(spark, tmp_path, replace(NOTES, partition_by=request.param))
    table.create()
    return table


def test_upsert_keeps_latest_record_and_reads_are_snapshot_isolated(spark, notes):
    assert notes.exists() and notes.is_empty()
    notes.append(
        make_df(
            spark, NOTES, [("a", 1, "first"), ("b", 1, "first"), (None, 2, "first")]
        )
    )
    snapshot_df = notes.read()

    notes.upsert(make_df(spark, NOTES, [("a", 1, "second"), (None, 2, "second")]))
    notes.upsert(make_df(spark, NOTES, [("a", 1, None), ("c", 3, "third")]))

    assert collect_row_set(notes.read()) == {
        ("a", 1, None),
        ("b", 1, "first"),
        (None, 2, "second"),
        ("c", 3, "third"),
    }
    assert collect_rows(snapshot_df, "note") == [("first",)] * 3


def test_failed_write_is_not_visible_and_does_not_block_later_writes(spark, notes):
    notes.append(make_df(spark, NOTES, [("a", 1, "kept")]))
    replacement_df = spark.range(8).select(col("id").alias("key"), lit(1).alias("year"))
    with pytest.raises(Exception, match="disk on fire"):
        notes.replace(
            replacement_df.withColumn(
                "note", when(col("key") > 6, raise_error("disk on fire"))
            )
        )
    # Simulate an orphan file from a process that crashed just before writing its commit marker.
    write_parquet(
        Path(notes.location) / "commit=3" / "part.parquet", NOTES, [("x", 1, "lost")]
    )

    notes.append(make_df(spark, NOTES, [("b", 1, "added")]))

    assert collect_row_set(notes.read(), "note") == {("kept",), ("added",)}
    assert notes.obsolete_paths() == [f"{notes.location}/commit=3"]


def test_write_fails_when_concurrent_write_commits_first(spark, notes, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def write_with_concurrent_append(writer, *args, **kwargs):
        monkeypatch.undo()
        original_parquet(writer, *args, **kwargs)
        notes.append(make_df(spark, NOTES, [("a", 1, "fast")]))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(versioned.ConcurrentWriteError):
        notes.append(make_df(spark, NOTES, [("a", 1, "slow")]))

    assert collect_rows(notes.read(), "note") == [("fast",)]


def test_auto_compaction_merges_small_commits_without_rewriting_base(
    spark, notes, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_COMMITS", 2)
    notes = VersionedTable(spark, tmp_path, notes.table, folding=True)
    notes.replace(make_df(spark, NOTES, [("a", 1, "base"), ("b", 1, "base")]))
    (base_folder,) = notes.live_folders()

    for version in "12345":
        notes.upsert(make_df(spark, NOTES, [("a", 1, version), (version, 2, version)]))

    first_folder, merged_folder, _ = notes.live_folders()
    expected = {("a", "5"), ("b", "base"), *((version, version) for version in "12345")}
    assert (
        first_folder == base_folder and spark.read.parquet(merged_folder).count() == 5
    )
    assert collect_row_set(notes.read(), "key", "note") == expected

    notes.compact()

    (compacted_folder,) = notes.live_folders()
    assert (
        collect_row_set(spark.read.parquet(compacted_folder), "key", "note") == expected
    )
    assert len(notes.obsolete_paths()) == 2 * 10
    assert all(Path(obsolete_path).exists() for obsolete_path in notes.obsolete_paths())


def test_empty_upsert_leaves_no_new_files(spark, notes):
    notes.append(make_df(spark, NOTES, [("a", 1, "only")]))
    paths_before = sorted(Path(notes.location).rglob("*"))

    assert notes.upsert(make_df(spark, NOTES, [])).collect() == []
    assert sorted(Path(notes.location).rglob("*")) == paths_before


def test_linked_table_assigns_unique_ids_without_modifying_source(spark, tmp_path):
    export_path = tmp_path / "export" / "notes.parquet"
    write_parquet(
        export_path, NOTES_WITH_ID, [(41, "a", 1, "old"), (-3, "b", 1, "old")]
    )
    original_bytes = export_path.read_bytes()
    table = VersionedTable(spark, tmp_path / "warehouse", NOTES_WITH_ID)
    table.link(str(export_path))

    table.append(make_df(spark, NOTES, [("c", 1, "new"), ("d", 1, "new")]))
    table.append(make_df(spark, NOTES, []))
    table.upsert(
        make_df(spark, NOTES_WITH_ID, [(-3, "b", 1, "changed"), (None, "e", 1, "new")])
    )

    ids_by_key = dict(collect_row_set(table.read(), "key", "number"))
    assert (ids_by_key["a"], ids_by_key["b"]) == (41, -3)
    assert (
        len(set(ids_by_key.values())) == 5
        and min(ids_by_key[key] for key in "cde") > 41
    )
    assert table.highest_id() == max(ids_by_key.values())
    assert export_path.read_bytes() == original_bytes and list(
        export_path.parent.iterdir()
    ) == [export_path]


def test_append_raises_on_id_overflow(spark, tmp_path, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    table = VersionedTable(spark, tmp_path, NOTES_WITH_ID)
    table.replace(make_df(spark, NOTES_WITH_ID, [(2**63 - 1, "a", 1, "last")]))

    with pytest.raises(Exception, match="No ids are left"):
        table.append(make_df(spark, NOTES, [("b", 1, "one more")]))


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, replace(NOTES, partition_by="year"))
    table.append(make_df(spark, NOTES, [("a", 1, "x"), ("b", 2, "y")]))

    assert "PartitionFilters: [isnotnull(year" in plan_of(
        table.read().filter("year = 2")
    )
