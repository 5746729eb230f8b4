"""Permanently erase students and all of their data from the warehouse.

A warehouse retains earlier versions and may read adopted files in place, and the library deletes
neither. An erasure therefore rewrites the warehouse to a new directory, with no history, no links
to older files and no erased rows. Once jobs have switched over, delete the old directory and any
exports it adopted. Batch requests where possible, since one pass handles any number of students.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gradehouse import storage
from gradehouse.operators.dimensions import attach_surrogate_keys
from gradehouse.operators.summaries import SUMMARY_BUILDERS, aggregate_counts
from gradehouse.plans.adopt import orphans_of
from gradehouse.plans.feed import ChangeFeed
from gradehouse.plans.scope import apply_prefilter
from gradehouse.plans.summaries import update_summaries
from gradehouse.runtime import Staging, run_in_parallel, materialize
from gradehouse.schema import (
    BASE_TABLES,
    METADATA_TABLES,
    FACT_TABLES,
    FACTS,
    FILE_KEY,
    GRADES,
    LOAD_LOG,
    STUDENTS,
    SUMMARIES,
    TALLIES,
    Table,
)
from gradehouse.sources.catalog import publish_warehouse, list_published_databases
from gradehouse.sources.warehouse import Warehouse, create_warehouse

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """The new ``warehouse``, ``rows_removed`` per table, and erased fact counts in ``lost``."""

    warehouse: Warehouse
    rows_removed: dict[str, int]
    lost: DataFrame


def erase_students(
    warehouse: Warehouse, student_numbers: DataFrame, target: str
) -> ErasureResult:
    """Rewrite the warehouse to the new directory ``target``, excluding the given ``nrp`` values.

    Unknown and duplicate student numbers are ignored. The students' facts, snapshots, corrections
    and quarantined rows are removed, as are the load log entries for their files, since file names
    may identify them. Summaries are recomputed, and dropped for course terms with no remaining
    facts. All other rows keep their ids, and erased ids are never reused.

    Published tables are repointed to the new warehouse. It starts its own change feed, so a
    database replica drops the students at its next sync; a directory replica retains its history
    and should be recreated. After a failure, retry with a different ``target``.
    """
    spark = warehouse.spark
    if storage.list_names(spark, target):
        raise FileExistsError(f"An erasure needs a new folder, and {target} is in use.")
    update_summaries(warehouse)
    new_warehouse = Warehouse(spark, target)

    with Staging(spark) as stage:
        student_numbers = stage(student_numbers.select("nrp").distinct())
        students, log_entries = (
            warehouse.read(table).join(student_numbers, "nrp", "left_semi")
            for table in (STUDENTS, LOAD_LOG)
        )
        student_ids, student_count = stage.counted(students.select(STUDENTS.id_column))
        erasure_keys = (
            student_ids,
            student_numbers,
            stage(log_entries.select(*FILE_KEY)),
        )
        facts = apply_prefilter(
            warehouse.read(FACTS), student_ids, STUDENTS.id_column, student_count
        )
        erased_counts = materialize(
            aggregate_counts(facts.join(student_ids, student_ids.columns, "left_semi")),
            "erased-grades",
        )

        def read_retained_rows(table: Table) -> DataFrame:
            df = warehouse.read(table)
            applicable_keys = (
                keys_df
                for keys_df in erasure_keys
                if set(keys_df.columns) <= set(table.columns)
            )
            keys_df = next(applicable_keys, None)
            return (
                df
                if keys_df is None
                else df.join(keys_df, keys_df.columns, "left_anti")
            )

        candidate_tables = {
            *BASE_TABLES,
            *METADATA_TABLES,
            *map(orphans_of, FACT_TABLES),
        } - {STUDENTS, TALLIES}
        existing_tables = [
            table for table in candidate_tables if warehouse[table].exists()
        ]
        rows_removed = _write_retained_rows(
            warehouse,
            new_warehouse,
            {table: read_retained_rows(table) for table in existing_tables},
        )
        rows_removed |= _write_retained_rows(
            warehouse,
            new_warehouse,
            _recompute_summaries(warehouse, erased_counts, stage),
        )
        # Write students last, so the directory only opens as a warehouse once it is complete.
        rows_removed |= _write_retained_rows(
            warehouse, new_warehouse, {STUDENTS: read_retained_rows(STUDENTS)}
        )

    create_warehouse(spark, target)
    if ChangeFeed(warehouse).head():
        ChangeFeed(new_warehouse).start()
    for database in list_published_databases(warehouse):
        publish_warehouse(new_warehouse, database)
    log.info("The erasure removed these numbers of rows: %s", rows_removed)
    return ErasureResult(new_warehouse, rows_removed, erased_counts)


def _recompute_summaries(
    warehouse: Warehouse, erased_counts: DataFrame, stage: Staging
) -> dict[Table, DataFrame]:
    """Subtract ``erased_counts`` from the stored counts and rebuild the summaries from the result.

    The remaining facts are not recounted.
    """
    signed_counts = warehouse.read(TALLIES).unionByName(
        erased_counts.withColumn("facts", -col("facts"))
    )
    net_counts = stage(aggregate_counts(signed_counts).filter("facts > 0"))
    graded = net_counts.join(warehouse.read(GRADES), "id_nilai")
    return {TALLIES: net_counts} | {
        table: attach_surrogate_keys(
            SUMMARY_BUILDERS[table](graded), {table: warehouse.read(table)}
        )
        for table in SUMMARIES
    }


def _write_retained_rows(
    old_warehouse: Warehouse,
    new_warehouse: Warehouse,
    retained_dfs: Mapping[Table, DataFrame],
) -> dict[str, int]:
    """Write the retained rows to the new warehouse and return the removed row count per table."""

    def write_table(table: Table) -> tuple[str, int]:
        new_warehouse[table].replace(
            retained_dfs[table],
            source_version=new_warehouse[FACTS].version() if table is TALLIES else None,
            reserved_ids=old_warehouse[table].highest_id() if table.id_column else 0,
            buckets=old_warehouse[table].buckets(),
        )
        return table.name, old_warehouse.read(table).count() - new_warehouse[
            table
        ].rows_written_since(0)

    return dict(
        run_in_parallel(
            old_warehouse.spark, (partial(write_table, table) for table in retained_dfs)
        )
    )
