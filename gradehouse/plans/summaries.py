"""Incremental maintenance of the pass count and course analysis summary tables.

The ``grade_tallies`` table holds fact counts per course, term and grade, and records the last fact
commit it includes, so an update reads only later commits. The counts are written after the
summaries, so an interrupted update is rerun in full without double counting.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from gradehouse.operators.dimensions import drop_orphans
from gradehouse.operators.summaries import SUMMARY_BUILDERS, aggregate_counts
from gradehouse.plans.changes import row_changes
from gradehouse.plans.merges import upsert_keeping_ids
from gradehouse.runtime import Staging, run_in_parallel
from gradehouse.schema import COURSE_TERM_IDS, FACTS, GRADES, SUMMARIES, TALLIES, Table
from gradehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def update_summaries(warehouse: Warehouse) -> None:
    """Update the summaries of course terms with facts inserted or corrected since the last run.

    A full refresh happens only on the first run and after the fact table has been replaced.
    """
    facts = warehouse[FACTS]
    counts_table = warehouse[TALLIES]
    version = facts.version()
    last_version = counts_table.source_version()
    if last_version is None or any(
        commit.starts_over for commit in facts.changes_since(last_version)
    ):
        refresh_summaries(warehouse)
    elif (changes := row_changes(facts, last_version)) is not None:
        increments, decrements = (
            changes.filter(isnotnull(side)).selectExpr(f"{side}.*", f"{sign} AS facts")
            for side, sign in [("new", 1), ("old", -1)]
        )
        deltas = increments.union(decrements).select(*TALLIES.columns)
        affected_keys = deltas.select(*COURSE_TERM_IDS).distinct()
        previous_counts = counts_table.read().join(
            affected_keys, COURSE_TERM_IDS, "left_semi"
        )
        with Staging(warehouse.spark) as stage:
            updated_counts = stage(
                aggregate_counts(previous_counts.unionByName(deltas))
            )
            write_summaries(warehouse, updated_counts)
            counts_table.upsert(updated_counts, source_version=version)


def refresh_summaries(warehouse: Warehouse) -> int:
    """Recompute the summaries from all facts and return the number of course terms refreshed."""
    version = warehouse[FACTS].version()
    with Staging(warehouse.spark) as stage:
        grade_counts = stage(count_facts(warehouse))
        refreshed_count = write_summaries(warehouse, grade_counts)
        warehouse[TALLIES].replace(grade_counts, source_version=version)
    return refreshed_count


def count_facts(warehouse: Warehouse) -> DataFrame:
    """Count facts per course, term and grade in one pass, excluding orphans of those dimensions."""
    parents = {table: warehouse.read(table) for table in TALLIES.parents}
    return drop_orphans(aggregate_counts(warehouse.read(FACTS)), parents)


def write_summaries(
    warehouse: Warehouse, grade_counts: DataFrame, tables: Sequence[Table] = SUMMARIES
) -> int:
    """Upsert summaries for the course terms in ``grade_counts`` and return how many there are."""
    graded_counts = grade_counts.join(warehouse.read(GRADES), "id_nilai")
    first_table = warehouse[tables[0]]
    start_version = first_table.version()
    upsert = partial(upsert_keeping_ids, warehouse)
    steps = (
        partial(upsert, table, SUMMARY_BUILDERS[table](graded_counts))
        for table in tables
    )
    run_in_parallel(warehouse.spark, steps)
    refreshed_count = first_table.rows_written_since(start_version)
    log.info("Refreshed the summaries of %d course terms", refreshed_count)
    return refreshed_count
