"""Load a directory of transcripts, or already parsed rows, into all eight tables.

Initial and incremental loads use the same job. There is no transaction across tables. Instead,
dimensions are committed before the facts that reference them and every step is idempotent, so an
interrupted load is completed by rerunning it.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gradehouse.functions.records import exceeds_max_length
from gradehouse.operators import admission
from gradehouse.operators.admission import ROW, WARNING, filter_valid_rows, violations
from gradehouse.operators.dimensions import (
    attach_surrogate_keys,
    clear_known_course_names,
)
from gradehouse.operators.facts import weigh_grades
from gradehouse.operators.snapshots import term_measures
from gradehouse.plans import merges
from gradehouse.plans.announce import announce
from gradehouse.plans.intake import (
    Batch,
    LoadCounts,
    batch_of_files,
    batch_of_rows,
    write_outcomes,
)
from gradehouse.plans.scope import (
    MAX_LISTED_VALUES,
    Prefilter,
    LoadScope,
    build_pruning_predicate,
    enable_bucketed_joins,
    build_prefilter,
)
from gradehouse.plans.summaries import update_summaries
from gradehouse.runtime import Staging, run_in_parallel, repartition_if_small
from gradehouse.schema import (
    COURSE_ORIGINS,
    COURSES,
    GRADES,
    LOAD_LOG,
    STAR_TABLES,
    STUDENTS,
    TERM_KEY,
    TERMS,
)
from gradehouse.sources.folders import scan_documents
from gradehouse.sources.pages import PageDecoder
from gradehouse.sources.tables import create_small_df
from gradehouse.sources.warehouse import Warehouse, create_warehouse

log = logging.getLogger(__name__)


class DailyLoadReport(NamedTuple):
    """Processed and failed file counts for a daily load, and the rows written per table."""

    processed: int
    failed: int
    rows_written: dict[str, int]


def load_folder(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    decoder: PageDecoder | None = None,
    packed: bool = False,
    batch_id: int | None = None,
) -> LoadCounts:
    """Load the transcript files in ``source`` into the warehouse at ``root``, creating it if needed.

    Top-level files are logged under ``batch_id``, which defaults to the last batch id plus one.
    A missing directory loads nothing and returns zero counts.

    A row with a missing or over-long course name still produces a fact if its course is already
    known at that point.
    """
    warehouse = create_warehouse(spark, root).folding()
    resolved_batch_id = (
        (last_batch_id(warehouse) or 0) + 1 if batch_id is None else batch_id
    )
    with Staging(spark) as stage:
        files = scan_documents(
            spark, source, packed=packed, batch_id=resolved_batch_id, stage=stage
        )
        return load_files(warehouse, files, decoder)


def load_day(
    warehouse: Warehouse, source: str, batch_id: int, decoder: PageDecoder | None = None
) -> DailyLoadReport:
    """Load one day's directory of unpacked files as ``batch_id`` and report the rows written."""
    start_versions = {table: warehouse[table].version() for table in STAR_TABLES}
    with Staging(warehouse.spark) as stage:
        files = scan_documents(warehouse.spark, source, batch_id=batch_id, stage=stage)
        counts = load_files(warehouse, files, decoder)
    rows_written = {
        table.name: warehouse[table].rows_written_since(start_versions[table])
        for table in start_versions
    }
    log.info("Run %d wrote these numbers of rows: %s", batch_id, rows_written)
    return DailyLoadReport(*counts, rows_written)


def load_files(
    warehouse: Warehouse, files: DataFrame, decoder: PageDecoder | None = None
) -> LoadCounts:
    """Load files, given as ``batch_id``, ``path`` and ``content`` columns, into the warehouse."""
    with batch_of_files(warehouse.spark, files, decoder) as batch:
        return load_validated(warehouse, batch)


def load_batch(
    warehouse: Warehouse, headers: DataFrame, enrolments: DataFrame
) -> LoadCounts:
    """Load already parsed headers and course rows into the warehouse."""
    with batch_of_rows(headers, enrolments, warehouse.read(GRADES)) as batch:
        return load_validated(warehouse, batch)


def load_grades(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Load course rows without headers as facts, skipping snapshots. Returns the new facts.

    Summaries are stale until :func:`gradehouse.plans.summaries.update_summaries` runs, and the
    change feed and published tables until :func:`gradehouse.plans.announce.announce` runs.
    """
    valid_grades = filter_valid_rows(
        weigh_grades(enrolments, warehouse.read(GRADES)), admission.grade_rules()
    )
    tasks = [
        lambda: _load_terms(warehouse, enrolments),
        lambda: merges.merge_courses(warehouse, enrolments),
        lambda: merges.infer_students(warehouse, valid_grades),
    ]
    term_predicate, *_ = run_in_parallel(warehouse.spark, tasks)
    fact_rows = prepare_fact_rows(
        warehouse, repartition_if_small(enrolments, splits_per_core=0.5)
    )
    rejects = _find_fact_violations(warehouse, prepare_fact_rows(warehouse, enrolments))
    tasks = [
        lambda: merges.merge_facts(warehouse, fact_rows, LoadScope(term_predicate)),
        lambda: merges.quarantine(
            warehouse, rejects, _long_student_number_warnings(valid_grades)
        ),
    ]
    with enable_bucketed_joins(warehouse, fact_rows):
        return run_in_parallel(warehouse.spark, tasks)[0]


def load_snapshots(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Load course rows without headers as snapshots, skipping facts. Returns the upserted rows."""
    with Staging(warehouse.spark) as stage:
        measures = stage(term_measures(enrolments, warehouse.read(GRADES)))
        tasks = [
            lambda: _load_terms(warehouse, measures),
            lambda: merges.infer_students(warehouse, measures),
            lambda: merges.quarantine(
                warehouse, _long_student_number_warnings(measures)
            ),
        ]
        term_predicate, *_ = run_in_parallel(warehouse.spark, tasks)
        with enable_bucketed_joins(warehouse, measures):
            upserted = merges.merge_snapshots(
                warehouse, measures, LoadScope(term_predicate)
            )
    announce(warehouse)
    return upserted


def prepare_fact_rows(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Prepare course rows for the fact merge. Courses must be merged first."""
    return clear_known_course_names(
        enrolments, warehouse.read(COURSES), warehouse.read(COURSE_ORIGINS)
    )


def load_dimensions(warehouse: Warehouse, batch: Batch) -> LoadScope:
    """Merge a batch's students, courses and terms. Returns the scope for the remaining steps."""

    def load_students() -> tuple[DataFrame, Prefilter]:
        students = merges.merge_students(warehouse, batch.headers, batch.document_count)
        return students, build_prefilter(
            students, STUDENTS.id_column, batch.document_count
        )

    tasks = [
        lambda: _load_terms(warehouse, batch.enrolments),
        load_students,
        lambda: merges.merge_courses(warehouse, batch.enrolments),
    ]
    term_predicate, student_scope, _ = run_in_parallel(warehouse.spark, tasks)
    return LoadScope(term_predicate, *student_scope)


def load_validated(warehouse: Warehouse, batch: Batch) -> LoadCounts:
    """Load a batch into all eight tables, log its documents and publish the changes."""
    scope = load_dimensions(warehouse, batch)
    fact_rows = prepare_fact_rows(warehouse, batch.enrolments)

    def write_facts_and_summaries() -> None:
        merges.merge_facts(warehouse, fact_rows, scope, batch.census)
        update_summaries(warehouse)

    def write_snapshots() -> None:
        merges.measure_and_merge_snapshots(
            warehouse, batch.enrolments, scope, batch.census
        )

    def write_rejects() -> None:
        row_rejects = _find_fact_violations(
            warehouse, prepare_fact_rows(warehouse, batch.suspects)
        )
        merges.quarantine(warehouse, batch.document_rejects, row_rejects)

    with enable_bucketed_joins(warehouse, fact_rows):
        run_in_parallel(
            warehouse.spark, [write_facts_and_summaries, write_snapshots, write_rejects]
        )
    # Write the load log after the tables, so that a logged document is always fully loaded.
    counts, max_batch_id = write_outcomes(batch.outcomes, warehouse[LOAD_LOG].upsert)
    announce(warehouse, max_batch_id)
    return counts


def last_batch_id(warehouse: Warehouse) -> int | None:
    """Return the highest batch id in the load log, or ``None`` if there is none."""
    if not warehouse[LOAD_LOG].exists():
        return None
    return warehouse.read(LOAD_LOG).agg(F.max("batch_id")).first()[0]


def _load_terms(warehouse: Warehouse, df: DataFrame) -> Column:
    """Merge the terms in ``df``. Returns a partition pruning predicate for those terms."""
    incoming_terms = df.select(*TERM_KEY).distinct()
    # Collecting the terms once scans the input only once, and on most days avoids a write.
    keyed_terms = attach_surrogate_keys(
        incoming_terms, {TERMS: warehouse.read(TERMS)}, "left"
    )
    if (
        len(collected_terms := keyed_terms.take(MAX_LISTED_VALUES + 1))
        <= MAX_LISTED_VALUES
    ):
        if None not in (term_ids := [term.id_waktu for term in collected_terms]):
            return col("id_waktu").isin(term_ids)
        incoming_terms = create_small_df(
            warehouse.spark, collected_terms, TERM_KEY
        ).coalesce(1)
    merges.merge_terms(warehouse, incoming_terms)
    return build_pruning_predicate(
        warehouse.read(TERMS).join(incoming_terms, TERM_KEY), "id_waktu"
    )


def _find_fact_violations(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    return violations(
        weigh_grades(enrolments, warehouse.read(GRADES)), admission.fact_rules(), ROW
    )


def _long_student_number_warnings(df: DataFrame) -> DataFrame:
    """Return a warning per document whose student is loaded despite an over-long ``nrp``."""
    return violations(
        df.drop("row_seq"),
        {"nrp_too_long": exceeds_max_length(STUDENTS, "nrp")},
        WARNING,
    )
