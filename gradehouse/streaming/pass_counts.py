"""Pass and fail counts per course and term, from an out-of-order stream of course rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gradehouse.operators.admission import course_name_rules, filter_valid_rows
from gradehouse.operators.summaries import (
    PASS_COUNT_MEASURES,
    pass_fail_counts,
    aggregate_counts,
)
from gradehouse.operators.winners import first_per_key
from gradehouse.plans.scope import build_pruning_predicate, apply_prefilter
from gradehouse.runtime import Staging
from gradehouse.schema import ENROLMENTS, ROW_KEY, TERM_KEY, Table
from gradehouse.sources.versioned import UPSERT
from gradehouse.sources.warehouse import Warehouse
from gradehouse.streaming.runner import start

_COURSE_TERM_KEY = ["kode_mk", *TERM_KEY]
_ATTEMPT_KEY = ["nrp", *_COURSE_TERM_KEY]
_GRADE_COLUMNS = [*_ATTEMPT_KEY, *ROW_KEY, "huruf_nilai"]

FIRST_GRADES = Table(
    "first_grades",
    {
        **{name: ENROLMENTS.columns[name] for name in _GRADE_COLUMNS},
        "replaced_letter": "string",
    },
    key=_ATTEMPT_KEY,
    optional=("replaced_letter",),
    partition_by="tahun",
)

CURRENT_PASS_COUNTS = Table(
    "current_pass_counts",
    {
        **{name: ENROLMENTS.columns[name] for name in _COURSE_TERM_KEY},
        **dict.fromkeys(PASS_COUNT_MEASURES, "bigint"),
    },
    key=_COURSE_TERM_KEY,
)


def track_pass_counts(
    enrolments: DataFrame,
    grades: DataFrame,
    tables: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``current_pass_counts``, counting each student once per course and term.

    Deduplication keeps the first grade in load order, so a late-arriving row can turn a pass into
    a failure. This requires state for every counted grade, which is as large as the fact table.
    The state is kept in the ``first_grades`` table, because a state store can't be repartitioned
    as it grows.
    """
    valid_name_df = filter_valid_rows(enrolments, course_name_rules()).select(
        *_GRADE_COLUMNS
    )
    valid_df = valid_name_df.join(
        grades.select("huruf_nilai"), "huruf_nilai", "left_semi"
    )
    return start(valid_df, partial(fold_grades, tables.folding()), checkpoint, interval)


def fold_grades(tables: Warehouse, usable: DataFrame) -> None:
    """Upsert a micro-batch of valid rows into ``first_grades`` and update the pass counts."""
    with Staging(tables.spark) as stage:
        deduped_df = stage(first_per_key(usable, _ATTEMPT_KEY, ROW_KEY))
        stored_df = tables.read(FIRST_GRADES).filter(
            build_pruning_predicate(deduped_df, "tahun")
        )
        load_order = struct(*ROW_KEY)
        old_grade = col("huruf_nilai").alias("replaced_letter")
        stored_df = apply_prefilter(stored_df, deduped_df, "nrp", deduped_df.count())
        existing_df = stored_df.select(
            *_ATTEMPT_KEY, load_order.alias("known"), old_grade
        )
        joined_df = deduped_df.join(existing_df, _ATTEMPT_KEY, "left")
        tables[FIRST_GRADES].upsert(
            joined_df.filter(isnull("known") | (load_order < col("known")))
        )
    _update_counts(tables)


def _update_counts(tables: Warehouse) -> None:
    """Apply new ``first_grades`` commits to the pass counts.

    The counts table records the last source version it processed, so no commit is applied twice.
    """
    grades = tables[FIRST_GRADES]
    counts = tables[CURRENT_PASS_COUNTS]
    version = grades.version()
    group_cols = [*_COURSE_TERM_KEY, "huruf_nilai"]
    changes = grades.written_since(counts.source_version(), UPSERT)
    if changes is None:
        deltas = aggregate_counts(grades.read(), group_cols)
        previous = None
    else:
        additions = changes.select(*group_cols, lit(1).alias("facts"))
        retractions = changes.select(*_COURSE_TERM_KEY, "replaced_letter", lit(-1))
        deltas = aggregate_counts(
            additions.union(retractions.dropna(subset="replaced_letter")), group_cols
        )
        previous = counts.read().join(
            deltas.select(*_COURSE_TERM_KEY), _COURSE_TERM_KEY, "left_semi"
        )
    counts.upsert(
        pass_fail_counts(deltas, previous, _COURSE_TERM_KEY), source_version=version
    )
