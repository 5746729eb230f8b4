"""Track document completeness when headers and course rows arrive on separate streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, some, when
from pyspark.sql.streaming import StreamingQuery

from gradehouse.functions.numbers import sum_where
from gradehouse.operators.repeats import partial_sums_deduplicated
from gradehouse.schema import DOCUMENT_KEY, FILE_COLUMNS, Table
from gradehouse.sources.warehouse import Warehouse
from gradehouse.streaming.runner import start

DOCUMENT_PARTS = Table(
    "document_parts",
    {
        **FILE_COLUMNS,
        "nrp": "string",
        "is_header": "boolean",
        "part": "string",
        "row_count": "bigint",
        "sks_mk": "bigint",
    },
    key=[*DOCUMENT_KEY, "is_header", "part"],
)


def track_documents(
    headers: DataFrame,
    enrolments: DataFrame,
    tables: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert partial aggregates of each document's received rows into ``document_parts``.

    A stream-stream join would keep every row in state indefinitely, since either side can be
    arbitrarily late. A single aggregation over the union of both streams needs only five 64-bit
    words per 64 rows, and duplicate rows leave that state unchanged.
    """
    header_defaults = lit(0).alias("row_seq"), lit(0).alias("sks_mk")
    events = headers.select(
        *DOCUMENT_KEY, *header_defaults, lit(True).alias("is_header")
    ).unionByName(
        enrolments.select(
            *DOCUMENT_KEY, "row_seq", "sks_mk", lit(False).alias("is_header")
        )
    )
    parts = partial_sums_deduplicated(
        events, [*DOCUMENT_KEY, "is_header"], "row_seq", {"sks_mk": 4}
    )
    return start(parts, tables.folding()[DOCUMENT_PARTS].upsert, checkpoint, interval)


def document_completeness(tables: Warehouse) -> DataFrame:
    """Return each document's totals and status: ``complete``, ``header_only`` or ``rows_only``."""
    is_header = col("is_header")
    completeness = (
        when(every(is_header), "header_only")
        .when(some(is_header), "complete")
        .otherwise("rows_only")
    )
    by_document = tables.read(DOCUMENT_PARTS).groupBy(*DOCUMENT_KEY)
    return by_document.agg(
        completeness.alias("completeness"),
        sum_where(~is_header, col("row_count")).alias("course_rows"),
        F.sum("sks_mk").alias("credits"),
    )
