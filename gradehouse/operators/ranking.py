"""Compute global ranks without shuffling the whole table to a single partition.

A rank depends only on the number of rows with a better value. Rows are therefore counted per
value, and a cumulative sum of those counts is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    rank,
    shiftright,
)
from pyspark.sql.types import DecimalType, IntegerType

from gradehouse.runtime import materialize

# A decimal of up to this precision has fewer than 20,000 distinct values at any table size.
_BROADCAST_DIGITS = 4


def rank_small_dimension(
    df: DataFrame, rank_by: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Rank like :func:`rank_rows`, descending, for inputs with one row per term or course.

    These stay small regardless of the fact count, so one task ranks them without materializing.
    """
    rank_no = rank().over(Window.orderBy(desc(rank_by))).cast("bigint")
    return df.withColumn("rank_no", rank_no).orderBy("rank_no", *tiebreakers)


def rank_rows(
    df: DataFrame,
    rank_by: str,
    tiebreakers: Sequence[str],
    *,
    descending: bool = True,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``rank_no``, 1 plus the number of better rows, and sort by it and ``tiebreakers``.

    Null is the lowest value. Sorting on ``tiebreakers`` as well lets Spark split a skewed value
    across partitions.

    ``rank_by`` is any 32-bit integer column, or a measure with low enough cardinality for one task
    at any table size: a rounded mean or percentage has at most a few million values, and n facts
    can produce only about sqrt(2n) distinct counts. Unless the measure is a low-precision decimal,
    the rank lookup is materialized, using ``stage`` if provided.
    """
    data_type = df.schema[rank_by].dataType
    sort_order = desc if descending else asc
    counts = df.groupBy(col(rank_by).alias("value")).count()
    if isinstance(data_type, IntegerType):
        rank_lookup = _count_preceding_by_bucket(counts, sort_order)
    else:
        rank_lookup = counts.select(
            "value",
            _sum_preceding_counts(Window.orderBy(sort_order("value"))).alias("ahead"),
        )

    # Without a known lookup size, Spark might shuffle all rows to the lookup's single partition.
    can_broadcast = (
        isinstance(data_type, DecimalType) and data_type.precision <= _BROADCAST_DIGITS
    )
    if can_broadcast:
        rank_lookup = broadcast(rank_lookup)
    else:
        rank_lookup = stage(rank_lookup) if stage else materialize(rank_lookup, "ranks")
    ranked = df.join(rank_lookup, col(rank_by).eqNullSafe(col("value")))
    rank_no = (col("ahead") + 1).alias("rank_no")
    return ranked.select(*df.columns, rank_no).orderBy("rank_no", *tiebreakers)


def _count_preceding_by_bucket(
    counts: DataFrame, sort_order: Callable[[str], Column]
) -> DataFrame:
    """Compute prefix sums within at most 65,536 buckets of 65,536 values, then across buckets."""
    bucketed = counts.withColumn(
        "band", coalesce(shiftright("value", 16), lit(-(2**16)))
    )
    bucket_counts = bucketed.groupBy("band").agg(F.sum("count").alias("count"))
    offsets = bucket_counts.select(
        "band",
        _sum_preceding_counts(Window.orderBy(sort_order("band"))).alias("offset"),
    )
    preceding_count = col("offset") + _sum_preceding_counts(
        Window.partitionBy("band").orderBy(sort_order("value"))
    )
    return bucketed.join(broadcast(offsets), "band").select(
        "value", preceding_count.alias("ahead")
    )


def _sum_preceding_counts(window: WindowSpec) -> Column:
    """Sum ``count`` over the preceding rows of a window, excluding the current row."""
    return F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "count"
    )
