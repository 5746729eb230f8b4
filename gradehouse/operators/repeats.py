"""Compute deduplicated counts and sums without shuffling individual rows.

A row is identified by its position in its document, and duplicates are exact copies. Each block of
64 positions uses one 64-bit bitmap per bit of each measure, and a row ORs in its bits at its own
offset. OR is idempotent, so duplicates have no effect; the sum is the weighted count of set bits.
This is a bit-sliced sum (O'Neil and Quass, 1997). Unlike ``distinct``, it combines different rows
map-side, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
)


def sum_deduplicated(
    df: DataFrame, key: Sequence[str], position_col: str, measures: Mapping[str, int]
) -> DataFrame:
    """Return ``row_count`` and the sum of each measure per key, deduplicated by position.

    ``measures`` maps each non-null integer column to its typical bit width. Wider and negative
    values are still summed exactly, but benefit less from map-side aggregation.
    """
    return merge_partial_sums(
        partial_sums_deduplicated(df, key, position_col, measures), key, measures
    )


def partial_sums_deduplicated(
    df: DataFrame, key: Sequence[str], position_col: str, measures: Mapping[str, int]
) -> DataFrame:
    """Return partial sums for :func:`sum_deduplicated` per key and ``part``. Supports streaming."""

    def build_popcount_sql(bit: str) -> str:
        return f"bit_count(bit_or(shiftleft({bit}, {position_col} & 63)))"

    def build_sum_sql(name: str, width: int) -> str:
        low_bit_terms = (
            f"{2**bit_index}L * {build_popcount_sql(f'shiftright({name}, {bit_index}) & 1L')}"
            for bit_index in range(width)
        )
        return " + ".join(
            [*low_bit_terms, f"{2**width}L * {name}_high * {build_popcount_sql('1L')}"]
        )

    group_columns = {
        "block": shiftright(position_col, 6),
        **{f"{name}_high": shiftright(name, width) for name, width in measures.items()},
    }
    sums = [
        expr(build_sum_sql(name, width)).alias(name) for name, width in measures.items()
    ]
    return (
        df.withColumns(group_columns)
        .groupBy(*key, *group_columns)
        .agg(expr(build_popcount_sql("1L")).alias("row_count"), *sums)
        .select(
            *key, concat_ws("/", *group_columns).alias("part"), "row_count", *measures
        )
    )


def merge_partial_sums(
    partial_sums: DataFrame, key: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Aggregate the output of :func:`partial_sums_deduplicated` into totals per key."""
    return partial_sums.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in ("row_count", *measures))
    )


def deduplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Return ``df.distinct()``, optimized for inputs where many rows differ only in position.

    Such rows are shuffled as a single row with a bitmap of their positions.
    """
    group_columns = [name for name in df.columns if name != position_col]
    bitmaps = df.groupBy(
        *group_columns, shiftright(position_col, 6).alias("block")
    ).agg(expr(f"bit_or(shiftleft(1L, {position_col} & 63))").alias("slots"))
    exploded = bitmaps.withColumn("slot", explode(sequence(lit(0), lit(63))))
    set_bits = exploded.filter("(shiftright(slots, slot) & 1) = 1")
    return set_bits.withColumn(position_col, col("block") * 64 + col("slot")).select(
        *df.columns
    )
