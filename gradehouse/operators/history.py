"""A skew-resistant ``lag`` that finds the previous row per key for histories of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

_BOUNDARIES_PER_PARTITION = 4
_MAX_BOUNDARIES = 2048


def with_previous_row(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add ``previous``, the preceding row for the same key, or null.

    A plain ``lag`` would sort a key's whole history in one task. Instead, a bounded number of
    boundary rows, sampled by hash, split the histories into ranges, so longer ones are split more.
    A boundary is the last row of its range, and therefore precedes the next range's first row.
    """
    df = df.distinct()
    row = struct(
        *order_by, *(name for name in df.columns if name not in (*key, *order_by))
    )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_boundaries = min(_BOUNDARIES_PER_PARTITION * num_partitions, _MAX_BOUNDARIES)
    sampled = df.orderBy(xxhash64(*key, *order_by)).limit(num_boundaries)
    boundaries = sampled.groupBy(*key).agg(sort_array(collect_list(row)).alias("cuts"))

    window = Window.partitionBy(*key, *(f"cut.{name}" for name in order_by)).orderBy(
        *order_by
    )
    return (
        df.join(broadcast(boundaries), list(key), "left")
        .withColumn("cut", _find_last_below(col("cuts"), row, num_boundaries))
        .select(*df.columns, coalesce(lag(row).over(window), "cut").alias("previous"))
    )


def _find_last_below(values: Column, limit: Column, max_size: int) -> Column:
    """Binary search a sorted array for the last element below ``limit``, or null if none is."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step) < limit, index + step).otherwise(index)

    steps = lit([2**power for power in reversed(range(max_size.bit_length()))])
    return get(values, aggregate(steps, lit(-1), advance))
