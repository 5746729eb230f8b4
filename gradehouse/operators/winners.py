"""Deduplicate to one row per key, selected by sort order.

These use aggregates rather than window functions: partial aggregation emits one candidate per key
from each task, so a skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest ``order_cols`` per key. Strings sort by code point."""
    return _select_one_per_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_cols`` per key. Strings sort by code point."""
    return _select_one_per_key(df, key_cols, order_cols, F.max)


def _select_one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*order_cols, *value_cols)).alias("winner")
    )
    return deduplicated.select(*key_cols, "winner.*")
