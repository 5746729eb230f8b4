"""Restrict warehouse reads to the rows that an incoming batch can affect.

A daily batch is tiny compared with the warehouse. Prefiltering the stored side lets a load prune
the other terms' partitions and shuffle only the rows of the batch's students. Prefilters never
change a result, so each one is skipped when the batch exceeds its size threshold. Large batches
still avoid shuffling the stored rows if the table is bucketed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from gradehouse.runtime import setting
from gradehouse.schema import STUDENT_FACTS, STUDENTS, TERMS, Table
from gradehouse.sources.catalog import read_bucketed_keys
from gradehouse.sources.warehouse import Warehouse

MAX_LISTED_VALUES = 1000
MAX_BROADCAST_KEYS = 1_000_000

Prefilter = Callable[[DataFrame], DataFrame]


def _no_filter(stored: DataFrame) -> DataFrame:
    return stored


@dataclass(frozen=True)
class LoadScope:
    """A batch's ``id_waktu`` predicate, student dimension rows and prefilter for those students."""

    terms: Column | None = None
    students: DataFrame | None = None
    of_students: Prefilter = _no_filter

    def read(self, warehouse: Warehouse, table: Table) -> DataFrame:
        """Read a superset of the table's in-scope rows. Facts may have only id and key columns."""
        if table is STUDENTS and self.students is not None:
            return self.students
        stored = warehouse[table]
        df = (
            read_bucketed_keys(stored)
            if table.bucket_by and stored.buckets()
            else stored.read()
        )
        if TERMS in table.parents and self.terms is not None:
            df = df.filter(self.terms)
        return self.of_students(df) if STUDENTS in table.parents else df


EVERYTHING = LoadScope()


def enable_bucketed_joins(
    warehouse: Warehouse, batch_df: DataFrame
) -> AbstractContextManager:
    """Return a context manager that lets joins on composite keys use the student bucketing."""
    if not any(warehouse[table].buckets() for table in STUDENT_FACTS):
        return nullcontext()
    return setting(
        batch_df.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def build_pruning_predicate(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches at least the batch's values of ``column``."""
    values = batch_df.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    if len(values) > MAX_LISTED_VALUES:
        return lit(True)
    return col(column).isin([value for (value,) in values])


def build_prefilter(batch_df: DataFrame, column: str, row_count: int) -> Prefilter:
    """Build a filter that keeps at least the rows whose ``column`` value occurs in the batch.

    ``row_count`` is an upper bound on the number of rows in ``batch_df``.
    """
    if row_count > MAX_BROADCAST_KEYS:
        return _no_filter
    if row_count <= MAX_LISTED_VALUES:
        # An IN list is pushed down to the scan, where Bloom filters skip non-matching row groups.
        predicate = col(column).isin(
            {value for (value,) in batch_df.select(column).collect()}
        )
        return lambda stored: stored.filter(predicate)
    # Hashes have a fixed size regardless of key length, and a collision only keeps an extra row.
    hashes = broadcast(batch_df.select(xxhash64(column).alias("delivered")))
    return lambda stored: stored.join(
        hashes, xxhash64(column) == col("delivered"), "left_semi"
    )


def apply_prefilter(
    stored: DataFrame, batch_df: DataFrame, column: str, row_count: int
) -> DataFrame:
    """Filter ``stored`` with the prefilter from :func:`build_prefilter`."""
    return build_prefilter(batch_df, column, row_count)(stored)
