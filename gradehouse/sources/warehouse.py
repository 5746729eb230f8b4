"""Warehouse storage: the star schema and its metadata tables under one root directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradehouse.runtime import run_in_parallel
from gradehouse.schema import (
    FACTS,
    GRADE_SCALE,
    GRADES,
    STAR_TABLES,
    STUDENT_FACTS,
    Table,
)
from gradehouse.sources.tables import create_small_df
from gradehouse.sources.versioned import VersionedTable

FACTS_PER_BUCKET = 20_000_000


class Warehouse:
    """A handle to the warehouse at ``root``. It caches only immutable state."""

    def __init__(self, spark: SparkSession, root: str, *, folding: bool = False):
        self.spark = spark
        self.root = str(root)
        self._folding = folding
        self._tables: dict[Table, VersionedTable] = {}

    def __getitem__(self, table: Table) -> VersionedTable:
        versioned_table = VersionedTable(
            self.spark, self.root, table, folding=self._folding
        )
        return self._tables.setdefault(table, versioned_table)

    def folding(self) -> Warehouse:
        """Return a handle whose tables automatically compact small commits as they accumulate."""
        return Warehouse(self.spark, self.root, folding=True)

    def read(self, table: Table) -> DataFrame:
        return self[table].read()


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create any of the eight tables that are missing, and seed the grade scale if it is empty.

    This is idempotent: existing rows are preserved, including a customized grade scale.
    """
    warehouse = Warehouse(spark, root)
    run_in_parallel(spark, (warehouse[table].create for table in STAR_TABLES))
    if warehouse[GRADES].is_empty():
        warehouse[GRADES].append(default_grade_scale(spark))
    return warehouse


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root``, raising ``FileNotFoundError`` if any table is missing."""
    warehouse = Warehouse(spark, root)
    if missing := [
        table.name for table in STAR_TABLES if not warehouse[table].exists()
    ]:
        raise FileNotFoundError(
            f"No warehouse at {root}: it lacks {', '.join(missing)}"
        )
    return warehouse


def bucket_by_student(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Bucket the fact and snapshot tables by student. Later writes preserve the bucketing.

    A load of any size then shuffles only its incoming rows. Each bucket is joined by one task, so
    the default is one bucket per ``FACTS_PER_BUCKET`` facts, and at least one per core.
    """
    num_cores = warehouse.spark.sparkContext.defaultParallelism
    buckets = buckets or max(
        num_cores, warehouse.read(FACTS).count() // FACTS_PER_BUCKET
    )
    run_in_parallel(
        warehouse.spark, (partial(warehouse[t].compact, buckets) for t in STUDENT_FACTS)
    )


def default_grade_scale(spark: SparkSession) -> DataFrame:
    """Return the standard letter grades and their weights, from highest to lowest."""
    return create_small_df(
        spark, list(GRADE_SCALE.items()), ["huruf_nilai", "bobot_nilai"]
    ).coalesce(1)
