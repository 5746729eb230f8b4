"""Physical layout of Parquet tables, chosen to minimise scans and shuffles in later jobs.

* Partitioning on ``partition_by`` lets a load prune the terms that it does not touch.
* Bloom filters on ``lookup_by`` let lookups skip row groups that have no matching values.
  Min/max statistics can't do that for an IN list, whose range covers nearly every row group.
* Optional bucketing by student lets joins avoid shuffling the stored rows.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod

from gradehouse.functions.records import generate_surrogate_id
from gradehouse.runtime import observe_metrics
from gradehouse.schema import Table

# Catalog database for the external tables that Spark uses to read and write warehouse files.
FILES_DATABASE = "gradehouse_files"

# A lookup probes each Bloom filter with up to 1,000 values, so false positives must be very rare.
LOOKUP_GROUP_ROWS = 200_000
_FALSE_ALARMS = 1e-5

# Loads are skewed towards the latest terms. Each term is salted into this many partitions, and
# AQE then coalesces the small ones and splits the large ones.
_SALTS = 16


class WriteStats(NamedTuple):
    """Metrics observed during a write. ``wide`` lists the columns that overflowed their type."""

    rows: int
    highest_id: int
    wide: list[str]


def write_files(
    rows: DataFrame,
    table: Table,
    folder: str,
    id_offset: int | None,
    buckets: int | None,
) -> WriteStats:
    """Write ``rows`` to a new folder in one job, generating missing ids above ``id_offset``."""
    rows = _repartition_and_sort(rows, table, buckets)
    id_column = table.id_column
    if id_offset is not None:
        # Generate ids after the last shuffle, so a recomputed task can't duplicate another's ids.
        existing_id = col(id_column) if id_column in rows.columns else lit(None)
        rows = rows.withColumn(
            id_column, coalesce(existing_id, generate_surrogate_id(id_offset))
        )
    overflow_counts = {name: count(f"{name}_full") for name in table.full_types}
    output_df, observation = observe_metrics(
        table.as_stored(rows),
        rows=count("*"),
        highest=F.max(id_column or lit(0)),
        **overflow_counts,
    )
    writer = output_df.write.options(**_lookup_options(table))
    if buckets:
        _write_bucketed(rows.sparkSession, writer, table, folder, buckets)
    else:
        writer.parquet(folder, partitionBy=table.partition_by)
    metrics = observation.get
    wide_cols = [name for name in overflow_counts if metrics[name]]
    return WriteStats(metrics["rows"], metrics["highest"] or 0, wide_cols)


def ensure_files_database(spark: SparkSession) -> str:
    """Create ``FILES_DATABASE`` if it does not exist and return its name."""
    if not spark.catalog.databaseExists(FILES_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE}")
    return FILES_DATABASE


def _repartition_and_sort(
    rows: DataFrame, table: Table, buckets: int | None
) -> DataFrame:
    """Colocate each file's rows in balanced tasks and sort by key, as the table layout requires."""
    partition_col, key = table.partition_by, table.key
    if buckets:
        return rows.repartition(buckets, table.bucket_by)
    if not partition_col:
        return rows.sortWithinPartitions(*key) if table.lookup_by else rows
    salted_df = rows.withColumn("salt", pmod(F.hash(*key), lit(_SALTS)))
    return salted_df.hint("rebalance", partition_col, "salt").sortWithinPartitions(
        partition_col, *key
    )


def _lookup_options(table: Table) -> dict[str, object]:
    if not table.lookup_by:
        return {}
    return {
        "parquet.block.row.count.limit": LOOKUP_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{table.lookup_by}": True,
        f"parquet.bloom.filter.fpp#{table.lookup_by}": _FALSE_ALARMS,
        # Size each Bloom filter to its number of distinct values.
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def _write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    table: Table,
    folder: str,
    buckets: int,
) -> None:
    """Write bucketed files through a temporary external table.

    Spark supports bucketed writes only to catalog tables. Dropping an external one keeps its files.
    """
    name = f"{ensure_files_database(spark)}.writing_{uuid.uuid4().hex}"
    sort_cols = [column for column in table.key if column != table.partition_by]
    writer = writer.bucketBy(buckets, table.bucket_by).sortBy(*sort_cols)
    try:
        writer.saveAsTable(name, "parquet", partitionBy=table.partition_by, path=folder)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
