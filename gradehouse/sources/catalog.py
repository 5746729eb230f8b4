"""Publish the warehouse to the Spark catalog so that any SQL session can query it by table name.

No data is copied. Each table's files are registered as an external table partitioned by commit,
and a view selects the current rows. Commits are immutable, so session caches never go stale and
each query reads a consistent snapshot. With a metastore-backed catalog, other applications can
query the views too. The catalog does not support locations with glob characters like ``[`` or ``*``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from gradehouse import storage
from gradehouse.runtime import run_in_parallel
from gradehouse.schema import DIMENSIONS, FACT_TABLES
from gradehouse.sources.layout import ensure_files_database
from gradehouse.sources.versioned import LINK, UPSERT, Commit, VersionedTable
from gradehouse.sources.warehouse import Warehouse


def publish_warehouse(warehouse: Warehouse, database: str) -> None:
    """Publish the eight star schema tables as views in ``database``, creating it if needed.

    The warehouse records the database name, and every later load refreshes the views on completion.
    Publishing is idempotent. Use one database per warehouse. If a table already has one of the
    view names, this fails rather than replacing it.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database's name has only letters, digits and _, unlike {database!r}"
        )
    _publish_views(warehouse, database)
    if database not in list_published_databases(warehouse):
        storage.create_text_file(
            warehouse.spark, f"{warehouse.root}/_shared/{database}"
        )


def list_published_databases(warehouse: Warehouse) -> list[str]:
    """List the databases that the warehouse is published to."""
    return storage.list_names(warehouse.spark, f"{warehouse.root}/_shared", "[!.]*")


def refresh_published_views(warehouse: Warehouse) -> None:
    """Update the views in every published database to the warehouse's current state."""
    for database in list_published_databases(warehouse):
        _publish_views(warehouse, database)


def read_bucketed_keys(stored: VersionedTable) -> DataFrame:
    """Read the surrogate and natural keys of a bucketed table, preserving its bucketing."""
    table = stored.table
    commits = stored.data_commits()
    df = stored.spark.table(_register_commit_partitions(stored, commits)).filter(
        _commit_filter_sql(commits)
    )
    keys_df = df.select(table.id_column, *table.key)
    # Upserts repeat a key with the same id in the same bucket, so deduplication needs no shuffle.
    return keys_df.distinct() if stored.has_upserts() else keys_df


def _publish_views(warehouse: Warehouse, database: str) -> None:
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for tables in (DIMENSIONS, FACT_TABLES):
        run_in_parallel(
            spark,
            (partial(_create_view, warehouse[table], database) for table in tables),
        )


def _create_view(stored: VersionedTable, database: str) -> None:
    view = f"`{database}`.{stored.table.name}"
    # Alter an existing view, because replacing it would briefly drop it.
    command = "ALTER" if stored.spark.catalog.tableExists(view) else "CREATE"
    stored.spark.sql(f"{command} VIEW {view} AS {_current_rows_sql(stored)}")


def _current_rows_sql(stored: VersionedTable) -> str:
    """Build the SQL equivalent of :meth:`VersionedTable.read` over catalog tables."""
    table = stored.table
    commits = stored.data_commits()
    file_commits = [commit for commit in commits if commit.kind != LINK]
    upserts = [commit for commit in commits if commit.kind == UPSERT]
    external_table = _register_commit_partitions(stored, file_commits)
    key = ", ".join(table.key)
    select_list = ", ".join(
        (
            name
            if dtype == table.columns[name]
            else f"coalesce({name}_full, {name}) AS {name}"
        )
        for name, dtype in stored.read().dtypes
    )
    base_sql = f"SELECT {select_list} FROM {external_table} WHERE {_commit_filter_sql(set(file_commits) - set(upserts))}"
    if target := stored.link_target():
        base_sql += f" UNION ALL SELECT {select_list} FROM {_create_external_table(stored, target, table.stored_ddl)}"
    if not upserts:
        return base_sql
    upsert_source = f"{external_table} WHERE {_commit_filter_sql(upserts)}"
    return f"""
        SELECT {", ".join(table.columns)}
        FROM ({base_sql}) ANTI JOIN (SELECT {key} FROM {upsert_source}) USING ({key})
        UNION ALL
        SELECT {select_list} FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY `commit` DESC) AS age
            FROM {upsert_source})
        WHERE age = 1"""


def _commit_filter_sql(commits: Iterable[Commit]) -> str:
    numbers = ", ".join(str(commit.number) for commit in sorted(commits))
    return f"`commit` IN ({numbers})" if numbers else "false"


def _register_commit_partitions(stored: VersionedTable, commits: list[Commit]) -> str:
    """Add any missing ``commits`` as partitions of an external table and return its name."""
    spark = stored.spark
    table = stored.table
    partition_col = stored.table.partition_by
    layout = (
        f"PARTITIONED BY (`commit`, {partition_col})"
        if partition_col
        else "PARTITIONED BY (`commit`)"
    )
    if buckets := stored.buckets():
        layout += f" CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS"
    name = _create_external_table(
        stored, stored.location, f"{table.stored_ddl}, `commit` int", layout
    )

    def list_partition_specs(commit: Commit) -> list[str]:
        commit_spec = f"`commit`={commit.number}"
        subfolders = (
            storage.list_names(spark, stored.folder(commit), f"{partition_col}=*")
            if partition_col
            else []
        )
        return (
            [f"{commit_spec}, {folder}" for folder in subfolders]
            if partition_col
            else [commit_spec]
        )

    if clauses := [
        f"PARTITION ({spec})"
        for commit in commits
        for spec in list_partition_specs(commit)
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    return name


def _create_external_table(
    stored: VersionedTable, location: str, columns: str, layout: str = ""
) -> str:
    """Create an external table if it does not exist and return its name.

    The name includes a hash of the definition, so an existing table is safe to reuse.
    """
    spark = stored.spark
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", storage.qualify_path(spark, location))
    definition = f"({columns}) USING parquet {layout} LOCATION '{escaped_path}'"
    digest = hashlib.sha256(definition.encode()).hexdigest()[:16]
    name = f"{ensure_files_database(spark)}.{stored.table.name}_{digest}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    return name
