"""Bootstrap a warehouse from the tables of an existing one."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradehouse.operators.dimensions import flag_orphans, has_orphans
from gradehouse.runtime import run_in_parallel
from gradehouse.schema import BASE_TABLES, Table
from gradehouse.sources.tables import read_table, table_location
from gradehouse.sources.warehouse import Warehouse, create_warehouse

log = logging.getLogger(__name__)

ORPHAN = "orphan"


def adopt_warehouse(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """Create a warehouse at ``root``, initialised from the six base tables in ``data_dir``."""
    adopt_tables(Warehouse(spark, root), data_dir, BASE_TABLES)
    return create_warehouse(spark, root)


def adopt_tables(warehouse: Warehouse, data_dir: str, tables: Sequence[Table]) -> None:
    """Link tables from ``data_dir`` into the warehouse without copying them.

    The source files are read in place and never modified, so they must be retained until a full
    compaction.
    """
    source_dfs = {
        table: read_table(warehouse.spark, data_dir, table) for table in tables
    }
    bootstrap_tables(
        warehouse,
        source_dfs,
        lambda table: warehouse[table].link(table_location(data_dir, table)),
    )


def bootstrap_tables(
    warehouse: Warehouse,
    source_dfs: Mapping[Table, DataFrame],
    import_table: Callable[[Table], object],
) -> None:
    """Initialise each missing warehouse table from its source, preserving surrogate keys.

    Rows whose foreign key matches no dimension row are quarantined in ``<table>_orphans``.
    Otherwise a new dimension member could be assigned that id and be joined to them.
    """

    def bootstrap_table(table: Table) -> None:
        parents = {
            parent: source_dfs[parent]
            for parent in table.parents
            if parent in source_dfs
        }
        if warehouse[table].exists():
            log.warning(
                "Keeping %s as it is, since the warehouse already has it", table.name
            )
        elif has_orphans(source_dfs[table], parents):
            log.warning(
                "Setting aside the rows of %s that lack a dimension row", table.name
            )
            flagged = flag_orphans(source_dfs[table], parents).withColumn(
                "reason", lit(ORPHAN)
            )
            warehouse[orphans_of(table)].replace(flagged.filter("is_orphan"))
            warehouse[table].replace(flagged.filter("NOT is_orphan"))
        else:
            import_table(table)

    run_in_parallel(
        warehouse.spark, (partial(bootstrap_table, table) for table in source_dfs)
    )


def orphans_of(table: Table) -> Table:
    """Return the quarantine table definition for ``table``'s orphans, with a ``reason`` column."""
    name = f"{table.name}_orphans"
    columns = {**table.columns, "reason": "string"}
    return replace(table, name=name, columns=columns, parents=(), partition_by=None)
