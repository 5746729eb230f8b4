"""Helpers for reading, comparing and copying test warehouses."""

import shutil

from gradehouse.plans.load import load_files
from gradehouse.schema import FILES, STAR_TABLES
from gradehouse.sources.warehouse import Warehouse
from tests.support.builders import file, make_df, collect_row_set

SARI_NRP = "900023000001"
BUDI_NRP = "900022000002"


def collect_tables(warehouse):
    return {table.name: collect_row_set(warehouse.read(table)) for table in STAR_TABLES}


def resolve_surrogate_keys(tables):
    """Replace each foreign key with its dimension row and drop the surrogate keys."""
    lookups, result = {}, {}
    for table in STAR_TABLES:
        columns = list(table.columns)[1:]
        lookups[table.id_column] = {
            row[0]: tuple(
                lookups.get(name, {}).get(v, v) for name, v in zip(columns, row[1:])
            )
            for row in tables[table.name]
        }
        result[table.name] = sorted(lookups[table.id_column].values())
    return result


def copy_warehouse(warehouse, target_dir):
    return Warehouse(
        warehouse.spark, shutil.copytree(warehouse.root, target_dir / "warehouse")
    )


def load_texts(warehouse, batch_id, *texts):
    """Load transcripts as a single batch, in the order given."""
    files = [file(f"{i}.pdf", text, batch_id) for i, text in enumerate(texts)]
    return load_files(warehouse, make_df(warehouse.spark, FILES, files).coalesce(1))
