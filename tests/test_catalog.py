"""Test publishing the warehouse to the SQL catalog. All transcripts are synthetic."""

import uuid

import pytest
from pyspark.errors import AnalysisException
from gradehouse.schema import FACTS, STAR_TABLES
from gradehouse.sources.catalog import publish_warehouse, list_published_databases
from gradehouse.sources.warehouse import create_warehouse
from tests.support.builders import collect_row_set
from tests.support.transcripts import SARI_REISSUED
from tests.support.warehouses import collect_tables, copy_warehouse, load_texts


@pytest.fixture
def database():
    return f"grades_{uuid.uuid4().hex}"


def collect_catalog_tables(session, database):
    return {
        t.name: collect_row_set(session.sql(f"SELECT * FROM {database}.{t.name}"))
        for t in STAR_TABLES
    }


def test_published_tables_reflect_new_loads_in_other_sessions(
    spark, first_load, tmp_path, database
):
    warehouse = copy_warehouse(first_load, tmp_path)
    existing_session = spark.newSession()
    for _ in range(2):
        publish_warehouse(warehouse, database)
    assert collect_catalog_tables(existing_session, database) == collect_tables(
        first_load
    )

    load_texts(create_warehouse(spark, warehouse.root), 2, SARI_REISSUED)

    assert (
        collect_catalog_tables(existing_session, database)
        == collect_catalog_tables(spark.newSession(), database)
        == collect_tables(warehouse)
    )
    assert len(
        existing_session.catalog.listTables(database)
    ) == 8 and list_published_databases(warehouse) == [database]
    for table in STAR_TABLES:
        published_df = existing_session.table(f"{database}.{table.name}")
        assert published_df.dtypes == list(table.columns.items())
        assert all(
            warehouse[table].location in file for file in published_df.inputFiles()
        )


def test_publishes_empty_warehouse_and_does_not_overwrite_existing_tables(
    spark, tmp_path, database
):
    warehouse = create_warehouse(spark, tmp_path)
    publish_warehouse(warehouse, database)
    assert list(map(len, collect_catalog_tables(spark, database).values())) == [
        0,
        0,
        0,
        7,
        0,
        0,
        0,
        0,
    ]
    spark.sql(f"CREATE DATABASE {database}_taken")
    spark.sql(f"CREATE TABLE {database}_taken.dim_waktu (mine int) USING parquet")

    with pytest.raises(AnalysisException):
        publish_warehouse(warehouse, f"{database}_taken")
    with pytest.raises(ValueError, match="only letters"):
        publish_warehouse(warehouse, "../up")

    assert spark.table(f"{database}_taken.dim_waktu").columns == ["mine"]
    assert list_published_databases(warehouse) == [database]
