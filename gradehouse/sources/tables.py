"""Read plain Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType, StructField

from gradehouse import storage
from gradehouse.schema import FACTS, Table

_CLIENT_TYPE_CASTS = {DecimalType: "DOUBLE", IntegerType: "BIGINT"}


def table_location(data_dir: str, table: Table) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which is a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_parquet(
    spark: SparkSession, location: str, table: Table, wide_cols: Collection[str] = ()
) -> DataFrame:
    """Read a table, widening ``wide_cols``, which by default are inferred from the file schema."""
    escaped_path = storage.escape_glob(location)
    if table.full_types and not wide_cols:
        file_cols = spark.read.parquet(escaped_path).columns
        wide_cols = [name for name in table.full_types if f"{name}_full" in file_cols]
    df = spark.read.schema(table.ddl_with(wide_cols)).parquet(escaped_path)
    return table.in_full(df, wide_cols) if wide_cols else df


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory."""
    # Nothing filters on the facts' points, so always widening is cheaper than reading a footer.
    wide_cols = FACTS.full_types if table is FACTS else ()
    return read_parquet(spark, table_location(data_dir, table), table, wide_cols)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it starts no Python worker."""
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def cast_to_client_types(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and integers to bigints for client compatibility."""

    def to_select_expr(field: StructField) -> str:
        dtype = _CLIENT_TYPE_CASTS.get(type(field.dataType))
        return (
            f"CAST(`{field.name}` AS {dtype}) AS `{field.name}`"
            if dtype
            else f"`{field.name}`"
        )

    return df.selectExpr(*map(to_select_expr, df.schema))
