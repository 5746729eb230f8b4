"""Read and write relational database tables over parallel JDBC connections."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from gradehouse.runtime import is_local
from gradehouse.schema import Table

_SETTINGS_PREFIX = "spark.gradehouse.jdbc."
_FETCH_SIZE = 10_000
_SPARK_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection ``properties`` such as ``user`` and ``password``.

    ``connections`` is the maximum number of concurrent connections per table. ``table_names`` maps
    warehouse table names to their names in the database, where they differ.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """The database that ``spark.gradehouse.jdbc.url`` names, if it is set.

        Under the same prefix, ``connections`` limits the connections, ``table.<name>`` renames a
        table, and every other setting is a connection property.
        """
        settings = {
            name.removeprefix(_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        connections = int(settings.pop("connections", cls.connections))
        table_settings = [name for name in settings if name.startswith("table.")]
        table_names = {
            name.removeprefix("table."): settings.pop(name) for name in table_settings
        }
        return cls(url, settings, connections, table_names) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database for local testing, visible only to its own process."""
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_SETTINGS_PREFIX}url to a database that all executors reach."
            )
        # Derby would otherwise leave a log file in the working directory.
        log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark.sparkContext.setSystemProperty(*log_property)
        return cls(
            f"jdbc:derby:memory:trial{uuid.uuid4().hex};create=true", connections=1
        )

    def name_of(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def column_widths(self, spark: SparkSession, table: Table) -> dict[str, int] | None:
        """Return each column's length or precision, or ``None`` if the table does not exist."""
        name = self.name_of(table)
        with closing(self._connect(spark)) as connection:
            jdbc_utils = getattr(spark._jvm, f"{_SPARK_JDBC_PACKAGE}.JdbcUtils")
            if not jdbc_utils.tableExists(connection, self._options(spark, name)):
                return None
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {name} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i).lower(): metadata.getPrecision(i)
                for i in indexes
            }

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows, sorted by id within partitions. A missing table is created without keys."""
        splits = [table.conform(df)]
        # Spark binds a null string as a CLOB, which some databases reject for a VARCHAR column.
        for name in table.optional:
            if table.columns[name] == "string":
                null_splits = [
                    split_df.filter(isnull(name)).drop(name) for split_df in splits
                ]
                splits = [
                    *(split_df.dropna(subset=name) for split_df in splits),
                    *null_splits,
                ]
        for split_df in splits:
            partitioned_df = split_df.repartition(self.connections, table.id_column)
            writer = partitioned_df.sortWithinPartitions(table.id_column).write
            properties = {"batchsize": str(_FETCH_SIZE), **self.properties}
            writer.jdbc(self.url, self.name_of(table), "append", properties)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the whole table in parallel, with one id range per connection."""
        name = self.name_of(table)
        quoted_id = self.quoted(spark, table.id_column)
        properties = {"fetchsize": str(_FETCH_SIZE), **self.properties}
        bounds_df = self.select(
            spark, table, f"MIN({quoted_id}) AS lowest, MAX({quoted_id}) AS highest"
        )
        lower_bound, upper_bound = bounds_df.fillna(0).first()
        partitioning = table.id_column, lower_bound, upper_bound, self.connections
        return table.conform(
            spark.read.jdbc(self.url, name, *partitioning, properties=properties)
        )

    def select(self, spark: SparkSession, table: Table, columns: str) -> DataFrame:
        """Push a ``SELECT`` down to the database. Intended for small results."""
        query = f"(SELECT {columns} FROM {self.name_of(table)}) chosen"
        return spark.read.jdbc(self.url, query, properties=dict(self.properties))

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _options(self, spark: SparkSession, table_name: str):
        settings = {**self.properties, "url": self.url, "dbtable": table_name}
        to_scala_map = getattr(
            spark._jvm, "org.apache.spark.api.python.PythonUtils"
        ).toScalaMap
        return getattr(spark._jvm, f"{_SPARK_JDBC_PACKAGE}.JdbcOptionsInWrite")(
            to_scala_map(settings)
        )

    def _connect(self, spark: SparkSession):
        """Connect through Spark's connection factory, so that the same JDBC drivers are found."""
        return (
            self._dialect(spark)
            .createConnectionFactory(self._options(spark, "any"))
            .apply(-1)
        )
