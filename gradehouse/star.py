"""A read-only snapshot of the eight star schema tables, for reports and analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collate

from gradehouse.operators.dimensions import attach_natural_keys
from gradehouse.operators.summaries import SUMMARY_BUILDERS, aggregate_counts
from gradehouse.schema import COURSES, FACTS, GRADES, STAR_TABLES, SUMMARIES, Table
from gradehouse.sources.tables import read_table
from gradehouse.sources.warehouse import Warehouse

_LABEL_COLUMNS = ("nama_mahasiswa", "status_mahasiswa", "nama_mk")


class Star:
    """DataFrames indexed by table, as in ``star[STUDENTS]``. Each is opened once, on first access.

    ``open_table`` may return ``None`` for a summary table, which is then derived from the facts, or
    from the pre-aggregated ``fact_counts`` if provided. ``stage`` materializes intermediate results
    for reports that do not need to outlive their job.
    """

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame | None],
        fact_counts: DataFrame | None = None,
        stage: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.stage = stage
        self._open_table = open_table
        self._tallies = fact_counts
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read the dimension, fact and snapshot tables from plain Parquet in ``data_dir``."""
        return cls(
            lambda table: (
                None if table in SUMMARIES else read_table(spark, data_dir, table)
            )
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Star:
        """Return a snapshot of the warehouse that is unaffected by later loads."""
        # Open the dimensions last so that they cover all facts, even during a concurrent load.
        tables_to_read = (
            table
            for table in reversed(STAR_TABLES)
            if table not in SUMMARIES or not warehouse[table].is_empty()
        )
        return cls({table: warehouse.read(table) for table in tables_to_read}.get)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            df = self._open_table(table)
            if df is None:
                df = SUMMARY_BUILDERS[table](self.graded_tallies("id_mk", "id_waktu"))
            self._opened[table] = df
        return self._opened[table]

    def only(self, *tables: Table) -> Mapping[Table, DataFrame]:
        """Return ``tables`` as the table-to-DataFrame mapping that the lookup operators expect."""
        return {table: self[table] for table in tables}

    def with_keys(self, table: Table, *parents: Table) -> DataFrame:
        """Add the natural keys of ``parents`` (default: all) to ``table``, dropping orphan rows."""
        return attach_natural_keys(self[table], self.only(*parents or table.parents))

    def joined(self, table: Table, *parents: Table) -> DataFrame:
        """Inner join ``table`` to ``parents`` (default: all), dropping orphan rows."""
        df = self[table]
        for parent in parents or table.parents:
            df = df.join(self[parent], parent.id_column)
        return df

    def tallies(self, *group_cols: str) -> DataFrame:
        """Count rows as ``facts``, grouped by any of ``id_mk``, ``id_waktu`` and ``id_nilai``."""
        return aggregate_counts(self._tally_source(), group_cols)

    def graded_tallies(self, *group_cols: str) -> DataFrame:
        """Count facts by ``group_cols`` and grade, including each grade's letter and weight."""
        return self.tallies(*group_cols, "id_nilai").join(self[GRADES], "id_nilai")

    def for_courses(self, condition: Column) -> Star:
        """Filter the snapshot's courses by ``condition``, so only their facts are aggregated."""
        courses = self[COURSES].filter(condition)
        facts = self._tally_source().join(courses, "id_mk", "left_semi")
        return Star(
            lambda table: courses if table is COURSES else self._open_table(table),
            facts,
        )

    def tallied_once(self, stage: Callable[[DataFrame], DataFrame]) -> Star:
        """Return the same snapshot with all counts and summaries sharing one fact table scan."""
        fact_counts = stage(self.tallies("id_mk", "id_waktu", "id_nilai"))
        return Star(
            lambda table: None if table in SUMMARIES else self[table],
            fact_counts,
            stage,
        )

    def register_views(self, *, ignore_case: bool = False) -> None:
        """Register each table as a temporary view for ``spark.sql``.

        With ``ignore_case``, name and status columns use a case- and accent-insensitive collation,
        matching the MySQL default.
        """
        for table in STAR_TABLES:
            label_cols = [
                name for name in _LABEL_COLUMNS if ignore_case and name in table.columns
            ]
            collated_cols = {
                name: collate(name, "UNICODE_CI_AI") for name in label_cols
            }
            self[table].withColumns(collated_cols).createOrReplaceTempView(table.name)

    def _tally_source(self) -> DataFrame:
        return self[FACTS] if self._tallies is None else self._tallies
