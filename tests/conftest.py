import os
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count

from gradehouse.plans.load import load_folder
from gradehouse.runtime import observe_metrics
from gradehouse.session import build_session
from gradehouse.sources.versioned import VersionedTable
from gradehouse.sources.warehouse import Warehouse
from tests.support.builders import plan_of, write_files
from tests.support.damage import write_corrupted_copy
from tests.support.transcripts import BUDI, SARI, SARI_REISSUED, make_transcript
from tests.support.warehouses import copy_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    # Every load observes metrics, so models must work in a session that has already done so.
    observe_metrics(session.range(1), rows=count("*"))[0].collect()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def damaged_dir(small_dir, tmp_path_factory):
    """Return a copy of the smallest dataset with malformed rows added to every table."""
    return write_corrupted_copy(small_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def first_load(spark, tmp_path_factory):
    """Return a warehouse with two synthetic students. Tests must copy it before writing."""
    base_dir = tmp_path_factory.mktemp("first")
    files = {
        "_a.pdf": SARI,
        "b 10:30.PDF": BUDI,
        "c.pdf": make_transcript(""),
        "d.pdf": "",
    }
    files["log 10:30.txt"] = SARI
    warehouse = Warehouse(spark, base_dir / "warehouse")
    assert load_folder(
        spark, write_files(base_dir / "source", files), warehouse.root
    ) == (2, 2)
    return warehouse


@pytest.fixture(scope="session")
def reissue(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("reissue"), {"a.pdf": SARI_REISSUED})


@pytest.fixture(scope="session")
def second_load(spark, first_load, reissue, tmp_path_factory):
    warehouse = copy_warehouse(first_load, tmp_path_factory.mktemp("second"))
    assert load_folder(spark, reissue, warehouse.root) == (1, 0)
    return warehouse


@pytest.fixture
def dying_at(monkeypatch):
    """Return a context manager that injects a failure into a table's next commit.

    The failure occurs just before the commit marker is written. The block must raise ``error``.
    """
    original_publish = VersionedTable._publish

    @contextmanager
    def inject_commit_failure(table, error=ConnectionError):
        def failing_publish(self, commit):
            if self.table is table:
                raise ConnectionError("the cluster went away")
            original_publish(self, commit)

        with monkeypatch.context() as patch, pytest.raises(error):
            patch.setattr(VersionedTable, "_publish", failing_publish)
            yield

    return inject_commit_failure


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def all_plans(monkeypatch):
    """Return a function that lists the query plans of a result and all earlier Parquet writes."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda result: "\n".join(map(plan_of, [result, *written_dfs]))


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of each write, keyed by target table or staging directory name."""
    input_files = defaultdict(set)
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, folder, *args, **kwargs):
        input_files[Path(folder).parent.name].update(writer._df.inputFiles())
        original_parquet(writer, folder, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return input_files
