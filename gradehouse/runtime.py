"""Utilities for multi-step jobs: materializing intermediate results and running steps in parallel."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, shiftright

from gradehouse import storage
from gradehouse.schema import FILE_KEY

Result = TypeVar("Result")

MAX_PARALLEL_STEPS = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, which every executor can reach."""
    return (
        f"{_get_shared_root(spark).rstrip('/')}/gradehouse/{label}-{uuid.uuid4().hex}"
    )


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradehouse-"))
    return sc.getCheckpointDir()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def observe_metrics(
    source: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects metrics when ``source`` is written, with no extra job.

    The metrics are exact even if tasks are retried, provided there is no shuffle between the
    observation and the write.
    """
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return source.observe(observation, *aliased_metrics), observation


def fit_without_summary(estimator: Estimator[Result], rows: DataFrame) -> Result:
    """Fit a Spark ML model and drop its training summary so it can be applied in any session.

    The summary references the session, which Spark 4.1 cannot serialize for tasks once the
    session has used an ``Observation``.
    """
    model = estimator.fit(rows)
    model._java_obj.setSummary(getattr(rows.sparkSession._jvm, "scala.Option").empty())
    return model


def write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so they are computed once and survive executor loss.

    Unlike a checkpoint, the written table supports column pruning and has size statistics, so
    Spark can broadcast it when it is small and apply skew join optimization when it is not.
    """
    return write_and_read(rows, new_shared_folder(rows.sparkSession, label))


class Staging:
    """Context manager that stages results like :func:`materialize` and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_shared_folder(spark, "staging")

    def __call__(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        return write_and_read(rows, f"{self._own_folder}/{uuid.uuid4().hex}", options)

    def partitioned(self, rows: DataFrame, flag_columns: list[str]) -> DataFrame:
        """Stage ``rows`` partitioned by the boolean ``flag_columns`` to enable partition pruning."""
        path = f"{self._own_folder}/{uuid.uuid4().hex}"
        # Allow one spare writer: Spark falls back to sorting as soon as a task reaches the limit.
        max_writers = 2 ** len(flag_columns) + 1
        with setting(
            self._spark, "spark.sql.maxConcurrentOutputFileWriters", str(max_writers)
        ):
            rows.write.parquet(path, partitionBy=flag_columns or None)
        return self._spark.read.schema(rows.schema).parquet(storage.escape_glob(path))

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Stage ``rows`` and return the staged DataFrame and its row count."""
        rows, observation = observe_metrics(rows, rows=count("*"))
        return self(rows), observation.get["rows"]

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = storage.get_fs_and_path(self._spark, self._own_folder)
        file_system.delete(path, True)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark steps concurrently and return their results in input order.

    All steps finish before any error is raised, so a retry never overlaps with a running step.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame, splits_per_core: float = 2) -> DataFrame:
    """Repartition by file key when the input has too few partitions to use all cores.

    An input with more than ``splits_per_core`` partitions per core is returned unchanged, so large
    inputs are never shuffled. The default suits text, which costs far more to parse than to shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > splits_per_core * num_cores:
        return df
    # Colocate enrolment rows in chunks of 1,024 so map-side aggregation stays effective.
    chunk_key = [shiftright("row_seq", 10)] if "row_seq" in df.columns else []
    return df.repartition(num_cores, *FILE_KEY, *chunk_key)
