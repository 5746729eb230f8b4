"""Tests for shared folders, staging, parallel execution and repartitioning."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from gradehouse.runtime import (
    Staging,
    run_in_parallel,
    materialize,
    new_shared_folder,
    repartition_if_small,
)


def test_shared_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = new_shared_folder(spark, "trial")

    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert folder != new_shared_folder(spark, "trial")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "trial")


def test_staging_cleans_up_only_its_own_files_on_error(spark):
    materialized_df = materialize(spark.range(3), "kept")

    with pytest.raises(ZeroDivisionError), Staging(spark) as stage:
        staged_files = stage(spark.range(3)).inputFiles()
        raise ZeroDivisionError

    assert staged_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in staged_files
    )
    assert materialized_df.count() == 3


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    completed = []

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))]
        )

    assert completed


def test_repartitions_only_batches_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(0, 99, 1, num_partitions).selectExpr(
            "1 AS batch_id", "string(id) AS path"
        )
        for num_partitions in (1, 3 * parallelism)
    )

    assert repartition_if_small(small_df).rdd.getNumPartitions() == parallelism
    assert repartition_if_small(large_df) is large_df
