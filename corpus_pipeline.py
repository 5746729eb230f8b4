"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR TARGET

``DATA_DIR`` holds ``documents.parquet`` and ``benchmark.parquet``. Each stage is checkpointed to
the shared directory before the next one reads it, so losing an executor only requires recomputing
part of one stage.

Every stage processes full texts regardless of length, passes extra columns through regardless of
their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gradehouse.llm import queries
from gradehouse.llm.corpus import CheckpointManager
from gradehouse.llm.decontamination import drop_contaminated
from gradehouse.llm.mixing import assign_cyclic_weights, mix_sources
from gradehouse.llm.near_duplicates import drop_near_duplicates
from gradehouse.llm.repetition import drop_repetitive
from gradehouse.llm.surrogates import replace_personal_data
from gradehouse.session import build_session


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive.

    Null and empty texts are also dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each cluster of near-duplicates.

    Null and blank texts count as duplicates of each other. Among rows with a null id, one row per
    text is kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values, and recompute ``n_chars``.

    No rows are dropped, and null texts remain null.
    """
    pseudonymised_df = replace_personal_data(docs, queries.get_surrogate_key(spark))
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights.

    Copies are numbered in ``copy``, overwriting any input column of that name. A null source is
    treated as a separate source, and documents with no words are dropped. Duplicate rows are
    sampled the same number of times.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns are passed through."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with CheckpointManager(spark) as checkpoint:
        docs = checkpoint(
            first_stage(spark, queries.read_documents(spark, sf_dir), sf_dir)
        )
        for _, stage in middle_stages:
            previous_docs, docs = docs, checkpoint(stage(spark, docs, sf_dir))
            checkpoint.release(previous_docs)
        return checkpoint.keep(last_stage(spark, docs, sf_dir), "corpus")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
