"""Spark helpers shared by the corpus operators: row keys, sparse joins and checkpointing."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from gradehouse.runtime import Staging, materialize, setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Identifies rows even when ``doc_id`` is null or duplicated. Exact duplicates share a key.
ROW_KEY = ["doc", "version"]

# Maximum size, in 64-bit words, of the Bloom filter that pre-filters rows for a join.
_BLOOM_FILTER_WORDS = 1 << 22

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(_doc_id_column().alias("doc_id"), _text_column().alias("text"))


def word_count(text: Column) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def row_key(*extra_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns from the id, the text and any ``extra_cols``."""
    version = xxhash64(_doc_id_column(), _text_column(), *extra_cols)
    return [coalesce(_doc_id_column(), lit(0)).alias("doc"), version.alias("version")]


def wrap_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(*row_key(*extra_cols), struct("*").alias("row"))


def sparse_left_join(rows: DataFrame, sparse_df: DataFrame) -> DataFrame:
    """Left join on ``ROW_KEY``, skipping the shuffle for almost all unmatched rows.

    ``sparse_df`` grows with the corpus, so only a bounded-size Bloom filter of its keys is
    broadcast. Beyond roughly ten million keys, the filter yields more and more false positives.
    """
    word_index = pmod("version", lit(_BLOOM_FILTER_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(version, 58)))")
    bloom_filter = materialize(
        sparse_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")), "row-filter"
    )
    probed_df = rows.select("*", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    may_match = coalesce(col("bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined_df = probed_df.filter(may_match).join(
        sparse_df.hint("merge"), ROW_KEY, "left"
    )
    result_df = joined_df.unionByName(
        probed_df.filter(~may_match), allowMissingColumns=True
    )
    return result_df.drop(*bloom_filter.columns)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def compute_shard_count(
    spark: SparkSession, total: int | None, max_per_shard: int
) -> int:
    """Return enough shards to respect ``max_per_shard`` and spread small inputs across cores."""
    min_shards = (total or 0) / max_per_shard
    return max(
        1,
        math.ceil(min_shards),
        min(spark.sparkContext.defaultParallelism, int(16 * min_shards)),
    )


class CheckpointManager(ExitStack):
    """Stores a job's intermediate tables in the shared directory until the context exits.

    A checkpoint survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._tables: dict[DataFrame, ExitStack] = {}

    def __call__(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        cleanup_stack = self.enter_context(ExitStack())
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            table = cleanup_stack.enter_context(Staging(self._spark))(rows, options)
        self._tables[table] = cleanup_stack
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a checkpoint early, once nothing will read it again."""
        self._tables.pop(table).close()

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize a table that must outlive the context because the job's result reads it."""
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return materialize(rows, label)


def _doc_id_column() -> Column:
    return col("doc_id").cast("long")


def _text_column() -> Column:
    return coalesce("text", lit(""))
