"""Helpers for building and checking small test corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row doc version count kept edits size node origin a.b c`d".split()
)


def words(count, seed):
    """Generate ``count`` random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé日", k=rng.randint(4, 11))) for _ in range(count)
    ]


def random_text(count, seed):
    return " ".join(words(count, seed))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([(*row, "web")[2] for row in rows], pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns))
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def bag(rows):
    """Return rows as sorted tuples for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)


def positions_to_spans(positions):
    """Merge a set of positions into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, stops))


def assert_extra_columns_preserved(result, docs):
    assert result.columns[: len(docs.columns)] == docs.columns
    assert all(
        row[3 : 3 + len(CONFLICTING_COLUMNS)] == tuple(CONFLICTING_COLUMNS)
        for row in result.collect()
    )
