"""Business rules for academic records: failing grades, student status and storage limits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    substring,
    try_add,
)

from gradehouse.schema import FAILING_LETTERS, Table

# Transcript status values for currently enrolled and withdrawn students.
ACTIVE_STATUS = "Normal/Aktif"
WITHDRAWN_STATUS = "Mengundurkan Diri"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, treating null as false."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def is_failure() -> Column:
    """Check whether ``huruf_nilai`` is a failing grade. Unknown and null grades return false."""
    return any_of([col("huruf_nilai").isin(*FAILING_LETTERS)])


def cohort() -> Column:
    """Extract the two-character entry year from the student number as ``tahun_angkatan``."""
    return substring("nrp", 5, 2).alias("tahun_angkatan")


def exceeds_max_length(table: Table, *columns: str) -> Column:
    """Check whether any column (default: all text columns) exceeds its max length in ``table``."""
    limits = table.max_lengths
    # Check the byte length first: it is O(1) and rules out nearly every value.
    return any_of(
        (octet_length(column) > limits[column]) & (length(column) > limits[column])
        for column in columns or limits
    )


def generate_surrogate_id(max_id: int) -> Column:
    """Generate unique ids greater than ``max_id`` without coordination between tasks.

    Hashing the natural key would cause collisions in tables with billions of rows. These ids never
    collide but are non-deterministic: assign them only as the last step before a write, and read
    them back from the written output.
    """
    new_id = try_add(monotonically_increasing_id() + 1, lit(max_id))
    return coalesce(new_id, raise_error(f"No ids are left above {max_id}"))
