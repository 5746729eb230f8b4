"""Salted joins for raw course rows with skewed join keys.

Adaptive query execution only splits partitions above a byte threshold. The rows of one student or
document compress so well that ten million of them stay below it, so skew is detected by row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gradehouse.runtime import materialize

HOT_ROWS = 100_000

# Hot keys are hashed into this many slots to bound the broadcast size. A key that collides with a
# hot key is also salted, which is harmless.
SLOTS = 1 << 22

_SHARES_PER_PARTITION = 4


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    counts: DataFrame,
) -> DataFrame:
    """Run ``rows.join(lookup_df, key, how)`` with hot keys salted. Supports inner and all left joins.

    ``counts`` holds the row ``count`` per key and must cover every key with more than ``HOT_ROWS``
    rows. Those rows are salted by input partition id, and the matching lookup rows are replicated
    for each salt value. Keys with more rows get more salt values.
    """
    hot_keys = counts.filter(col("count") > HOT_ROWS)
    if hot_keys.isEmpty():
        return rows.join(lookup_df, list(key), how)

    max_salts = _SHARES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_salts = ceil(_SHARES_PER_PARTITION * F.max("count") / HOT_ROWS)
    slot = pmod(xxhash64(*key), lit(SLOTS)).alias("hot_slot")
    hot_slots = hot_keys.groupBy(slot).agg(
        least(target_salts, lit(max_salts)).cast("int").alias("hot_shares")
    )
    hot_slots, num_salts = materialize(hot_slots, "hot-keys"), coalesce(
        "hot_shares", lit(1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", slot).join(broadcast(hot_slots), "hot_slot", "left")
        return joined.withColumn("salt", salt).drop(*hot_slots.columns)

    # Salt by partition id, since a salt derived from row values would not spread exact duplicates.
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*key, "salt"], how).drop("salt")
