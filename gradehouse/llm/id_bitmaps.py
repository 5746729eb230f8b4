"""Broadcast id bitmaps for filtering and labelling documents without shuffling their text.

The per-document verdicts grow with the corpus and are never broadcast. Bitmaps over the document
ids are broadcast instead, capped at ``WORDS`` words, so ids that differ by a multiple of about 134
million collide on one bit. Rows made ambiguous by a collision fall back to a regular join, so
results are exact at any scale. Well beyond that many documents, most rows take the fallback and
the bitmaps no longer help.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
)

from gradehouse.llm.corpus import ROW_KEY, CheckpointManager
from gradehouse.operators.salting import salted_join

WORDS = 1 << 21


def prefilter_by_ids(
    checkpoint: CheckpointManager, rows: DataFrame, ids: DataFrame, column: str
) -> DataFrame:
    """Semi-join ``rows`` to ``ids`` on ``column`` without a shuffle; may keep false positives."""
    word, bit = _bitmap_position(column)
    bitmap_df = checkpoint(ids.groupBy(word).agg(bit_or(bit).alias("bits")))
    joined_df = rows.select("*", word).join(broadcast(bitmap_df), "word")
    return joined_df.filter(_is_bit_set(col("bits"), bit)).select(*rows.columns)


def attach_verdicts(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``verdict``, a small non-negative integer, to wrapped ``rows`` by their ``ROW_KEY``.

    ``verdicts`` must contain every key in ``rows``; duplicate keys must have the same verdict. Each
    binary digit of the verdict is stored as one bitmap (a bit plane), and an additional bitmap
    flags the positions where colliding keys have conflicting verdicts.
    """
    word, bit = _bitmap_position("doc")
    with CheckpointManager(rows.sparkSession) as checkpoint:
        verdicts = checkpoint(verdicts.select(*ROW_KEY, col("verdict").cast("int")))
        (max_verdict,) = verdicts.agg(F.max("verdict")).first()
        digits = range((max_verdict or 1).bit_length())
        bitmaps_df = checkpoint.keep(
            _build_bit_planes(verdicts, digits), "verdict-bitmaps"
        )

        def join_bitmaps(df: DataFrame) -> DataFrame:
            return df.select("*", word).join(broadcast(bitmaps_df), "word", "left")

        has_conflict = _is_bit_set(col("contested"), bit)
        verdict = sum(
            _is_bit_set(col("planes")[digit], bit).cast("int") * 2**digit
            for digit in digits
        )
        resolved_df = (
            join_bitmaps(rows)
            .filter(~has_conflict)
            .select(*rows.columns, verdict.alias("verdict"))
        )
        if bitmaps_df.filter(col("contested") != 0).isEmpty():
            return resolved_df
        lookup_df = (
            join_bitmaps(verdicts)
            .filter(has_conflict)
            .groupBy(*ROW_KEY, "verdict")
            .count()
        )
        lookup_df = checkpoint.keep(lookup_df, "contested-verdicts")

    unresolved_df = join_bitmaps(rows).filter(has_conflict).select(*rows.columns)
    joined_df = salted_join(unresolved_df, lookup_df, ROW_KEY, "inner", lookup_df)
    return resolved_df.unionByName(joined_df.drop("count"))


def _build_bit_planes(verdicts: DataFrame, digits: range) -> DataFrame:
    """Build the bit ``planes`` and ``contested`` mask of each ``word`` with a nonzero verdict."""
    word, bit = _bitmap_position("doc")

    def aggregate_bits(digit: int, value: int) -> Column:
        return bit_or(when(getbit("verdict", lit(digit)) == value, bit).otherwise(0))

    planes = array(*(aggregate_bits(digit, 1) for digit in digits))
    conflicts = (
        aggregate_bits(digit, 0).bitwiseAND(aggregate_bits(digit, 1))
        for digit in digits
    )
    bitmaps_df = verdicts.groupBy(word).agg(
        planes.alias("planes"),
        reduce(lambda acc, mask: acc.bitwiseOR(mask), conflicts).alias("contested"),
        F.max("verdict").alias("most"),
    )
    return bitmaps_df.filter(col("most") > 0).drop("most")


def _bitmap_position(column: str) -> tuple[Column, Column]:
    """Return the bitmap ``word`` index and the bit mask for an id column."""
    word = pmod(shiftright(column, 6), lit(WORDS)).alias("word")
    return word, expr(f"shiftleft(1L, int({column} & 63))")


def _is_bit_set(bits: Column, bit: Column) -> Column:
    return coalesce(bits.bitwiseAND(bit) != 0, lit(False))
