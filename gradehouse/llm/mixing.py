"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies the same, usually fractional, number of copies for each of its documents.
Fractions are rounded pairwise: mass, in words, moves randomly between two documents, preserving
each one's expected value, until one is rounded up or down and the other carries the residual. Small
leaf groups are rounded in parallel and their residuals are combined in a reduction tree, so no task
sees more than one node regardless of source size. The root's residual is rounded to the nearest
whole copy, which leaves each source within half a document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gradehouse.llm.corpus import (
    ROW_KEY,
    CheckpointManager,
    let_bind,
    wrap_rows,
    row_key,
    word_count,
)
from gradehouse.llm.id_bitmaps import attach_verdicts
from gradehouse.operators.salting import salted_join
from gradehouse.runtime import materialize

_RANDOM_RESOLUTION = 1 << 52


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``budget``      ratio of output words to input words
    ``max_copies``  maximum copies per document; a source's shortfall is redistributed by weight
    ``seed``        random seed; the same input and seed give the same mix on any cluster
    ``fan_in``      branching factor of the reduction tree
    """

    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 0 or self.fan_in < 2:
            raise ValueError(
                "budget and max_copies must not be negative, nor fan_in below 2"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    source_order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    sources = materialize(sources.withColumn("range", spark_partition_id()), "sources")
    # Only the per-partition row counts pass through the single-partition window.
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = sources.groupBy("range").count().select("range", offset.alias("before"))
    index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(source_order))
        - 1
    )
    weight = lit([float(weight) for weight in cycle])[(index % len(cycle)).cast("int")]
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of ``copies`` of each row of ``docs`` to include in the mix.

    Also returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and the words ``taken``. ``weights`` has a ``weight`` per ``source``; null is
    treated as a regular source, and sources without a positive weight get no copies.

    A null text has size 0, and documents without words are never sampled. Null and duplicate ids
    are handled like any other; rows with the same id, source and text are rounded as one document.
    Long texts are never split, so a source may miss its target by half the length of one.
    """
    plan = _build_plan(docs, weights, settings).drop(*ROW_KEY)
    return plan.withColumn("taken", col("copies") * col("size"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row of ``docs`` repeated the number of times given by :func:`plan_mix`.

    The ``copy`` column numbers a row's copies from 1 and replaces any existing column of that name.
    """
    plan = _build_plan(docs, weights, settings).withColumnRenamed("copies", "verdict")
    sampled = attach_verdicts(wrap_rows(docs, "source"), plan).filter(
        col("verdict") > 0
    )
    copies = sampled.select("row", explode(sequence(lit(1), "verdict")).alias("copy"))
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _build_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    # Use a non-null join key so that rows with a null source also match.
    source_key = coalesce(concat(lit("="), "source"), lit("")).alias("origin")
    size = word_count(col("text")).alias("size")
    with CheckpointManager(docs.sparkSession) as checkpoint:
        doc_sizes = checkpoint(
            docs.select("doc_id", *row_key("source"), "source", source_key, size)
        )
        weights = weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = checkpoint(
            doc_sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"), F.count("*").alias("count"))
            .join(weights.filter(col("weight") > 0), "origin", "left")
        )
        targets = _allocate_source_targets(sources, settings)
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
        doc_rates = salted_join(
            doc_sizes, targets, ["origin"], "inner", sources
        ).withColumn("rate", rate)

        (max_source_rows,) = sources.agg(F.max("count")).first()
        rounded_up = _select_rounded_up_rows(
            checkpoint, doc_rates, max_source_rows or 0, settings
        ).withColumn("extra", lit(1))
        copies = (floor("rate") + coalesce("extra", lit(0))).alias("copies")
        plan = doc_rates.join(rounded_up, ROW_KEY, "left").select(
            *ROW_KEY, "doc_id", "source", "size", "source_size", "target", copies
        )
        return checkpoint.keep(plan, "mix")


def _allocate_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget to sources by water-filling.

    ``level``, the words per unit of weight, rises until uncapped sources absorb the remainder.
    """
    size = col("source_size")
    capacity = when(isnotnull("weight"), settings.max_copies * size).otherwise(0)
    level = 0.0
    while True:
        is_capped = capacity < level * col("weight")
        remaining_words, uncapped_weight = sources.agg(
            settings.budget * F.sum(size)
            - F.sum(when(is_capped, capacity).otherwise(0)),
            # Sum as decimal so that the result does not depend on row order.
            F.sum(when(~is_capped, col("weight")).cast("decimal(38,18)")).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= level:
            return sources.withColumn("target", least(capacity, level * col("weight")))
        level = remaining_words / uncapped_weight


def _select_rounded_up_rows(
    checkpoint: CheckpointManager,
    doc_rates: DataFrame,
    max_source_rows: int,
    settings: MixSettings,
) -> DataFrame:
    """Return the ``ROW_KEY`` of rows whose fractional copy is rounded up.

    A unit's ``room`` is the word count of one extra copy; ``mass`` is the part allocated so far.
    """
    seed, fan_in = settings.seed, settings.fan_in
    leaf = pmod(xxhash64(lit(seed), "version"), ceil(col("count") / fan_in))
    units = (
        doc_rates.filter(col("rate") % 1 > 0)
        .groupBy("origin", leaf.alias("node"), *ROW_KEY, "rate")
        .agg(F.sum("size").alias("room"))
        .withColumn("mass", col("room") * (col("rate") % 1))
        .select("origin", "node", struct("room", *ROW_KEY, "mass").alias("unit"))
    )
    rounded_up_dfs = []
    for level in count(1):
        # Process large documents first so that the residual is likely to be a small one.
        queue = sort_array(collect_list("unit"), asc=False).alias("queue")
        nodes = units.groupBy("origin", "node").agg(queue)
        outcome = _pivotal_rounding(col("queue"), seed, level).alias("outcome")
        nodes = checkpoint(nodes.select("origin", "node", outcome))
        rounded_up_dfs.append(nodes.select(explode("outcome.won").alias("unit")))
        parent = floor(col("node") / fan_in).alias("node")
        units = nodes.select("origin", parent, col("outcome.held").alias("unit"))
        if fan_in**level >= max_source_rows:
            break
    rounded_up_dfs.append(
        units.filter(2 * col("unit.mass") >= col("unit.room")).select("unit")
    )
    return reduce(DataFrame.union, rounded_up_dfs).select(
        *(f"unit.{name}" for name in ROW_KEY)
    )


def _pivotal_rounding(queue: Column, seed: int, level: int) -> Column:
    """Round one node's units, returning those rounded up (``won``) and the residual (``held``)."""

    def make_state(residual: Column, rounded_up: Column) -> Column:
        return struct(residual.alias("held"), rounded_up.alias("won"))

    def round_pair(acc: Column, unit: Column) -> Column:
        residual, rounded_up = acc["held"], acc["won"]
        total_mass = residual["mass"] + unit["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            remainder = donor.withField("mass", total_mass - receiver["room"])
            when_full = when(
                total_mass >= receiver["room"],
                make_state(remainder, array_append(rounded_up, receiver)),
            )
            return when_full.otherwise(
                make_state(receiver.withField("mass", total_mass), rounded_up)
            )

        # The residual gets its max or min feasible mass, with probabilities that preserve its mean.
        max_mass = least(residual["room"], total_mass)
        min_mass = greatest(total_mass - unit["room"], lit(0))
        pair_hash = xxhash64(
            lit(seed), lit(level), residual["version"], unit["version"]
        )
        uniform = pmod(pair_hash, lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION
        residual_receives = (
            uniform * (max_mass - min_mass) < residual["mass"] - min_mass
        )
        return when(residual_receives, transfer_mass(residual, unit)).otherwise(
            transfer_mass(unit, residual)
        )

    def fold_units(units: Column) -> Column:
        initial_state = make_state(units[0], F.slice(units, 1, 0))
        return aggregate(F.slice(units, 2, F.size(units)), initial_state, round_pair)

    return let_bind(
        queue.cast("array<struct<room:long,doc:long,version:long,mass:double>>"),
        fold_units,
    )
