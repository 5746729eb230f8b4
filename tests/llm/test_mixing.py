import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import lit

from gradehouse.llm import mixing
from gradehouse.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import assert_extra_columns_preserved, bag, documents


def weights(spark, weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight long"
    )


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_assigns_source_weights_in_code_point_order(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "\uffff", "😀", None]
    docs_df = documents(spark, [(1, "x", source) for source in sources[::-1] * 2])

    assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


def test_targets_are_capped_and_met_within_half_a_document(spark, every_key_is_hot):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 30), "hot") for i in range(900)]
    rows += [(1000 + i, "w " * 9, "small") for i in range(10)]
    rows += [(2000 + i, "w " * 11, None) for i in range(200)]
    rows += [(3000, None, "blank"), (3001, "", "hot"), (3002, "w w", "unweighted")]
    total_words = sum(len((text or "").split()) for _, text, _ in rows)
    weights_df = weights(spark, {"hot": 1, "small": 3, None: 1, "blank": 2})
    docs_df = documents(spark, rows)
    settings = MixSettings(fan_in=10)

    plan_df = plan_mix(docs_df, weights_df, settings)
    rows_by_source = group_by_source(plan_df)

    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert targets == {
        "hot": total_words - 6870,
        "small": 270,
        None: 6600,
        "blank": 0,
        "unweighted": 0,
    }
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 15
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
    assert bag(plan_mix(docs_df.repartition(5), weights_df, settings).collect()) == bag(
        plan_df.collect()
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [(i, "w " * (1 + i % 2 * 19)) for i in range(6000)]

    plan_df = plan_mix(
        documents(spark, rows), weights(spark, {"web": 1}), MixSettings(budget=1.3)
    )

    assert {row.copies for row in plan_df.collect()} == {1, 2}
    for _, mean_copies in plan_df.groupBy("size").avg("copies").collect():
        assert mean_copies == pytest.approx(1.3, abs=0.04)


def test_pivotal_rounding_matches_python_reference(spark):
    rng = random.Random(3)
    capacities = [rng.randint(1, 50) for _ in range(200)]
    units = [
        (capacity, i, i, capacity * rng.random())
        for i, capacity in enumerate(capacities)
    ]

    def hash_to_uniform(first_id, second_id):
        digest = 42
        for value, n_bytes in [(7, 4), (1, 4), (first_id, 8), (second_id, 8)]:
            digest = xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), digest)
        return (
            (digest - (digest >> 63 << 64))
            % mixing._RANDOM_RESOLUTION
            / mixing._RANDOM_RESOLUTION
        )

    pivot_id, mass, selected_ids = 0, units[0][3], []
    for capacity, candidate_id, _, candidate_mass in units[1:]:
        total_mass = mass + candidate_mass
        max_mass = min(capacities[pivot_id], total_mass)
        min_mass = max(total_mass - capacity, 0)
        pivot_wins = (
            hash_to_uniform(pivot_id, candidate_id) * (max_mass - min_mass)
            < mass - min_mass
        )
        (pivot_id, other_id), mass = (
            (pivot_id, candidate_id) if pivot_wins else (candidate_id, pivot_id)
        ), total_mass
        if total_mass >= capacities[pivot_id]:
            selected_ids.append(pivot_id)
            pivot_id, mass = other_id, total_mass - capacities[pivot_id]
    schema = "queue array<struct<room:long,doc:long,version:long,mass:double>>"
    node_df = spark.createDataFrame([(units,)], schema)

    (result,) = node_df.select(
        mixing._pivotal_rounding(node_df.queue, seed=7, level=1)
    ).first()

    assert [unit.doc for unit in result.won] == selected_ids
    assert (result.held.doc, result.held.mass) == (pivot_id, pytest.approx(mass))


def test_upsampling_replicates_entire_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "w " * 100_000), (2, None)]
    docs_df = documents(spark, rows).withColumn("copy", lit("replaced"))

    mix_df = mix_sources(docs_df, weights(spark, {"web": 1}), MixSettings(budget=2))

    expected = [(*row, copy) for row in rows[:4] for copy in (1, 2)]
    assert bag(mix_df.select("doc_id", "text", "copy").collect()) == bag(expected)
    assert_extra_columns_preserved(mix_df, docs_df)


def test_empty_table(spark):
    docs_df = documents(spark, [])

    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2))).collect() == []
