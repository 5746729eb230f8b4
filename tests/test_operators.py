"""Tests for skew-resistant operators, checked against plain Python on small random inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from gradehouse.analytics.failures import courses_failed_together
from gradehouse.operators import salting
from gradehouse.operators.components import connected_components
from gradehouse.operators.history import with_previous_row
from gradehouse.operators.ranking import rank_rows
from gradehouse.operators.repeats import deduplicate_rows, sum_deduplicated
from gradehouse.operators.summaries import pass_fail_counts
from gradehouse.operators.winners import first_per_key, last_per_key
from gradehouse.schema import COURSES, FACTS, PASS_COUNTS
from tests.support.builders import make_df, collect_rows, collect_row_set, make_star


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    schema = {"key": "string", "order": "string", "value": "int"}
    df = make_df(
        spark,
        schema,
        [("k", "a", 1), ("k", "B", None), ("k", "é", 3), ("j", "z", 4)] * 2,
    )

    assert collect_row_set(first_per_key(df, ["key"], ["order"])) == {
        ("k", "B", None),
        ("j", "z", 4),
    }
    assert collect_row_set(last_per_key(df, ["key"], ["order"])) == {
        ("k", "é", 3),
        ("j", "z", 4),
    }


def test_deduplicates_across_full_range_of_positions_and_values(spark):
    rng = random.Random(5)
    positions = [*range(-70, 200), 2**31 - 1, -(2**31)]
    values = [0, 1, 7, 15, 16, -1, -17, 2**31 - 1, -(2**31)]
    rows = [
        (key, position, rng.choice(values))
        for key in range(6)
        for position in rng.sample(positions, 150)
    ]
    duplicated_df = make_df(
        spark,
        {"key": "int", "place": "int", "value": "int"},
        rows + rng.choices(rows, k=2000),
    )

    totals_df = sum_deduplicated(duplicated_df, ["key"], "place", {"value": 4})

    assert collect_row_set(deduplicate_rows(duplicated_df, "place")) == set(rows)
    assert collect_row_set(totals_df) == {
        (key, 150, sum(v for k, _, v in rows if k == key)) for key in range(6)
    }


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("decimal(3,2)", [None, -9.99, 0, 0, 0, 3.5, 3.51]),
        ("int", [None, -(2**31), -65537, -1, 0, 0, 144, 65535, 65536, 2**31 - 1]),
        ("bigint", [None, 1, 1, 2, 2**40]),
    ],
)
def test_rank_rows_follows_sql_rank_semantics(spark, kind, values, descending):
    scores = random.Random(6).choices(values, k=200)
    df = make_df(spark, {"number": "int", "score": kind}, list(enumerate(scores)))

    ranked_df = rank_rows(df, "score", ["number"], descending=descending)

    sort_keys = [float("-inf") if value is None else value for value in scores]
    sort_keys = [-value for value in sort_keys] if descending else sort_keys
    expected = sorted(
        (1 + sum(other < key for other in sort_keys), n)
        for n, key in enumerate(sort_keys)
    )
    assert collect_rows(ranked_df, "rank_no", "number") == expected


def test_finds_previous_row_across_partition_boundaries(spark):
    rng = random.Random(7)
    keys = rng.choices(["hot", *map(str, range(60))], [40, *[1] * 60], k=1500)
    rows = [
        (key, rng.randrange(3), f"p{n}", rng.choice([None, n]))
        for n, key in enumerate(keys)
    ]
    schema = {"key": "string", "run": "int", "path": "string", "value": "int"}

    lagged_df = with_previous_row(
        make_df(spark, schema, rows + rows[:300]), ["key"], ["run", "path"]
    )

    previous_by_key, expected = {}, set()
    for row in sorted(rows):
        expected.add((*row, previous_by_key.get(row[0])))
        previous_by_key[row[0]] = row[1:]
    assert collect_row_set(lagged_df) == expected


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    groups = [range(0, 400), range(400, 700), range(700, 705)]
    edges = [
        *((node, node + 1) for node in groups[0][:-1]),
        *((node, 400) for node in groups[1]),
        *((node, 700 + (node + 1) % 5) for node in groups[2]),
        (999, 999),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in collect_row_set(
        connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
    ):
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=min) == [
        set(group) for group in groups
    ]


@pytest.mark.parametrize("short_list", [1, 8, 64])
def test_failure_pair_counts_are_exact_for_any_list_size_threshold(spark, short_list):
    rng = random.Random(8)
    failed_courses = [
        rng.sample(range(40), size)
        for size in (30, 12, 10, *rng.choices(range(1, 6), k=40))
    ]
    attempts = [
        (student, course)
        for student, courses in enumerate(failed_courses)
        for course in courses
    ]
    star = make_star(
        spark,
        {
            COURSES: [
                (course, f"C{99 - course}", "Kuliah", 3, "Sarjana")
                for course in range(40)
            ],
            FACTS: [
                (n, *attempt, n % 2, 7, 0)
                for n, attempt in enumerate(attempts + attempts[:9])
            ],
        },
    )

    pairs_df = courses_failed_together(star, short_list)

    codes_per_student = [
        sorted(f"C{99 - course}" for course in courses) for courses in failed_courses
    ]
    counts = Counter(
        pair for codes in codes_per_student for pair in combinations(codes, 2)
    )
    expected = {(*pair, count) for pair, count in counts.items() if count >= 2}
    assert collect_row_set(pairs_df, "kode_a", "kode_b", "failed_both") == expected


def test_pass_fail_counts_add_to_previous_totals(spark):
    schema = {
        "id_mk": "bigint",
        "id_waktu": "bigint",
        "huruf_nilai": "string",
        "facts": "bigint",
    }
    grade_counts_df = make_df(
        spark, schema, [(1, 1, "A", 2), (1, 1, "D", 1), (2, 1, "E", 4)]
    )
    previous_df = make_df(spark, PASS_COUNTS, [(7, 1, 1, 10, 20), (8, 3, 1, 5, 0)])

    assert collect_row_set(pass_fail_counts(grade_counts_df, previous_df)) == {
        (1, 1, 12, 21),
        (2, 1, 0, 4),
        (3, 1, 5, 0),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, settings, monkeypatch, how
):
    monkeypatch.setattr(salting, "HOT_ROWS", 100)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    # Two hot keys each cover a third of the rows; only one has a match on the right side.
    left_df = spark.range(0, 9000, 1, 30).selectExpr(
        "if(id % 3 = 2, id, id % 3) AS key"
    )
    right_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = salting.salted_join(
        left_df, right_df, ["key"], how, left_df.groupBy("key").count()
    )

    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )
    assert (
        max(Counter(joined_df.select("key", spark_partition_id()).collect()).values())
        <= 1000
    )


@pytest.mark.parametrize("slots", [salting.SLOTS, 64])
def test_salted_join_distributes_every_hot_key_across_partitions(
    spark, settings, monkeypatch, slots
):
    monkeypatch.setattr(salting, "HOT_ROWS", 10)
    monkeypatch.setattr(salting, "SLOTS", slots)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    left_df = spark.range(0, 31_000, 1, 20).selectExpr(
        "if(id < 30000, id % 500, id) AS key"
    )
    right_df = spark.range(31_000).selectExpr("id AS key")

    joined_df = salting.salted_join(
        left_df, right_df, ["key"], "inner", left_df.groupBy("key").count()
    )

    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    partition_counts = Counter(key for key, _ in set(key_partitions))
    assert len(key_partitions) == 31_000 and all(
        partition_counts[key] > 1 for key in range(500)
    )


def test_tied_values_are_sorted_across_multiple_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).withColumn("gpa", lit(3).cast("decimal(3,2)"))

    partition_ids_df = rank_rows(df, "gpa", ["id"]).select(spark_partition_id())

    assert max(Counter(partition_ids_df.collect()).values()) < 2000
