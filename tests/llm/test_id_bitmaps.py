import pytest

from gradehouse.llm import id_bitmaps
from gradehouse.llm.corpus import CheckpointManager
from gradehouse.llm.id_bitmaps import prefilter_by_ids, attach_verdicts
from gradehouse.operators import salting
from gradehouse.runtime import setting
from tests.support.builders import plan_of

EXTREME_IDS = [-(1 << 63), -65, -1, 1 << 40, (1 << 63) - 1]


def judged(spark, verdict_rows):
    verdicts_df = spark.createDataFrame(
        verdict_rows, "doc long, version long, verdict long"
    )
    return attach_verdicts(verdicts_df.withColumnRenamed("verdict", "row"), verdicts_df)


def assert_verdicts_match(result_df, verdict_rows):
    actual = result_df.select("doc", "version", "row", "verdict").collect()
    assert sorted(map(tuple, actual)) == sorted((*row, row[2]) for row in verdict_rows)


def test_rows_with_unique_ids_are_not_shuffled(spark):
    verdict_rows = [(doc_id, 7 * doc_id, doc_id % 6) for doc_id in range(-200, 200)] + [
        (1000, 0, 0)
    ]

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = judged(spark, verdict_rows)

        assert "hashpartitioning" not in plan_of(result_df)
    assert_verdicts_match(result_df, verdict_rows)


@pytest.mark.parametrize("words", [2, id_bitmaps.WORDS])
def test_verdicts_are_exact_with_bit_collisions_duplicate_ids_and_hot_keys(
    spark, monkeypatch, words
):
    monkeypatch.setattr(id_bitmaps, "WORDS", words)
    monkeypatch.setattr(salting, "HOT_ROWS", 10)
    verdict_rows = [(doc_id, 1, doc_id % 5) for doc_id in [*range(300), *EXTREME_IDS]]
    verdict_rows += [(3, 2, 0), (4, 2, 4), *[(7, 2, 1)] * 100]

    assert_verdicts_match(judged(spark, verdict_rows), verdict_rows)


@pytest.mark.parametrize("keys", [[], [(1, 1, 0), (1, 2, 0)]])
def test_empty_table_and_all_zero_verdicts(spark, keys):
    assert_verdicts_match(judged(spark, keys), keys)


def test_prefilter_keeps_only_matching_ids_and_bit_collisions(spark):
    colliding_id = 5 + 64 * id_bitmaps.WORDS
    nodes_df = spark.createDataFrame(
        [(node,) for node in [-3, 4, 5, 5, colliding_id, None]], "node long"
    )
    ids_df = spark.createDataFrame([(-3,), (5,), (99,)], "node long")

    with CheckpointManager(spark) as checkpoint:
        filtered_rows = prefilter_by_ids(checkpoint, nodes_df, ids_df, "node").collect()

    assert sorted(node for (node,) in filtered_rows) == [-3, 5, 5, colliding_id]
