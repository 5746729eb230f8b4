import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from gradehouse.llm import linkage
from gradehouse.llm.corpus import CheckpointManager
from gradehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    bag,
    documents,
    random_text,
    words,
)


def brute_force(rows, length=5, threshold=0.8):
    def count_shingles(text):
        tokens = (text or "").encode().lower().split()
        return Counter(
            tuple(tokens[i : i + length])
            for i in range(max(1, len(tokens) - length + 1))
        )

    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in shingle_counts}
    for (left_id, x), (right_id, y) in combinations(shingle_counts.items(), 2):
        if clusters[left_id] == clusters[right_id] or x.keys().isdisjoint(y):
            continue
        weight_pair_counts = Counter(
            (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
        ).items()
        similarity = sum(
            count
            / sum(
                other_count * max(c / a, d / b)
                for (c, d), other_count in weight_pair_counts
            )
            for (a, b), count in weight_pair_counts
            if a and b
        )
        if similarity >= threshold - 1e-9:
            min_label, max_label = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters.items()


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return edited


def test_clusters_near_threshold_match_brute_force(spark, every_key_is_hot):
    rng, texts = random.Random(1), []
    for base_seed in range(4):
        texts.append(words(100, base_seed))
        texts += [
            apply_random_edits(texts[-1], rng.randint(0, 3), rng) for _ in range(25)
        ]
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        words(80, 9) + words(rng.randint(1, 40), 100 + seed) for seed in range(60)
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]

    clusters_df = cluster_near_duplicates(documents(spark, rows))

    assert bag(clusters_df.collect()) == bag(brute_force(rows))


def test_finds_edges_between_non_pivot_documents(spark):
    rng, vocabulary = random.Random(2), words(16, 1)
    rows = [(doc_id, " ".join(rng.sample(vocabulary, 9))) for doc_id in range(150)]

    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=1)
    )

    assert bag(clusters_df.collect()) == bag(brute_force(rows, length=1))


def test_keeps_one_row_per_cluster(spark):
    text = random_text(90, 1)
    long_text = random_text(100_000, 2)
    expected_rows = [
        (1, text),
        (3, f"{text}{' again' * 400}"),
        (4, None),
        (6, "two words"),
        (7, "two other words"),
        (8, long_text),
        (None, text),
    ]
    duplicate_rows = [
        (1, text),
        (2, f"{text} again"),
        (5, " "),
        (9, f"{long_text} more"),
        (None, text),
    ]
    docs_df = documents(spark, [*duplicate_rows, (10, "TWO\nwords"), *expected_rows])

    deduplicated_df = drop_near_duplicates(docs_df)

    assert bag(row[:2] for row in deduplicated_df.collect()) == bag(expected_rows)
    assert_extra_columns_preserved(deduplicated_df, docs_df)


@pytest.mark.parametrize("shard_links", [10, 1000])
def test_finds_chain_and_star_components_regardless_of_shard_size(
    spark, monkeypatch, shard_links
):
    monkeypatch.setattr(linkage, "SHARD_LINKS", shard_links)
    chain = random.Random(3).sample(range(30), 30)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 120))]

    with CheckpointManager(spark) as checkpoint:
        components = dict(
            linkage.find_connected_components(
                checkpoint, spark.createDataFrame(edges)
            ).collect()
        )

    assert components == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 120), 200], 100
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
