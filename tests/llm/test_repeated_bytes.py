import random
from collections import Counter

import pytest

from gradehouse.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.corpora import bag, documents, random_text, positions_to_spans


def brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length]
        for _, data in encoded_docs
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        removed_positions, repeat_end = set(), 0
        for i in range(len(data)):
            if counts[data[i : i + length]] > 1:
                repeat_end = i + length
            if i < repeat_end:
                removed_positions.add(i)
        remaining_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        yield doc_id, len(data), positions_to_spans(removed_positions), remaining_bytes


def brute_force_passages(rows, length):
    def get_ngrams(text):
        words = (text or "").encode().split()
        return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    for doc_id, text in rows:
        repeat_starts = (
            i for i, ngram in enumerate(get_ngrams(text)) if counts[ngram] > 1
        )
        yield doc_id, positions_to_spans(
            {i for start in repeat_starts for i in range(start, start + length)}
        )


def outcome(result_df):
    for row in result_df.collect():
        yield row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(16, 1 << 14), (16, 50), (1, 1 << 14)]
)
def test_random_texts_match_brute_force(spark, length, group_bytes):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 90))) for _ in range(40)]
    rows = [
        *enumerate(texts),
        (50, None),
        (51, ""),
        (None, random_text(9, 1)),
        (1, random_text(9, 2)),
    ]
    rows += [(52, random_text(9, 3))] * 2

    result_df = remove_repeated_bytes(
        documents(spark, rows), length, group_bytes=group_bytes
    )

    assert bag(outcome(result_df)) == bag(brute_force(rows, length))


def test_long_repeat_edge_cases_match_brute_force(spark, every_key_is_hot):
    passage = random_text(70, 1)
    ascii_text = random_text(99, 2).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{random_text(30, 100 + seed)}{passage}{random_text(30, 200 + seed)}"
            for seed in range(60)
        ),
        *[random_text(80, 3)] * 30,
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
        f"<{ascii_text[::-1][:399]}>",
        f"[{ascii_text[::-1][:399]}]",
        "z" * 400,
        "y" * 401,
        "start " + "loop " * 300 + "end",
        random_text(20_000, 4)
        + random_text(60, 5)
        + random_text(10, 6)
        + random_text(60, 5),
    ]
    rows = list(enumerate(texts))

    result_df = remove_repeated_bytes(
        documents(spark, rows), group_bytes=4000, shard_bytes=20_000
    )

    assert bag(outcome(result_df)) == bag(brute_force(rows, 400))


def test_reports_repeated_passages_below_removal_threshold(spark):
    shared, at_threshold, below_threshold, intra_doc = (
        [f"{prefix}{i}" for i in range(60)] for prefix in "abcé"
    )
    texts = [
        *(
            " ".join([random_text(seed, seed), *shared, random_text(9, 100 + seed)])
            for seed in range(40)
        ),
        " ".join(["before", *at_threshold[:51]]),
        "\t\n".join([*at_threshold[:51], "after"]),
        " ".join(["before", *below_threshold[:50]]),
        " ".join([*below_threshold[:50], "after"]),
        " ".join([*intra_doc, random_text(20_000, 99), *intra_doc]),
    ]
    rows = [*enumerate(texts), (50, None), (51, ""), (None, texts[0][:-9])]
    rows += [(52, random_text(90, 98))] * 2

    result_df = remove_repeated_bytes(
        documents(spark, rows), passage_words=51, group_bytes=3000
    )

    actual = [
        (row.doc_id, list(map(tuple, row.passages))) for row in result_df.collect()
    ]
    assert bag(actual) == bag(brute_force_passages(rows, 51))
    assert [dict(actual)[doc_id] for doc_id in range(40, 44)] == [
        [(1, 52)],
        [(0, 51)],
        [],
        [],
    ]
    assert bag(outcome(result_df)) == bag(brute_force(rows, 400))


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
    assert remove_repeated_bytes(documents(spark, []), passage_words=51).collect() == []
