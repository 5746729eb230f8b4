import math
import random
import re

import pytest

from gradehouse.llm.doubling import remove_repeated_passages
from tests.llm.corpora import bag, documents, random_text, positions_to_spans

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, WORD_PATTERN.findall(text or ""))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(tokenized_docs):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        starts = range(len(words) - window + 1)
        repeat_starts = [
            i for i in starts if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_positions = {
            i + offset for i in repeat_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, remaining_words, positions_to_spans(removed_positions), len(
            words
        ), len(removed_positions)


def outcome(result_df):
    for row in result_df.collect():
        spans = list(map(tuple, row.removed))
        yield row.doc_id, WORD_PATTERN.findall(
            row.text
        ), spans, row.n_words, row.n_removed


@pytest.mark.parametrize(("window", "first_level"), [(13, 4), (5, 3), (1, 4)])
def test_random_texts_match_brute_force(spark, window, first_level):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "é\n\t"], k=rng.randint(0, 70))) for _ in range(80)
    ]
    rows = [(rng.randint(-30, 30), text) for text in texts]
    rows += [
        (None, texts[0]),
        (None, texts[0]),
        rows[1],
        (100, None),
        (101, ""),
        (102, " \n"),
    ]

    result_df = remove_repeated_passages(
        documents(spark, rows),
        window,
        first_level=first_level,
        last_level=window,
        block_bytes=900,
    )

    assert bag(outcome(result_df)) == bag(brute_force(rows, window))


def test_doubling_continues_until_no_repeats_remain(spark):
    rows = [
        (1, f"{random_text(60, 1)} {random_text(100_000, 2)}"),
        (2, f"own  start\n{random_text(60, 1)}\n\nown\tend"),
        (3, random_text(13, 1)),
        (4, random_text(12, 1)),
        (5, f"{random_text(20, 5)} {random_text(20, 5)}"),
        *((doc_id, random_text(30, 6)) for doc_id in range(10, 300)),
    ]

    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=200_000)
    results_by_id = {row.doc_id: row for row in result_df.collect()}

    assert bag(outcome(result_df)) == bag(brute_force(rows, 13))
    expected_longest = {1: 0, 2: 52, 3: 13, 4: 0, 5: 0, 10: 0, 11: 26}
    assert {
        doc_id: results_by_id[doc_id].longest_repeat for doc_id in expected_longest
    } == expected_longest
    assert results_by_id[2].text == "own  start\nown\tend"
    assert results_by_id[1].text == rows[0][1]


def generate_spliced_texts(count, seed):
    """Generate texts from slices of earlier texts, so that repeats start inside other repeats."""
    rng = random.Random(seed)
    texts = [random_text(70, seed).split()]
    for _ in range(count):
        slices = [
            (words, rng.randrange(len(words))) for words in rng.choices(texts, k=2)
        ]
        texts.append(
            [word for words, start in slices for word in words[start : start + 30]]
        )
    return [(rng.randrange(count), " ".join(words)) for words in texts + texts[::4]]


def test_longest_repeats_match_brute_force(spark):
    rows = generate_spliced_texts(60, 1)
    longest_repeats = [0] * len(rows)
    for length in (3, 6, 12, 24, 48):
        removed_counts = (result[-1] for result in brute_force(rows, length))
        longest_repeats = [
            length if count else previous
            for count, previous in zip(removed_counts, longest_repeats)
        ]

    result_df = remove_repeated_passages(documents(spark, rows), 3, block_bytes=4000)

    expected = [(doc_id, length) for (doc_id, _), length in zip(rows, longest_repeats)]
    assert bag(result_df.select("doc_id", "longest_repeat").collect()) == bag(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    result_df = remove_repeated_passages(documents(spark, rows))

    assert bag(outcome(result_df)) == bag(brute_force(rows, 13))
