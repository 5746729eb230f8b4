"""The array code inside tasks, against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradehouse.llm import arrays
from gradehouse.llm.lyndon import build_suffix_arrays
from gradehouse.llm.probminhash import (
    WeightedShingleSets,
    probability_jaccard,
    compute_signatures,
)
from gradehouse.llm.suffix_search import END, SuffixIndex
from tests.llm.corpora import random_text

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
fragments = st.sampled_from([b"\0", b"a", b"b", b"ab", b"aab", b"\xff"])
repetitive_bytes = st.lists(fragments).map(b"".join)
tokens = st.lists(st.integers(1, 3), max_size=60)


@hypothesis_settings
@given(st.lists(st.text("ab \t\n\0é\xa0", max_size=80), min_size=1))
def test_words_and_their_hashes(texts):
    words = arrays.TokenizedBatch(pa.array(["sliced off", *texts])[1:])
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.stops)]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]

    assert found == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(found))
        == len(set(words.hashes()))
        == len(set(zip(found, words.hashes())))
    )


def test_long_words_that_differ_in_one_byte_differ_in_hash():
    spellings = [
        "a" * at + "b" + "a" * (size - at)
        for size in range(45)
        for at in range(size + 1)
    ]

    assert len(set(arrays.TokenizedBatch(pa.array(spellings)).hashes())) == len(
        spellings
    )


@hypothesis_settings
@given(st.lists(repetitive_bytes | st.binary(), min_size=1, max_size=6))
def test_grouping_sorts_the_suffixes_of_every_text(texts):
    data, bounds = arrays.flatten_bytes(pa.array(texts))
    expected = [
        start + place
        for start, text in zip(bounds, texts)
        for place in sorted(range(len(text)), key=lambda at: text[at:])
    ]

    assert build_suffix_arrays(data, bounds).tolist() == expected


@hypothesis_settings
@given(st.lists(tokens, min_size=1, max_size=4), tokens.filter(len))
def test_binary_search_finds_the_longest_match_and_all_its_places(texts, phrase):
    corpus = [token for text in texts for token in (*text, END)]
    index = SuffixIndex(np.array(corpus), len(phrase))
    test = np.array([*phrase, END])
    start = [0]

    def places(size):
        starts = (at for at, token in enumerate(corpus) if token != END)
        return [at for at in starts if corpus[at : at + size] == phrase[:size]]

    longest = index.longest(test, np.array(start), np.array([len(phrase)]))
    (low,), (high,) = index.ranks(test, np.array(start), longest)

    assert longest[0] == max(
        size for size in range(len(phrase) + 1) if not size or places(size)
    )
    assert sorted(index.order[low:high]) == places(longest[0])


@hypothesis_settings
@given(st.text("abcd", min_size=1), st.text("bcde", min_size=1))
def test_probability_jaccard_follows_its_definition(one, other):
    x, y = Counter(one), Counter(other)
    expected = sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)
    bags = WeightedShingleSets.of(pa.array([" ".join(one), " ".join(other)]), 1)

    assert probability_jaccard(bags[0], bags[1]) == pytest.approx(expected)


@pytest.mark.parametrize(
    "pair",
    [
        ("a a a a a a a a b c", "a b c"),
        ("a b", "a a b b"),
        ("a b c d", "c d e"),
        (random_text(3000, 1) + " x" * 2000, random_text(3000, 1) + " x"),
    ],
    ids=["weights", "scaled", "sets", "large"],
)
def test_signatures_agree_as_often_as_the_weighted_similarity_says(pair):
    bags = WeightedShingleSets.of(pa.array(pair), 1)
    one, other = compute_signatures(bags, 4096)

    assert np.mean(one == other) == pytest.approx(
        probability_jaccard(bags[0], bags[1]), abs=0.03
    )


def test_a_signature_does_not_depend_on_its_batch():
    texts = [random_text(200, 1), "", random_text(7, 2)]
    together = compute_signatures(WeightedShingleSets.of(pa.array(texts), 5), 64)

    for text, signature in zip(texts, together):
        assert (
            compute_signatures(WeightedShingleSets.of(pa.array([text]), 5), 64)
            == signature
        ).all()
