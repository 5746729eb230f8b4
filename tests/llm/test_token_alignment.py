"""Test token alignments and their index against a reference that encodes each text in full."""

import os
import random
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gradehouse.llm import aligner, vocabularies
from gradehouse.llm.pair_bitmaps import SLOTS, SparseBitmaps
from gradehouse.llm.token_alignment import index_alignments, parse_groups
from tests.llm.corpora import bag, documents, random_text

COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
TEXT_FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85  　.,'7é日я🎓",
    "the",
    "'s",
    "ing",
    "<s>",
    "<0x41>",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<unk>", "é", "    ", "«", "…", "�"]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def both_vocabularies():
    return (
        vocabularies.load_byte_level_bpe(tokenizer_path("byte_bpe_50k.json")),
        vocabularies.load_sentencepiece(tokenizer_path("piece_bpe_32k.model")),
    )


@cache
def both_tokenizers():
    tokenizer_a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )


def aligned(text):
    """Compute the expected token counts, alignment groups and links from byte offsets."""
    tokenizer_a, tokenizer_b = both_tokenizers()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_a = encoding.ids
    ids_b = tokenizer_b.encode(text or "")
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(ids_b, tokenizer_b.id_to_piece(ids_b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return 0, 0, [], []
    sizes = [len(token) for token in encoding.tokens], [
        len(piece) for piece in piece_bytes
    ]
    byte_to_token = (
        [pos for pos, size in enumerate(side) for _ in range(size)] for side in sizes
    )
    links = [(ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(*byte_to_token))]
    ends_a, ends_b = (
        {end: n for n, end in enumerate(accumulate(s, initial=0))} for s in sizes
    )
    boundaries = sorted(ends_a.keys() & ends_b.keys())
    groups = [
        (ids_a[ends_a[start] : ends_a[stop]], ids_b[ends_b[start] : ends_b[stop]])
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    return len(ids_a), len(ids_b), groups, links


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force(rows):
    """Compute the expected ``COLUMNS`` values per document and counts per token pair."""
    alignments = [(doc_id, *aligned(text)) for doc_id, text in rows]
    doc_counts = Counter(pair for *_, links in alignments for pair in set(links))
    link_counts = Counter(pair for *_, links in alignments for pair in links)
    max_counts = {
        a: count
        for (a, _), count in sorted(doc_counts.items(), key=lambda item: item[1])
    }
    best_pairs = {
        pair for pair, count in doc_counts.items() if count == max_counts[pair[0]]
    }
    scored = [
        (
            doc_id,
            n_a,
            n_b,
            len(groups),
            len(links),
            sum(pair in best_pairs for pair in links),
        )
        + (sum(doc_counts[pair] for pair in links), serialize_groups(groups))
        for doc_id, n_a, n_b, groups, links in alignments
    ]
    return scored, [
        (*pair, doc_counts[pair], link_counts[pair], pair in best_pairs)
        for pair in doc_counts
    ]


def generate_edge_case_texts(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_per_word_alignment_matches_full_text_alignment(monkeypatch, by_word):
    monkeypatch.setattr(aligner, "_REMEMBERED_BYTES", 500_000)
    vocab_a, vocab_b = both_vocabularies()
    assert vocab_a.keeps_words_apart and vocab_b.keeps_words_apart
    align = aligner.Aligner(replace(vocab_a, keeps_words_apart=by_word), vocab_b)

    for seed in range(6):
        texts = [*generate_edge_case_texts(1000, seed), "a ▁ b", "a▁"]
        columns, pairs, doc_indices = align(pa.array(texts))

        expected = list(map(aligned, texts))
        assert columns["groups"].to_pylist() == [
            serialize_groups(alignment[2]) for alignment in expected
        ]
        links = [
            (n, a, b) for n, alignment in enumerate(expected) for a, b in alignment[3]
        ]
        assert list(zip(doc_indices, *divmod(pairs, 1 << aligner.ID_BITS))) == links


@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from([0, 1, 2**44 - 1]),
            st.sampled_from([0, 1, 63, 64, SLOTS - 1]),
        ),
        st.integers(1, 70),
    )
)
def test_merged_bitmaps_preserve_documents_and_link_counts(occurrences):
    pairs, slots = (
        np.array([*Counter(occurrences).elements()], np.int64).reshape(-1, 2).T
    )
    is_even = slots % 2 == 0
    parts = [
        SparseBitmaps.of_links(pairs[mask], slots[mask]) for mask in (is_even, ~is_even)
    ]

    postings = pa.table(SparseBitmaps.merged(parts).postings())

    unique_pairs, link_counts = np.unique(pairs, return_counts=True)
    assert postings["links"].to_pylist() == list(link_counts)
    assert postings["documents"].to_pylist() == [
        len(set(slots[pairs == p])) for p in unique_pairs
    ]
    (sums,) = SparseBitmaps.of_postings(postings).sums_over_links(
        unique_pairs, np.array([unique_pairs % 7])
    )
    assert list(sums) == list(np.bincount(slots, pairs % 7, SLOTS))


@pytest.mark.parametrize(
    "sizes", [{}, {"slice_bytes": 8192, "shard_words": 50}], ids=str
)
def test_scores_and_counts_match_brute_force(spark, all_plans, sizes):
    texts = [
        *generate_edge_case_texts(300, 9),
        *(random_text(40, seed % 50) for seed in range(150)),
        "x" * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (900, None),
        (901, ""),
        (None, "the"),
        (903, "not▁spelt"),
    ]
    rows += [(904, random_text(30_000, 1) + " again" * 5000), *rows[:5]]
    expected_scores, expected_counts = brute_force(rows)

    index = index_alignments(
        documents(spark, rows).coalesce(3), *both_vocabularies(), **sizes
    )

    scored_df = index.scored_documents()
    assert bag(scored_df.select(*COLUMNS).collect()) == bag(expected_scores)
    assert bag(index.pair_counts().collect()) == bag(expected_counts)
    assert not [
        line for line in all_plans(scored_df).splitlines() if "Cartesian" in line
    ]


def test_task_starts_new_shard_when_documents_exceed_slots(spark):
    docs_df = spark.range(SLOTS + 10, numPartitions=1).selectExpr(
        "id AS doc_id", "'the' AS text"
    )

    index = index_alignments(docs_df, *both_vocabularies())

    assert index.postings.count() == 2
    sums_df = index.scored_documents().groupBy("count_sum").count()
    assert bag(sums_df.collect()) == [(SLOTS + 10, SLOTS + 10)]


def test_groups_decode_to_original_text_in_both_vocabularies(spark):
    token_bytes_a, token_bytes_b = (
        vocab.spellings.to_pylist() for vocab in both_vocabularies()
    )
    docs_df = documents(spark, [(1, "Größe 🎓 matters"), (2, "")]).coalesce(1)
    alignments_df = index_alignments(docs_df, *both_vocabularies()).alignments.orderBy(
        "doc_id"
    )

    (groups,), (empty_groups,) = alignments_df.select(
        parse_groups(alignments_df.groups)
    ).collect()

    group_bytes = [b"".join(token_bytes_a[i] for i in group.a) for group in groups]
    assert group_bytes == [
        b"".join(token_bytes_b[i] for i in group.b) for group in groups
    ]
    assert (b"".join(group_bytes).decode(), empty_groups) == (" Größe 🎓 matters", [])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens_has_no_pairs(spark, rows):
    index = index_alignments(documents(spark, rows), *both_vocabularies())

    assert (
        bag(index.scored_documents().select(*COLUMNS).collect()) == brute_force(rows)[0]
    )
    assert index.pair_counts().collect() == []
