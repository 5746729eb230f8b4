import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from gradehouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from gradehouse.llm.shard_index import ShardIndex
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    bag,
    documents,
    random_text,
    positions_to_spans,
    words,
)
from tests.support.builders import plan_of


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window):
    suffixes = [split(item)[i:] for _, item in items for i in range(len(split(item)))]
    for doc_id, text in rows:
        doc_words, hit_positions, item_ids, matches = split(text), set(), set(), []
        for item_id, item in items:
            item = split(item)
            ngram_size = min(window, len(item))
            ngrams = {
                tuple(item[i : i + ngram_size])
                for i in range(len(item) - ngram_size + 1)
                if ngram_size
            }
            for i in range(len(doc_words)):
                if tuple(doc_words[i : i + ngram_size]) in ngrams:
                    hit_positions.update(range(i, i + ngram_size))
                    item_ids.add("" if item_id is None else str(item_id))
                    common_prefixes = (
                        commonprefix([doc_words[i:], suffix]) for suffix in suffixes
                    )
                    matches.append((-max(map(len, common_prefixes)), i))
        negated_length, start = min(matches, default=(0, None))
        yield doc_id, len(doc_words), positions_to_spans(hit_positions), len(
            hit_positions
        ), sorted(item_ids), bool(hit_positions), -negated_length, start


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_random_texts_match_brute_force(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(max_words):
        return "".join(
            rng.choices(["a ", "A, ", "É\n", "é_", "7-"], k=rng.randint(3, max_words))
        )

    rows = [(doc_id, generate_text(40)) for doc_id in range(120)]
    rows += [
        rows[0],
        (0, generate_text(40)),
        (None, generate_text(40)),
        (200, None),
        (201, ""),
        (202, "?!"),
    ]
    items = [(item_id, generate_text(12)) for item_id in range(5, 17)]
    items += [
        items[0],
        (5, generate_text(9)),
        (None, generate_text(9)),
        (30, None),
        (31, "..."),
        (32, "unknown"),
    ]

    args = documents(spark, rows), benchmark(spark, items), 5

    actual = find_contamination(*args, block_bytes=block_bytes)
    actual = [
        (*row[:2], list(map(tuple, row.hits)), *row[3:]) for row in actual.collect()
    ]

    assert bag(actual) == bag(brute_force(rows, items, 5))
    clean_df = drop_contaminated(*args, block_bytes=block_bytes).select("doc_id")
    assert bag(clean_df.collect()) == bag(row[:1] for row in actual if not row[2])


def test_drops_only_documents_with_ten_consecutive_matching_words(spark):
    item_words = words(30, 1)
    rows = [
        (1, f"{random_text(200_000, 2)} {', '.join(item_words[7:17])}!"),
        (2, " ".join(item_words[7:16])),
        (3, " ".join(item_words[16:25])),
        (3, " ".join(item_words)),
        (None, None),
    ]
    docs_df = documents(spark, rows)

    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, " ".join(item_words))]))

    assert bag(row[:2] for row in clean_df.collect()) == bag(
        [rows[1], rows[2], rows[4]]
    )
    assert_extra_columns_preserved(clean_df, docs_df)
    assert "Exchange" not in plan_of(clean_df)


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_finds_longest_match_per_suffix_across_shards(spark, block_bytes):
    rows = [(9, "x b c d e"), (4, "a b c"), (7, "x x b c d e x"), (2, "d e f")]
    docs_df = documents(spark, rows).repartition(4)
    benchmark_df = benchmark(spark, [(1, "a b c d e f")])

    matches_df = longest_matches(
        docs_df, benchmark_df, min_words=3, block_bytes=block_bytes
    )

    assert bag(matches_df.collect()) == [
        ("1", 0, 3, 4, 0),
        ("1", 1, 4, 7, 2),
        ("1", 2, 3, 7, 3),
        ("1", 3, 3, 2, 0),
    ]


def test_documents_are_read_once_regardless_of_block_count(spark):
    rows = [(1, "a b"), (2, "c d"), (3, "b c d e")]
    items = [(1, "a b unknown c d"), (2, "c d e"), (3, "b c")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, rows).select("doc_id", "text").coalesce(1)
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)

    report_df = find_contamination(docs_df, benchmark(spark, items), 3, block_bytes=10)

    assert sorted(report_df.select("doc_id", "n_hit").collect()) == [
        (1, 0),
        (2, 0),
        (3, 4),
    ]
    assert rows_read.value == len(rows)


def test_shard_prefilter_accepts_present_ngrams_and_rejects_absent_ones():
    shard = ShardIndex.of(pa.record_batch({"text": [" ".join(map(str, range(5000)))]}))
    starts = np.arange(1, 4990)
    lengths = np.full(4989, 10)

    assert shard.may_hold(shard.tokens, starts, lengths).all()
    assert not shard.may_hold(shard.tokens[::-1], starts, lengths).any()


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    empty_df = documents(spark, [])

    assert find_contamination(empty_df, benchmark(spark, [(1, "a")])).collect() == []
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 2
    assert longest_matches(docs_df, benchmark(spark, [])).collect() == []
