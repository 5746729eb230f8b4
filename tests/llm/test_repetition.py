import random
import re
from collections import Counter

from gradehouse.llm.repetition import drop_repetitive, repetition_report
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    bag,
    documents,
    random_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text):
    words = WORD_PATTERN.findall(text)

    def get_repeated_ngram_words(length):
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        counts = Counter(ngrams)
        repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return [
            words[i]
            for i in {
                start + offset for start in repeat_starts for offset in range(length)
            }
        ]

    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        line_counts.total() - len(line_counts),
        len(get_repeated_ngram_words(3)),
        sum(
            (count - 1) * len("".join(WORD_PATTERN.findall(line)))
            for line, count in line_counts.items()
        ),
        *(len("".join(get_repeated_ngram_words(length))) for length in (3, 5, 7, 10)),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "é日 ",
        "b",
        "\n",
        " \n",
        "\r\n",
        "<#> ",
        "\t",
        "\xa0",
        "a b c d e f\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "x",
        "x",
        random_text(150_000, 1) + "\n" + random_text(900, 1),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]

    report_df = repetition_report(documents(spark, rows)).drop("base_failed", "kept")

    assert bag(report_df.collect()) == bag(
        (doc_id, *expected_metrics(text or "")) for doc_id, text in rows
    )


def test_flags_and_drops_short_or_repetitive_documents(spark):
    header = random_text(9, 1)
    block = random_text(23, 2)
    texts = {
        "plain": random_text(50, 3),
        "header again as footer": f"{header}\n{random_text(45, 4)}\n{header}",
        "short": random_text(49, 5),
        "null": None,
        "loop": "buy it now " * 40,
        "long block twice": f"{block} {random_text(54, 6)} {block}",
        "menu lines": "".join(
            f"{random_text(2, seed)}\n{'navigation' * 2}\n" for seed in range(20)
        ),
    }
    docs_df = documents(spark, list(enumerate(texts.values())))

    quality_flags = (
        repetition_report(docs_df)
        .orderBy("doc_id")
        .select("base_failed", "kept")
        .collect()
    )

    assert dict(zip(texts, map(tuple, quality_flags))) == {
        "plain": (False, True),
        "header again as footer": (False, True),
        "short": (True, False),
        "null": (True, False),
        "loop": (True, False),
        "long block twice": (False, False),
        "menu lines": (False, False),
    }
    assert sorted(row.doc_id for row in drop_repetitive(docs_df).collect()) == [0, 1]
    assert_extra_columns_preserved(drop_repetitive(docs_df), docs_df)


def test_empty_table(spark):
    assert repetition_report(documents(spark, [])).collect() == []
