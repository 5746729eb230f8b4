"""All credentials here are randomly generated test data."""

import random
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import greatest, lit, xxhash64

from gradehouse.llm import secret_scan
from gradehouse.llm.secret_scan import (
    SecretFilter,
    features,
    find_candidates,
    scan_secrets,
)
from tests.llm.corpora import bag, documents, random_text

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
TOKEN = "q7Zr2Lw9Xk4Vb8Nd3Ty6Hs1Jm5Pc0Fg"


def findings(count, seed):
    """Yield labelled secrets and false positives that differ from them in one feature group."""
    rng = random.Random(seed)
    for _ in range(count):
        path = rng.choice(["src/app.py", "ops/.env", None])
        name = rng.choice(["token", "api_key", "password"])
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
        )
        negative_type = rng.choice(
            [None] * 5 + ["length", "steps", "dictionary", "path", "words"]
        )
        if negative_type == "length":
            value *= 12
        elif negative_type == "steps":
            value = (string.digits + string.ascii_letters)[: len(value)]
        elif negative_type == "dictionary":
            value = "".join(
                rng.choices(["Your", "Secret", "Here", "User", "Value", "1"], k=6)
            )
        elif negative_type == "path":
            path = rng.choice(["tests/fixtures.py", "docs/guide.md"])
        elif negative_type == "words":
            name = rng.choice(["commit", "checksum"])
        yield path, f"{random_text(2, rng.random())} {name} = '", value, "'", negative_type is None


@pytest.fixture(scope="module")
def model(spark):
    null_rows = [(None, None, None, None, None), (None, None, None, None, False)]
    return SecretFilter.train(
        spark.createDataFrame([*findings(900, 1), *null_rows], FINDINGS_SCHEMA)
    )


def test_classifies_held_out_findings(spark, model):
    scored = model.score(
        spark.createDataFrame(list(findings(500, 2)), FINDINGS_SCHEMA)
    ).collect()

    for label in (True, False):
        is_correct = [
            (row.score >= 0.5) == label for row in scored if row.is_secret == label
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)
    assert model.forest.numFeatures == len(features())


@pytest.mark.parametrize("count", [1, 200, 9000])
def test_training_sample_selects_distinct_rows_with_lowest_hashes(spark, count):
    df = spark.range(12_000).select(greatest("id", lit(4000)).alias("value"))
    ranked = sorted(set(df.select(xxhash64(lit(7), "value"), "value").collect()))

    sample_df = secret_scan._sample_by_hash(df, count, seed=7)

    assert [row.value for row in sample_df.collect()] == [
        row.value for row in ranked[:count]
    ]


def test_candidates_include_offsets_and_context(spark):
    text = f"😀 token = '{TOKEN}' at https://example.com and {TOKEN[::-1]}\npwd:hunter2hunter2"
    long_text = f"{random_text(100_000, 1)} {TOKEN}"
    rows = [
        (1, text),
        (1, text),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "a" * 99 + " 1: 2"),
    ]

    candidates = find_candidates(
        documents(spark, rows).withColumn("value", lit(1))
    ).collect()

    assert bag((row.doc_id, row.value) for row in candidates) == bag(
        [(1, TOKEN), (1, TOKEN[::-1]), (1, "hunter2hunter2"), (None, TOKEN)]
    )
    for row in candidates:
        doc = text if row.doc_id else long_text
        assert doc[row.start : row.stop] == row.value
        assert doc[: row.start].endswith(row.before) and doc[row.stop :].startswith(
            row.after
        )


def test_passphrases_and_url_passwords_are_candidates(spark):
    text = "url = 'postgres://admin:S3cr3t@db/app'; phrase: \"correct horse battery\""

    candidates = (
        find_candidates(documents(spark, [(1, text)])).orderBy("start").collect()
    )

    assert [text[row.start : row.stop] for row in candidates] == [
        "S3cr3t",
        "correct horse battery",
    ]


def test_features_match_python_reference_including_long_candidate(spark):
    rows = [*findings(40, 3), (None, "", TOKEN * 10_000, "", True)]
    names = "length", "class_changes", "small_steps", "distinct_characters", "digits"

    def compute_expected_features(value):
        def classify_char(char):
            return char.islower(), char.isupper(), char.isdigit()

        pairs, length = list(pairwise(value)), len(value)
        class_changes = sum(classify_char(a) != classify_char(b) for a, b in pairs)
        small_steps = sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairs)
        digits = sum(map(str.isdigit, value))
        return (
            length,
            class_changes / length,
            small_steps / length,
            len(set(value)),
            digits / length,
        )

    actual = (
        spark.createDataFrame(rows, FINDINGS_SCHEMA)
        .select(*map(features().get, names))
        .collect()
    )

    assert list(map(tuple, actual)) == [
        pytest.approx(compute_expected_features(row[2])) for row in rows
    ]


def test_scan_rejects_false_positives_and_omits_secret_values(spark, model):
    rows = [
        (1, f"token = '{TOKEN}'", "src/app.py"),
        (2, f"commit = '{TOKEN}'", "src/app.py"),
        (3, f"token = '{TOKEN}'", "tests/fixtures.py"),
        (4, "token = 'YourSecretValueHere1User'", None),
    ]

    report = scan_secrets(documents(spark, rows), model, path="source").collect()

    assert {row.doc_id: row.is_secret for row in report} == {
        1: True,
        2: False,
        3: False,
        4: False,
    }
    assert TOKEN not in str(report)


def test_empty_tables(spark, model):
    untrained = SecretFilter.train(spark.createDataFrame([], FINDINGS_SCHEMA))

    assert scan_secrets(documents(spark, [(1, TOKEN)]), untrained).first().is_secret
    assert scan_secrets(documents(spark, []), model).collect() == []
