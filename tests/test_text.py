"""Tests for cleaning extracted page text. All malformed inputs are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import col

from gradehouse.functions import text
from tests.support.builders import make_df


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.rejoin_split_words,
            {
                "Logi ka": "Logika",
                "a b c": "ab c",
                "a\u00a0b": "ab",
                "a  b": "a  b",
                "é b A B": "é b A B",
            },
        ),
        (
            text.detach_conjunctions,
            {
                "Medan": "Me dan",
                "AIRDAN.": "AIR DAN.",
                "xkedan": "x ke dan",
                "xdanke": "xdan ke",
            },
        ),
        (
            text.detach_conjunctions,
            {value: value for value in ("dan", "Medané", "Medan_", "édan", "Medan2")},
        ),
        (
            text.split_camel_case,
            {"KalkulusDasar": "Kalkulus Dasar", "IoT": "Io T", "éA": "éA"},
        ),
        (
            text.collapse_whitespace,
            {"\n a \t b\u2003c\u00a0": "a b c", " ": "", "a\u200bb": "a\u200bb"},
        ),
        (
            text.clean_page,
            {
                "Internet of Things": "Internetof Things",
                "Air dan\nApi": "Air dan Api",
                None: "",
            },
        ),
    ],
)
def test_cleaning_functions_return_expected_text(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def detach_words_sequentially(value, words):
    for word in words:
        split_positions = [
            start
            for start in range(1, len(value))
            if value[start - 1] in string.ascii_letters
            and value[start:].lower().startswith(word)
            and not value[start + len(word) :][:1].replace("_", "x").isalnum()
        ]
        for start in reversed(split_positions):
            value = f"{value[:start]} {value[start:]}"
    return value


@pytest.mark.parametrize("words", [text.CONJUNCTIONS, ("pada", "kepada", "ke"), ()])
def test_detach_conjunctions_matches_sequential_reference(spark, words):
    rng = random.Random(1)
    tokens = [
        *text.CONJUNCTIONS * 3,
        "DAN",
        "Ke",
        "a",
        "n",
        "sert",
        "pa",
        " ",
        "é",
        "_",
        "1",
        ".",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(4000)]

    detached = apply(
        spark, lambda value: text.detach_conjunctions(value, words), values
    )

    assert detached == [detach_words_sequentially(value, words) for value in values]


def test_clean_page_changes_only_whitespace(spark):
    rng = random.Random(2)
    pages = [
        "".join(rng.choices("adnkeDAN \n\t\u00a0é1/$\\", k=40)) for _ in range(500)
    ]

    cleaned = apply(spark, text.clean_page, pages)

    assert ["".join(page.split()) for page in cleaned] == [
        "".join(page.split()) for page in pages
    ]


def test_assemble_document_cleans_pages_independently_and_appends_newlines(spark):
    documents = [["A", None, "B"], ["Logi", "ka \n"], [], None]

    assembled = apply(spark, text.assemble_document, documents, "array<string>")

    assert assembled == ["A\n\nB\n", "Logi\nka\n", "", ""]


def test_matches_label_ignores_case_and_accents_but_not_whitespace(spark):
    labels = [
        "Putus Studi",
        "PUTUS STUDÍ",
        "putus studi\u0301",
        "Putus\u00a0Studi",
        "Putus Studi ",
        None,
    ]

    matches = apply(
        spark, lambda label: text.matches_label(label, "Putus Studi"), labels
    )

    assert matches == [True, True, True, False, False, None]
