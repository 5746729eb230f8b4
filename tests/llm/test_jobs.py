"""Integration tests that run the corpus jobs and pipeline against data directories."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gradehouse.llm import queries, sql
from gradehouse.runtime import materialize
from tests.llm import test_near_duplicates, test_repeated_bytes, test_token_alignment
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    bag,
    documents,
    random_text,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow|ExistingRDD"


def write_data_dir(data_dir, doc_rows, benchmark_rows):
    pq.write_table(
        pa.Table.from_pylist(doc_rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(benchmark_rows), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory):
    doc_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    doc_rows += [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "The\tAND \n"},
    ]
    benchmark_rows = pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    benchmark_rows += [
        {"item_id": 1000, "text": "the and"},
        {"item_id": 1001, "text": None},
    ]
    return write_data_dir(tmp_path_factory.mktemp("corpus"), doc_rows, benchmark_rows)


@pytest.fixture(scope="module")
def odd_rows(odd_dir):
    return run_sql("SELECT doc_id, text FROM documents", odd_dir)[1]


@pytest.mark.parametrize(
    "name",
    "repeated_passages repetition_quality benchmark_overlap source_mix document_licenses".split(),
)
def test_job_matches_reference_sql(spark, odd_dir, name):
    reference_sql = getattr(sql, name.upper())
    result_df = getattr(queries, name)(spark, odd_dir)
    compared_columns = result_df.columns[: len(run_sql(reference_sql, odd_dir)[0])]

    assert_matches_sql(result_df.select(compared_columns), reference_sql, odd_dir)


def test_repeated_bytes_match_brute_force(spark, odd_dir, odd_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in test_repeated_bytes.brute_force(
            odd_rows, 400
        )
    ]
    for i, (_, passages) in enumerate(
        test_repeated_bytes.brute_force_passages(odd_rows, 51)
    ):
        expected[i] += len(passages), sum(stop - start for start, stop in passages)

    assert bag(queries.repeated_bytes(spark, odd_dir).collect()) == bag(expected)


def test_embedding_clusters_match_reference_sql(spark, small_dir):
    columns, expected = run_sql(sql.EMBEDDING_CLUSTERS, small_dir)

    clusters_df = queries.embedding_clusters(spark, small_dir)

    assert clusters_df.dtypes == [
        (name, dtype.replace("integer", "int")) for name, dtype in columns
    ]
    assert_same_rows(clusters_df.collect(), expected)


def test_token_alignments_match_brute_force(spark, odd_dir, odd_rows):
    scored_rows, _ = test_token_alignment.brute_force(odd_rows)
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in scored_rows
    ]

    assert bag(queries.token_alignments(spark, odd_dir).collect()) == bag(expected)


def test_near_duplicates_match_brute_force(spark, odd_dir, odd_rows, all_plans):
    clusters_df = queries.near_duplicates(spark, odd_dir).drop("kept")

    assert bag(clusters_df.collect()) == bag(test_near_duplicates.brute_force(odd_rows))
    assert not re.search("Cartesian|NestedLoop", all_plans(clusters_df))


def test_replaces_all_pii_without_python_operators(spark, odd_dir, odd_rows, all_plans):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{16,}"
    )
    result_df = queries.surrogate_texts(spark, odd_dir)
    masked_texts = {row.doc_id: row.text for row in result_df.collect()}

    assert any(pii_pattern.search(text or "") for _, text in odd_rows)
    for doc_id, text in odd_rows:
        pii_values = pii_pattern.findall((text or "").lower())
        assert not any(value in masked_texts[doc_id].lower() for value in pii_values)
        assert pii_values or masked_texts[doc_id] == text
    assert not re.search(PYTHON_OPERATOR_PATTERN, all_plans(result_df))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic.
    texts = {
        1: random_text(80, 1),
        2: f"{random_text(80, 1)} again",
        3: f"{random_text(80, 3)} {random_text(12, 99)}",
        4: f"{random_text(79, 4)} ann@example.com",
        5: "spam and eggs " * 30,
        6: None,
        7: random_text(80, 7),
    }
    doc_rows = [
        {"doc_id": doc_id, "text": text, "source": None if doc_id == 7 else "web"}
        for doc_id, text in texts.items()
    ]
    benchmark_rows = [{"item_id": 1, "text": random_text(12, 99)}]

    mix_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, doc_rows + doc_rows[:1], benchmark_rows)
    )
    rows = mix_df.collect()

    assert mix_df.columns == [*DOCUMENTS_SCHEMA.names, "copy"]
    assert sorted(row.doc_id for row in rows) in ([1, 7, 7], [4, 7, 7])
    assert all("ann@" not in row.text and row.n_chars == len(row.text) for row in rows)


def test_every_stage_preserves_long_text_and_conflicting_column_names(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [], [{"item_id": 1, "text": "a"}])
    text = random_text(60_000, 1)
    docs_df = input_df = documents(spark, [(1, text), (1, text), (None, None)])

    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")

    assert [row.text == text for row in docs_df.collect()] == [True]
    assert_extra_columns_preserved(docs_df, input_df)
    assert corpus_pipeline.quality(
        spark, queries.read_documents(spark, data_dir), data_dir
    ).isEmpty()


def test_pipeline_handles_fully_filtered_corpus(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, [{"doc_id": None}], [{"item_id": 1, "text": "a"}]
    )

    assert corpus_pipeline.run(spark, data_dir).collect() == []
