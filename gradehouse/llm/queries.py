"""Jobs that run the operators on a data directory with production settings.

Where an operator returns full texts, its job returns counts and a SHA-256 digest per document,
so that two runs can be compared without storing their output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from gradehouse import storage
from gradehouse.llm import chat, vocabularies
from gradehouse.llm.centroids import cluster_embeddings
from gradehouse.llm.decontamination import find_contamination
from gradehouse.llm.doubling import remove_repeated_passages
from gradehouse.llm.license_scan import scan_licenses
from gradehouse.llm.mixing import assign_cyclic_weights, plan_mix
from gradehouse.llm.near_duplicates import cluster_near_duplicates
from gradehouse.llm.repeated_bytes import remove_repeated_bytes
from gradehouse.llm.repetition import repetition_report
from gradehouse.llm.surrogates import surrogate_report
from gradehouse.llm.token_alignment import SCORE_COLUMNS, index_alignments
from gradehouse.llm.url_templates import ALLOW, BLOCK, Rule

PASSAGE_WORDS = 51
SOURCE_WEIGHTS = 1, 2, 3
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Licence names and their labels. The report counts every occurrence, even inside a longer name.
BASE_LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_SMALL_TABLE_BYTES = 64 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.escape_glob(_table_path(data_dir, table)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is a few small files."""
    docs = read(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    file_system, path = storage.get_fs_and_path(
        spark, _table_path(data_dir, "documents")
    )
    is_small = file_system.getContentSummary(path).getLength() <= _SMALL_TABLE_BYTES
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def get_surrogate_key(spark: SparkSession) -> str | None:
    """Return the secret key for generating surrogates from the session config, or None if unset."""
    return spark.conf.get("spark.gradehouse.surrogate.secret", None)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    report = surrogate_report(read_documents(spark, data_dir), get_surrogate_key(spark))
    kinds = array_join(sort_array(array_distinct("replaced.kind")), ",")
    return report.select(
        "doc_id", "text", _size_as("replaced", "n_replaced"), kinds.alias("kinds")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 13-word windows seen in earlier documents."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    report = repetition_report(read_documents(spark, data_dir))
    coverage_columns = [name for name in report.columns if name.startswith("dup_")]
    return report.select(*report.drop(*coverage_columns).columns, *coverage_columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, matched items and longest match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    count_columns = "doc_id", "n_words", "n_hit", _size_as("items", "n_items")
    return contamination.select(
        *count_columns, digest, "contaminated", "longest_words", "longest_start"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 400-byte substrings duplicated in the corpus.

    A passage of over 50 words can be shorter than 400 bytes. ``n_passages`` counts the duplicated
    passages of over 50 words, removed or not, and ``n_repeated_words`` counts the words in them.
    """
    passage_lengths = transform(
        "passages", lambda passage: passage["stop"] - passage["start"]
    )
    repeated_word_count = aggregate(
        passage_lengths, lit(0).cast("long"), lambda acc, x: acc + x
    )
    docs = read_documents(spark, data_dir)
    return remove_repeated_bytes(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size_as("removed", "n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _size_as("passages", "n_passages"),
        repeated_word_count.alias("n_repeated_words"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with distance, inertias and centroid digest."""
    clustering = cluster_embeddings(read(spark, data_dir, "embeddings"))
    centroid_strings = [
        ",".join(map(str, point)) for point in clustering.centroids.points
    ]

    def lookup_by_cluster(values: list, element_type: str) -> Column:
        return get(lit(values).cast(f"array<{element_type}>"), "cluster")

    return clustering.members.select(
        "*",
        lookup_by_cluster(list(clustering.inertias), "long").alias("cluster_inertia"),
        lit(clustering.inertia).cast("long").alias("inertia"),
        sha2(lookup_by_cluster(centroid_strings, "string"), 256).alias(
            "centroid_sha256"
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the three most common licences per document and report what all its findings allow."""
    label_by_phrase = map_from_arrays(
        *(lit(list(values)) for values in zip(*BASE_LICENSE_NAMES.items()))
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_LICENSE_NAMES)
    )
    base_labels = transform("base.phrase", lambda phrase: label_by_phrase[phrase])

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_findings
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _size_as("base", "n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(concat(base_labels, "labels")).alias("labels"),
        "score",
        "expression",
        array_join("duties", ",").alias("duties"),
        "allowed",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the byte-level BPE and SentencePiece tokenizations of each document.

    Vocabularies are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    index = index_alignments(
        read_documents(spark, data_dir),
        vocabularies.load_byte_level_bpe(vocab_dir / "byte_bpe_50k.json"),
        vocabularies.load_sentencepiece(vocab_dir / "piece_bpe_32k.model"),
        stored=lambda groups: when(groups == "", "").otherwise(sha2(groups, 256)),
    )
    digest = col("groups").alias("groups_sha256")
    return index.scored_documents().select(
        "doc_id", "n_a", "n_b", "n_groups", *SCORE_COLUMNS, digest
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns``, then parse each conversation back and hash the result."""
    template = chat.ChatTemplate()
    formatted = col("formatted")
    lines = transform(
        template.turns(formatted),
        lambda turn: format_string("%s\n%s\n", turn.role, turn.text),
    )
    parsed_segment = struct(
        "segment",
        lines.alias("lines"),
        chat.extract_loss_masked_text(formatted, col("loss_mask"), template).alias(
            "trained"
        ),
    )
    conversations = (
        chat.format_conversations(chat.build_text_messages(turns), template)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(parsed_segment)).alias("segments"),
            F.sum(length(formatted)).alias("formatted_chars"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    all_lines = flatten("segments.lines")
    loss_text = array_join("segments.trained", "")
    return conversations.select(
        "conv_id",
        _size_as(all_lines, "n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def _table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _size_as(items: Column | str, name: str) -> Column:
    return size(items).cast("long").alias(name)
