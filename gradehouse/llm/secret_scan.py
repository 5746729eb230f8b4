"""Secret scanning: high-recall regexes find candidates and a random forest drops false positives.

Features cover a candidate's length, character transitions, dictionary word coverage, file path
and surrounding words. The model is trained on labelled findings, so it can learn from a team's
own triage decisions. Scanning shuffles only the candidates, never the document text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gradehouse.llm.corpus import ROW_KEY, CheckpointManager, let_bind, row_key
from gradehouse.llm.entities import API_KEY_PREFIX_PATTERN
from gradehouse.runtime import fit_without_summary

_CONTEXT_CHARS = 48
_SAMPLE_MARGIN_ROWS = 100

# Match passwords in URLs, assigned values, and long tokens that contain a digit.
_USER = r"://[^\s:/@]*+:"
_SIGN = r"[=:][ \t]{0,4}+"
_TOKEN_CHAR_PATTERN = r"[\w+/-]"
_CANDIDATE_PATTERN = (
    rf"{_USER}[^\s/]+(?=@)"
    rf"""|{_SIGN}(?!["']?[\w+:]{{0,24}}+//)(?:"[^"\n]{{8,}}+(?=")|'[^'\n]{{8,}}+(?=')"""
    rf"""|["']?[^\s"'`,;=]{{8,}}+={{0,2}})"""
    rf"|(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{16}})[A-Za-z_+/-]*+\d{_TOKEN_CHAR_PATTERN}*+"
    rf"(?:\.{_TOKEN_CHAR_PATTERN}{{10,}}+){{0,2}}={{0,2}}"
)

# Words commonly found in identifiers and placeholders.
_DICTIONARY = """
    access account admin api app auth base build cache change check class client code config
    connect data default demo dummy enter env error example fake false file from get handler here
    host http index info insert item key list load local login main manager model name new none
    null number object option pass password path placeholder port private public read replace
    request response result sample secret server service session set setting string system test
    text the this time token true type url user util value version word your
""".split()

# Keyword patterns for the surrounding text, by category.
_CONTEXT_PATTERNS = {
    "credential": "api|auth|bearer|credential|key|pass|private|pwd|secret|token",
    "digest": r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha-?\d|uuid|(?:\b|_)id\b",
    "placeholder": "dummy|example|fake|mock|placeholder|sample|test",
}

# File path patterns, by category.
_PATH_PATTERNS = {
    "config": r"\.env|\.(?:cfg|conf|ini|properties|toml|ya?ml)$|config|credential|secret|settings",
    "example": r"doc|example|fixture|mock|readme|sample|test|\.(?:md|rst)$",
    "generated": r"lock|vendor|\.min\.|\.(?:log|map|sum|svg)$",
}


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract candidate secrets. Label these rows to train a :class:`SecretFilter`.

    Returns ``doc_id``, ``path`` (from the column named by ``path``), the ``start:stop`` offsets in
    code points, the ``value``, and the context ``before`` and ``after`` it. Null texts yield no
    candidates, and rows with the same id, path and text are deduplicated. Long texts and
    candidates are not truncated. Other columns are ignored.
    """
    path_col = (col(path) if path else lit(None)).cast("string").alias("path")
    docs = docs.select("doc_id", path_col, "text").filter(col("text").rlike("[0-9=:]"))

    def extract_with_context(gaps: Column) -> Column:
        return transform(
            regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0),
            lambda match, i: struct(
                match.alias("match"),
                (F.length(gaps[i]) + F.length(match)).alias("advance"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("left"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    matches = let_bind(
        split("text", _CANDIDATE_PATTERN),
        lambda gaps: when(size(gaps) > 1, extract_with_context(gaps)),
    )
    candidates = docs.select("*", *row_key()).select(
        "doc_id", "path", *ROW_KEY, posexplode(matches)
    )
    candidates = candidates.distinct().select("*", "col.*")
    prefix = regexp_extract("match", f"""^(?:{_USER}|{_SIGN}["']?)""", 0)
    value = substr("match", F.length(prefix) + 1)
    stop = F.sum("advance").over(Window.partitionBy(*ROW_KEY).orderBy("pos"))
    return candidates.select(
        "doc_id",
        "path",
        (stop - F.length(value)).alias("start"),
        stop.alias("stop"),
        value.alias("value"),
        concat("left", prefix).alias("before"),
        "after",
    )


@dataclass(frozen=True)
class SecretFilter:
    """Classifier that scores candidates from 0 to 1, or as ``constant`` if ``forest`` is None."""

    forest: RandomForestClassificationModel | None
    constant: float = 1.0

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        *,
        max_rows: int = 20_000,
        trees: int = 40,
        depth: int = 8,
        seed: int = 0,
    ) -> SecretFilter:
        """Train on findings with ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

        Drops rows with a null label and samples at most ``max_rows`` distinct findings by hash.
        If the sample has a single class, the model always predicts that class. If it is empty,
        the model flags every candidate as a secret.
        """
        training_df = findings.select("path", "before", "value", "after", "is_secret")
        sample = _sample_by_hash(training_df.dropna(subset="is_secret"), max_rows, seed)
        label = col("is_secret").cast("double").alias("label")
        with CheckpointManager(findings.sparkSession) as checkpoint:
            # Checkpoint first so that codegen does not fuse the features with the upstream plan.
            sample = checkpoint(checkpoint(sample).select(label, _feature_vector()))
            min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
            if min_label == max_label:
                return cls(None) if min_label is None else cls(None, min_label)
            classifier = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, seed=seed
            )
            return cls(fit_without_summary(classifier, sample))

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each candidate is a secret."""
        if self.forest is None:
            return candidates.withColumn("score", lit(self.constant))
        scored = self.forest.transform(
            candidates.select(struct("*").alias("row"), _feature_vector())
        )
        row = col("row").withField("score", vector_to_array(col("probability"))[1])
        return scored.select(row.alias("row")).select("row.*")


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate from :func:`find_candidates`, with ``score`` and ``is_secret``.

    The report is safe to share: it includes ``doc_id``, ``path``, ``start`` and ``stop``, but
    omits the value and its surrounding text.
    """
    scored = model.score(find_candidates(docs, path))
    is_secret = (col("score") >= threshold).alias("is_secret")
    return scored.select("doc_id", "path", "start", "stop", "score", is_secret)


def features() -> dict[str, Column]:
    """Return the feature expressions by name, in the same order as the feature importances."""
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    chars = split(value, "")
    next_chars = F.slice(chars, 2, length)
    char_deltas = zip_with(
        chars, next_chars, lambda a, b: F.abs(F.ascii(a) - F.ascii(b))
    )
    class_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    preceding_word = lower(regexp_extract(before, r"([\w-]*+)\W*+$", 1))
    context = lower(concat_ws(" ", before, after))
    words_longest_first = sorted(_DICTIONARY, key=len, reverse=True)
    return {
        "length": length,
        "class_changes": (class_runs - 1) / length,
        "small_steps": size(F.filter(char_deltas, lambda delta: delta <= 1)) / length,
        "distinct_characters": size(array_distinct(chars)),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hex_digits": match_ratio(r"\p{XDigit}"),
        "code_marks": match_ratio(r"[.()\[\]{}<>]"),
        "separators": match_ratio("[-:/]"),
        "spaces": match_ratio(" "),
        "is_quoted": before.rlike("[\"']$"),
        "is_in_address": before.rlike(f"{_USER}$"),
        "key_prefix": value.rlike(f"^{API_KEY_PREFIX_PATTERN}"),
        "dictionary_coverage": match_ratio(f"(?i){'|'.join(words_longest_first)}"),
        **{
            f"{name}_path": lower(path).rlike(regex)
            for name, regex in _PATH_PATTERNS.items()
        },
        **{
            f"{name}_name": preceding_word.rlike(regex)
            for name, regex in _CONTEXT_PATTERNS.items()
        },
        **{
            f"{name}_nearby": regexp_count(context, lit(regex))
            for name, regex in _CONTEXT_PATTERNS.items()
        },
    }


def _sample_by_hash(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the lowest hashes.

    A limit alone would send ``sample_size`` rows from every partition to a single task.
    Prefiltering on a hash threshold keeps about twice the sample size in total, regardless of the
    input size.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    (distinct_count,) = df.agg(approx_count_distinct(row_hash)).first()
    fraction = (2 * sample_size + _SAMPLE_MARGIN_ROWS) / max(distinct_count, 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
    )


def _feature_vector() -> Column:
    feature_array = array(*(feature.cast("double") for feature in features().values()))
    return array_to_vector(feature_array).alias("features")
