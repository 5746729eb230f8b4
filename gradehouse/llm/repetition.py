"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines.

The metrics follow Rae et al. (2021). Each text is evaluated independently, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from gradehouse.llm import arrays
from gradehouse.llm.arrays import TokenizedBatch
from gradehouse.llm.corpus import select_texts

_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text.

    ``max_ngram_coverage`` maps each n-gram length to the maximum fraction of word characters in
    duplicate n-grams, including the first occurrence. The defaults allow for a short page that
    repeats its header as a footer. ``max_line_coverage`` is the maximum fraction in lines that
    duplicate an earlier line.
    """

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 5: 0.5, 7: 0.45, 10: 0.4}
    )
    max_line_coverage: float = 0.3


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`repetition_profile` for each row of ``docs``."""
    profile = repetition_profile(col("text"), rules).alias("profile")
    return select_texts(docs).select("doc_id", profile).select("doc_id", "profile.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Keep the rows that pass ``rules``. Duplicate rows and null ids get no special handling."""
    return docs.filter(repetition_profile(col("text"), rules)["kept"])


def repetition_profile(
    text: Column, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct of repetition counts and pass/fail flags.

    Null text is treated as empty and fails as too short. A very long text is processed in full,
    using memory linear in its length.

    ``n_words``, ``word_chars``  words delimited by ASCII whitespace, and their code points
    ``n_symbols``                markup characters, for use in custom rules
    ``n_dup_lines``              non-blank lines that duplicate an earlier line
    ``n_repeat_words``           words in duplicate n-grams of length ``repeat_window``
    ``dup_line_chars``           word characters in the lines counted by ``n_dup_lines``
    ``dup_<n>gram_chars``        word characters in n-grams that occur more than once
    ``base_failed``              too few words, or too many repeated words
    ``kept``                     not ``base_failed``, and no coverage above its threshold
    """
    count_columns = [
        *_COUNT_COLUMNS,
        *(f"dup_{n}gram_chars" for n in rules.max_ngram_coverage),
    ]
    field_types = dict.fromkeys(count_columns, "long") | {
        "base_failed": "boolean",
        "kept": "boolean",
    }

    def compute_profile(batch: pa.Array) -> pa.Array:
        chunks = arrays.split_batches([pa.record_batch({"text": batch})])
        results = [_evaluate_batch(chunk["text"], rules) for chunk in chunks]
        columns = [
            np.concatenate([result[name] for result in results]) for name in field_types
        ]
        return pa.StructArray.from_arrays(columns, list(field_types))

    schema = ", ".join(map(" ".join, field_types.items()))
    return arrow_udf(compute_profile, schema)(coalesce(text, lit("")))


def _evaluate_batch(batch: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    words = TokenizedBatch(batch)
    word_lengths = _count_code_points(words)
    symbol_positions = np.flatnonzero(
        np.any([words.data == symbol for symbol in _SYMBOLS], axis=0)
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": words.sums(word_lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_bounds)),
    }
    metrics["n_dup_lines"], metrics["dup_line_chars"] = _count_duplicate_lines(
        batch, words, word_lengths
    )
    passes_coverage = (
        metrics["dup_line_chars"] <= rules.max_line_coverage * metrics["word_chars"]
    )

    for length, is_covered in _iter_repeated_ngram_masks(
        words, {rules.repeat_window, *rules.max_ngram_coverage}
    ):
        if length == rules.repeat_window:
            metrics["n_repeat_words"] = words.sums(is_covered)
        if length in rules.max_ngram_coverage:
            metrics[f"dup_{length}gram_chars"] = covered_chars = words.sums(
                word_lengths * is_covered
            )
            passes_coverage &= (
                covered_chars
                <= rules.max_ngram_coverage[length] * metrics["word_chars"]
            )

    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * words.counts
    )
    base_failed = (words.counts < rules.min_words) | too_repetitive
    return metrics | {
        "base_failed": base_failed,
        "kept": passes_coverage & ~base_failed,
    }


def _count_code_points(words: TokenizedBatch) -> np.ndarray:
    continuation_positions = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.stops, continuation_positions, "right")
    return (
        words.stops
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _iter_repeated_ngram_masks(
    words: TokenizedBatch, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with a mask of the words covered by n-grams repeated within their text."""
    # Salt each word hash with its text index so that a single sort handles the whole batch.
    salts = arrays.mix(np.arange(len(words.counts), dtype=np.uint64))
    hashes = words.hashes() + salts.repeat(words.counts)
    candidates = np.arange(len(hashes))
    remaining_words = words.bounds[1:].repeat(words.counts) - candidates
    for length in sorted(lengths):
        # An n-gram can only repeat at positions where the shorter n-grams repeated.
        candidates = candidates[remaining_words[candidates] >= length]
        ngrams, order = arrays.sort_with_indices(
            arrays.rolling_hashes(hashes, length)[candidates]
        )
        _, counts = arrays.find_runs(ngrams)
        candidates = candidates[order[(counts > 1).repeat(counts)]]

        starts, stops = arrays.merged(candidates, candidates + length)
        is_covered = np.zeros(len(hashes), bool)
        is_covered[arrays.concat_ranges(starts, stops - starts)] = True
        yield length, is_covered


def _count_duplicate_lines(
    batch: pa.Array, words: TokenizedBatch, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that repeat an earlier line, and their word characters."""
    lines = pc.split_pattern(batch.cast(pa.large_binary()), b"\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    lines = lines.flatten()
    line_starts = (
        arrays.counts_to_offsets(pc.binary_length(lines).to_numpy() + 1)[:-1]
        - text_indices
    )
    word_offsets = np.append(
        np.searchsorted(words.starts, line_starts), len(word_lengths)
    )

    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.diff(word_offsets) > 0
    is_duplicate[
        np.unique(text_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    line_chars = np.diff(arrays.counts_to_offsets(word_lengths)[word_offsets])
    return (
        np.bincount(text_indices[is_duplicate], minlength=len(batch)),
        np.bincount(
            text_indices[is_duplicate], line_chars[is_duplicate], len(batch)
        ).astype(np.int64),
    )
