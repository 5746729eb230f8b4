"""Cleanup of text extracted from PDF pages, and case- and accent-insensitive label matching."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collate,
    concat,
    lit,
    regexp_replace,
    transform,
    translate,
    trim,
)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WORD_END_PATTERN = r"(?![\p{L}\p{N}_])"

# Indonesian conjunctions and prepositions that end up concatenated to the preceding word.
CONJUNCTIONS = ("dan", "atau", "serta", "untuk", "ke", "dari", "pada")

# Spaces that Unicode collation treats as a regular space, and private-use placeholders for them.
_UNICODE_SPACES = "".join(
    map(chr, (0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)
_SPACE_PLACEHOLDERS = "".join(
    chr(0xF8E0 + index) for index in range(len(_UNICODE_SPACES))
)


def rejoin_split_words(text: Column) -> Column:
    """Remove a single whitespace character between a letter and a lowercase letter: ``Logi ka``."""
    return regexp_replace(text, f"([A-Za-z]){WHITESPACE_PATTERN}([a-z])", "$1$2")


def detach_conjunctions(text: Column, words: Sequence[str] = CONJUNCTIONS) -> Column:
    """Insert a space before each of ``words``, in order, where it ends a longer word: ``Logikadan``.

    All words are handled in a single regex pass unless one of them is a suffix of another.
    """
    has_suffix_overlap = any(
        word.lower().endswith(suffix.lower()) for word, suffix in permutations(words, 2)
    )
    word_groups = (
        [[word] for word in words] if has_suffix_overlap or not words else [words]
    )
    for word_group in word_groups:
        text = regexp_replace(text, _build_unspaced_words_pattern(word_group), " $0")
    return text


def _build_unspaced_words_pattern(words: Sequence[str]) -> str:
    """Build a regex matching a word followed only by words that earlier passes would split off."""
    alternatives, trailing_pattern = [], ""
    for word in map(re.escape, words):
        alternatives.append(f"{word}(?={trailing_pattern}{_WORD_END_PATTERN})")
        trailing_pattern = f"(?:{word})?{trailing_pattern}"
    # A two-character lookahead rejects most positions before any alternative is tried.
    prefix_chars = list(zip(*words))[:2]
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(set(letters))))}]" for letters in prefix_chars
    )
    return f"(?i)(?={prefilter})(?<=[a-z])(?:{'|'.join(alternatives)})"


def split_camel_case(text: Column) -> Column:
    """Put a space between a lower-case and an upper-case letter: ``KalkulusDasar``."""
    return regexp_replace(text, "([a-z])([A-Z])", "$1 $2")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def clean_page(page: Column) -> Column:
    """Apply all four cleanup steps to a page. Only whitespace changes; null is treated as empty."""
    page = rejoin_split_words(coalesce(page, lit("")))
    return collapse_whitespace(split_camel_case(detach_conjunctions(page)))


def assemble_document(pages: Column) -> Column:
    """Clean each page, append a newline and concatenate. Returns ``''`` if there are no pages."""
    lines = transform(pages, lambda page: concat(clean_page(page), lit("\n")))
    return coalesce(array_join(lines, ""), lit(""))


def fold_case_and_accents(text: Column) -> Column:
    """Return a comparison or grouping key that ignores case and accents, but not whitespace."""
    return collate(
        translate(text, _UNICODE_SPACES, _SPACE_PLACEHOLDERS), "UNICODE_CI_AI"
    )


def matches_label(text: Column, label: str) -> Column:
    """Check whether ``text`` equals ``label``, ignoring case and accents."""
    return (text == label) | (
        fold_case_and_accents(text) == fold_case_and_accents(lit(label))
    )
