"""Detect each document's licence and check whether it may be included in a corpus.

One Aho-Corasick automaton finds all identifier tags and notice phrases in a single pass over a
batch of texts. The text after a tag is parsed as a licence expression. A document's tags and
notices are then combined into one expression, which is evaluated against the forbidden
obligations. Rows are processed independently, so no shuffle is needed.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so a phrase
still matches when it contains punctuation, comment markers or line breaks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from gradehouse.llm import arrays
from gradehouse.llm.arrays import TokenizedBatch
from gradehouse.llm.corpus import select_texts
from gradehouse.llm.license_catalogue import (
    LICENSE_ALIASES,
    LICENSE_EXCERPTS,
    ALL_RIGHTS_RESERVED,
    UNPARSEABLE_LICENSE,
    Obligation,
)
from gradehouse.llm.license_expressions import MalformedExpression, parse

RESTRICTIVE_OBLIGATIONS = ~(Obligation.ATTRIBUTION | Obligation.WEAK_COPYLEFT)

# Finding kinds, in decreasing order of confidence that the licence applies to the text.
TAG, NOTICE, MENTION = "tag", "notice", "mention"
_CONFIDENCE_BY_KIND = {TAG: 0.99, NOTICE: 0.9, MENTION: 0.5}

# Strict tags always introduce an expression. A plain "license" field counts only for known licences.
_STRICT_TAGS = "spdx license identifier", "license expression"
_LOOSE_TAGS = "license", "licence"
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")

# A licence name shortly after one of these phrases is a notice rather than a mention.
_GRANT_PHRASES = frozenset(
    f"{verb} under"
    for verb in "licensed licenced released distributed published available provided it".split()
)
_GRANT_REACH, _CHOICE_REACH = 8, 4

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "phrase": pa.string(),
        "expression": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "is_nested": pa.bool_(),
    }
)
_VERDICT_TYPE = pa.struct(
    {
        "findings": pa.list_(_FINDING_TYPE),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "duties": pa.list_(pa.string()),
        "allowed": pa.bool_(),
        "score": pa.float64(),
    }
)
_REPORT_TYPE = pa.struct([pa.field("n_words", pa.int64()), *_VERDICT_TYPE])
_EMPTY_VERDICT = {
    "findings": [],
    "labels": [],
    "duties": [],
    "allowed": True,
    "score": 0.0,
}


def scan_licenses(
    docs: DataFrame, forbidden: Obligation = RESTRICTIVE_OBLIGATIONS
) -> DataFrame:
    """Detect the licence of each row of ``docs``. Returns ``doc_id``, ``n_words`` and:

    ``findings``    in text order: ``kind``, ``phrase``, ``expression``, the word range
                    ``start:stop``, and ``is_nested`` if a longer enclosing phrase takes precedence
    ``expression``  all findings combined, or null. Names separated by "or" are alternatives, and
                    "all rights reserved" applies only if no licence is found
    ``labels``      the sorted licence families in the expression
    ``duties``      its obligations, taking the best alternative at each ``OR``
    ``allowed``     whether none of those obligations is ``forbidden``
    ``score``       confidence, from 0 to 1, that the text declares its licence

    Null or empty text has no findings and is allowed. A malformed tag or unrecognised identifier
    has the obligation ``unknown``. Very long texts are scanned in full, in linear time and memory.
    Null ids and duplicate rows get no special handling, and other columns are ignored.
    """
    scanned_df = select_texts(docs).select(
        "doc_id", _scan(col("text"), forbidden).alias("found")
    )
    return scanned_df.select("doc_id", "found.*")


def drop_restricted(
    docs: DataFrame,
    forbidden: Obligation = RESTRICTIVE_OBLIGATIONS,
    min_score: float = 0.8,
) -> DataFrame:
    """Drop the rows of ``docs`` whose licence is not allowed and scores at least ``min_score``.

    With the default threshold, a text that only mentions one or two licences is kept.
    """
    report = _scan(coalesce("text", lit("")), forbidden)
    return docs.where(report["allowed"] | (report["score"] < min_score))


@dataclass
class _Finding:
    kind: str
    phrase: str
    expression: str
    start: int
    stop: int
    is_nested: bool = False


def _scan(text: Column, forbidden: Obligation) -> Column:
    @arrow_udf(from_arrow_type(_REPORT_TYPE))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in (
            *LICENSE_ALIASES,
            *LICENSE_EXCERPTS,
            *_STRICT_TAGS,
            *_LOOSE_TAGS,
            *_GRANT_PHRASES,
        ):
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        for batch in arrays.split_batches(
            (pa.record_batch({"text": texts}) for texts in batches), 1 << 20
        ):
            yield _TextBatch(batch["text"]).report(automaton, forbidden)

    return scan_texts(text)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)


class _TextBatch:
    """A batch of texts, tokenized for licence scanning."""

    def __init__(self, batch: pa.Array):
        self._original, _ = arrays.flatten_bytes(batch)
        self._words = TokenizedBatch(pc.ascii_lower(batch), _is_word_byte)

    def report(
        self, automaton: ahocorasick.Automaton, forbidden: Obligation
    ) -> pa.Array:
        verdicts = [_EMPTY_VERDICT]
        verdict_indices = np.zeros_like(self._words.counts)
        for doc_index, matches in self._matches(automaton).items():
            if findings := self._findings(doc_index, matches):
                verdict_indices[doc_index] = len(verdicts)
                verdicts.append(self._verdict(doc_index, findings, forbidden))
        columns = pa.array(verdicts, _VERDICT_TYPE).take(verdict_indices).flatten()
        return pa.StructArray.from_arrays(
            [self._words.counts, *columns], type=_REPORT_TYPE
        )

    def _matches(
        self, automaton: ahocorasick.Automaton
    ) -> dict[int, list[tuple[int, int, str]]]:
        """Return ``(start, stop, phrase)`` matches by document index, for documents that have any."""
        words = self._words
        # Separate words with one space and texts with two, so that no phrase matches across texts.
        word_spaces = np.cumsum(words.stops - words.starts + 1) + words.holders()
        word_bytes = words.data[_is_word_byte(words.data)]
        word_mask = np.ones(
            len(word_bytes) + len(word_spaces) + len(words.counts), bool
        )
        leading_spaces = arrays.counts_to_offsets(
            words.sums(words.stops - words.starts + 1) + 1
        )[:-1]
        word_mask[word_spaces] = word_mask[leading_spaces] = False
        normalized = np.full(len(word_mask), ord(" "), np.uint8)
        normalized[word_mask] = word_bytes

        matches_by_doc: dict[int, list[tuple[int, int, str]]] = {}
        for end, phrase in automaton.iter(normalized.tobytes().decode("latin-1")):
            last_word = int(word_spaces.searchsorted(end))
            doc_index = int(words.bounds.searchsorted(last_word, "right")) - 1
            stop = last_word + 1 - int(words.bounds[doc_index])
            matches_by_doc.setdefault(doc_index, []).append(
                (stop - len(phrase.split()), stop, phrase)
            )
        return matches_by_doc

    def _findings(
        self, doc_index: int, matches: list[tuple[int, int, str]]
    ) -> list[_Finding]:
        findings = []
        tags = []
        granted_until = -1
        covered_until = 0
        for start, stop, phrase in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            is_nested = stop <= covered_until
            covered_until = max(stop, covered_until)
            if phrase in _GRANT_PHRASES:
                granted_until = stop + _GRANT_REACH
            elif identifier := LICENSE_ALIASES.get(phrase) or LICENSE_EXCERPTS.get(
                phrase
            ):
                kind = (
                    NOTICE
                    if phrase in LICENSE_EXCERPTS or start <= granted_until
                    else MENTION
                )
                findings.append(
                    _Finding(kind, phrase, identifier, start, stop, is_nested)
                )
            elif not is_nested and _TAG_SEPARATOR_PATTERN.match(
                self._between(doc_index, stop, stop)
            ):
                tags.append((start, stop, phrase))

        next_starts = [start for start, _, _ in tags[1:]] + [
            self._words.counts[doc_index]
        ]
        for (start, stop, phrase), limit in zip(tags, next_starts):
            if expression := _parse_tag_expression(
                phrase, self._between(doc_index, stop, limit)
            ):
                findings.append(_Finding(TAG, phrase, expression, start, stop))
        return sorted(findings, key=lambda finding: (finding.start, -finding.stop))

    def _verdict(
        self, doc_index: int, findings: list[_Finding], forbidden: Obligation
    ) -> dict:
        top_level = [finding for finding in findings if not finding.is_nested]
        effective = [
            f for f in top_level if f.expression != ALL_RIGHTS_RESERVED.identifier
        ] or top_level
        clauses: list[set[str]] = []
        for previous, finding in zip([None, *effective], effective):
            if not (previous and self._is_choice(doc_index, previous, finding)):
                clauses.append(set())
            clauses[-1].add(finding.expression)
        distinct = sorted({" OR ".join(sorted(clause)) for clause in clauses})
        parts = (
            f"({term})" if len(distinct) > 1 and " OR " in term else term
            for term in distinct
        )
        expression = parse(" AND ".join(parts))
        obligations = expression.duties(forbidden)
        evidence = sorted({(finding.kind, finding.expression) for finding in effective})
        return {
            "findings": list(map(vars, findings)),
            "expression": expression.text,
            "labels": sorted({license_.label for license_ in expression.licenses}),
            "duties": [obligation.name.lower() for obligation in obligations],
            "allowed": not obligations & forbidden,
            "score": 1
            - math.prod(1 - _CONFIDENCE_BY_KIND[kind] for kind, _ in evidence),
        }

    def _is_choice(self, doc_index: int, first: _Finding, second: _Finding) -> bool:
        if (
            TAG in (first.kind, second.kind)
            or not 0 < second.start - first.stop <= _CHOICE_REACH
        ):
            return False
        return bool(
            re.search(r"(?i)\bor\b", self._between(doc_index, first.stop, second.start))
        )

    def _between(self, doc_index: int, stop: int, start: int) -> str:
        """Return the original text from the end of word ``stop - 1`` up to word ``start``."""
        words = self._words
        word_offset = self._words.bounds[doc_index]
        has_word = start < words.counts[doc_index]
        end = (
            words.starts[word_offset + start]
            if has_word
            else words.byte_bounds[doc_index + 1]
        )
        return (
            self._original[words.stops[word_offset + stop - 1] : end]
            .tobytes()
            .decode("latin-1")
        )


def _parse_tag_expression(tag: str, trailing_text: str) -> str | None:
    """Parse the expression after a tag. Return None for a loose tag with an unknown licence."""
    try:
        expression = parse(
            trailing_text[_TAG_SEPARATOR_PATTERN.match(trailing_text).end() :]
        )
    except MalformedExpression:
        expression = parse(UNPARSEABLE_LICENSE.identifier)
    is_known = not any(
        license_.duties & Obligation.UNKNOWN for license_ in expression.licenses
    )
    return expression.text if is_known or tag in _STRICT_TAGS else None
