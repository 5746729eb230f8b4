"""Regex patterns and column expressions for parsing transcript text.

Every pattern runs in linear time, even on malformed documents: if an opening label has no
terminator, a fallback alternative consumes the remaining text so later labels don't rescan it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    when,
)

from gradehouse.functions.text import collapse_whitespace

# Patterns for the transcript header fields, followed by those for the parts of a course entry.
_IDENTITY_PATTERN = (
    r"(?s)NRP\s*/\s*Nama\s*([0-9]+)\s*/(.*?)SKS Tempuh|NRP\s*/\s*Nama\s*[0-9]+\s*/.*"
)
_CREDITS_PATTERN = r"SKS\s*Tempuh\s*/\s*SKS\s*Lulus\s*([0-9]+)\s*/\s*([0-9]+)"
_STATUS_PATTERN = r"(?s)(Status.*?)(?:Tahap|---)|Status.*"
_GPA_PATTERN = r"IPK\s*([0-9.]+)"
_FOUNDATION_GPA_PATTERN = r"(?i)IP Tahap Persiapan\s*:\s*([0-9.]+)"
_FOUNDATION_CREDITS_PATTERN = r"(?i)Total Sks Tahap Persiapan\s*:\s*([0-9]+)"
_BACHELOR_GPA_PATTERN = r"(?i)IP Tahap Sarjana\s*:\s*([0-9.]+)"
_BACHELOR_CREDITS_PATTERN = r"(?i)Total Sks Tahap Sarjana\s*:\s*([0-9]+)"
_BACHELOR_MARKER_PATTERN = r"Tahap:\s*Sarjana"
_COURSE_CODE_PATTERN = r"[A-Z]{2}[0-9]{5,6}"
_HISTORY_PATTERN = r"[0-9]{4}/G[sn]/[A-Z]{1,2}"
_LETTER_GRADE_PATTERN = r"[A-Z]{1,2}"
_ENTRY_PATTERN = rf"({_COURSE_CODE_PATTERN})(.*?)([0-9])\s*({_HISTORY_PATTERN})\s*({_LETTER_GRADE_PATTERN})"

# Maps each header field to its pattern and capture group.
_HEADER_FIELDS = {
    "nrp": (_IDENTITY_PATTERN, 1),
    "nama_mahasiswa": (_IDENTITY_PATTERN, 2),
    "status_mahasiswa": (_STATUS_PATTERN, 1),
    "ipk_kumulatif": (_GPA_PATTERN, 1),
    "sks_tempuh": (_CREDITS_PATTERN, 1),
    "sks_lulus": (_CREDITS_PATTERN, 2),
    "ip_persiapan": (_FOUNDATION_GPA_PATTERN, 1),
    "sks_persiapan": (_FOUNDATION_CREDITS_PATTERN, 1),
    "ip_sarjana": (_BACHELOR_GPA_PATTERN, 1),
    "sks_sarjana": (_BACHELOR_CREDITS_PATTERN, 1),
}
_REQUIRED_FIELDS = ("nrp", "status_mahasiswa", "ipk_kumulatif", "sks_tempuh")

GPA_FIELDS = ("ipk_kumulatif", "ip_persiapan", "ip_sarjana")
CREDIT_FIELDS = ("sks_tempuh", "sks_lulus", "sks_persiapan", "sks_sarjana")


def _with_unicode_whitespace(pattern: str) -> str:
    """Enable Unicode whitespace matching (e.g. no-break spaces), keeping case folding ASCII-only."""
    return f"(?U-u){pattern}"


def extract_raw_header(text: Column) -> Column:
    """Extract the first match of each header field into a struct; missing fields are ``''``."""
    return struct(
        *(
            regexp_extract(text, _with_unicode_whitespace(pattern), group).alias(name)
            for name, (pattern, group) in _HEADER_FIELDS.items()
        )
    )


def cast_header(raw_header: Column) -> Column:
    """Cast the output of :func:`extract_raw_header` to typed fields.

    Returns null if a required field is missing or a GPA is not numeric. The types are wider than
    the storage types so that out-of-range values can still be reported.
    """
    is_valid = lit(True)
    for name in _REQUIRED_FIELDS:
        is_valid &= raw_header[name] != ""
    for name in GPA_FIELDS:
        is_valid &= raw_header[name].rlike(r"^([0-9]++\.?[0-9]*+|\.[0-9]++)?$")

    def prepend_zero(name: str) -> Column:
        return concat(lit("0"), raw_header[name])

    fields = {
        "nrp": raw_header["nrp"],
        "nama_mahasiswa": collapse_whitespace(raw_header["nama_mahasiswa"]),
        "status_mahasiswa": collapse_whitespace(
            regexp_replace(raw_header["status_mahasiswa"], "^Status", "")
        ),
        **{name: _parse_gpa(prepend_zero(name)) for name in GPA_FIELDS},
        **{name: prepend_zero(name).try_cast("bigint") for name in CREDIT_FIELDS},
    }
    return when(
        is_valid, struct(*(fields[name].alias(name) for name in _HEADER_FIELDS))
    )


def _parse_gpa(raw_gpa: Column) -> Column:
    return coalesce(
        raw_gpa.try_cast("decimal(38,2)").cast("double"), raw_gpa.try_cast("double")
    )


def extract_course_entries(text: Column) -> Column:
    """Extract the course entries in order, each including trailing text up to the next course code.

    The entries are contiguous, so their start offsets can be derived from their lengths.
    """
    pattern = _with_unicode_whitespace(
        rf"(?s)({_ENTRY_PATTERN}.*?)(?={_COURSE_CODE_PATTERN}|\z)|{_COURSE_CODE_PATTERN}.*"
    )
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "")


def count_course_codes(text: Column) -> Column:
    """Count the course codes in the text, including those that don't start a complete entry."""
    return regexp_count(text, lit(_COURSE_CODE_PATTERN))


def count_foundation_entries(text: Column, entries: Column) -> Column:
    """Count the :func:`extract_course_entries` items that start before the bachelor phase marker."""

    def find_offset(pattern: str) -> Column:
        return length(split(text, _with_unicode_whitespace(pattern), 2)[0])

    def build_state(remaining_chars: Column, count: Column) -> Column:
        return struct(remaining_chars.alias("room"), count.alias("count"))

    def update_state(acc: Column, entry: Column) -> Column:
        return build_state(
            acc["room"] - length(entry), acc["count"] + (acc["room"] > 0).cast("int")
        )

    initial_state = build_state(
        find_offset(_BACHELOR_MARKER_PATTERN) - find_offset(_COURSE_CODE_PATTERN),
        lit(0),
    )
    return aggregate(entries, initial_state, update_state)["count"]


def tag_phase(row_seq: Column, foundation_count: Column) -> Column:
    """Return the study phase of the entry at 1-based position ``row_seq`` in its document."""
    return when(row_seq > foundation_count, "Sarjana").otherwise("Persiapan")


def split_entry(entry: Column) -> Column:
    """Split an entry into an array of course code, credits, history token, letter grade and name."""
    # A single match captures all five fields. The name goes last as it may contain the delimiter.
    return split(
        regexp_replace(
            entry, _with_unicode_whitespace(f"(?s){_ENTRY_PATTERN}.*"), "$1;$3;$4;$5;$2"
        ),
        ";",
        5,
    )


def decode_term(history: Column) -> tuple[Column, Column]:
    """Parse ``tahun`` and ``semester`` from a history token such as ``2023/Gs/AB``."""
    year = substring(history, 1, 4).cast("int")
    semester = when(substring(history, 6, 2) == "Gs", "Gasal").otherwise("Genap")
    return year.alias("tahun"), semester.alias("semester")
